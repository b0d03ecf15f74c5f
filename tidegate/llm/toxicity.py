"""Toxicity scoring with sparse logistic regression over hashed word n-grams and skip-grams.

A few words among thousands can make a text toxic, so most features are noise. Spark first counts each
feature by label and selects those significantly overrepresented in toxic texts. FTRL-proximal then zeroes
most of the remaining weights, leaving a model of a few kilobytes to broadcast.

A term that is harmless once in a long text may signal toxicity when repeated. Each term therefore yields up
to three binary features: presence, repetition and high density within the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, greatest, lit, log, make_valid_utf8

from tidegate.llm.arrays import (
    GOLDEN_GAMMA,
    as_numpy,
    lengths_to_offsets,
    deduplicate_lists,
    find_sorted,
    flatten_list_array,
    mix64,
    offsets_to_parent_indices,
    reduce_lists,
    to_list_array,
    to_struct_array,
)
from tidegate.llm.columns import make_batch_udf, text_of, with_struct_fields
from tidegate.llm.ftrl import FtrlOptimizer
from tidegate.llm.sampling import sample_labelled_documents, sigmoid
from tidegate.llm.texts import ALPHANUMERIC, TextBuffer, WordSpans
from tidegate.storage import materialize

# Word distances for pair features: bigrams and 1-skip bigrams.
PAIR_DISTANCES = (1, 2)
# Prefix lengths, in bytes, used as stems so that inflections of a word share features.
STEM_BYTES = (4, 5, 6, 7, 8, 10)
# A term is dense in a text if it occurs at least once per this many words.
DENSE_WORDS = 128
# G-test critical value at p = 0.005.
MIN_G_STATISTIC = 7.88

_PREFILTER_BITS = 20
# A term's features differ only in their lowest bits, so the prefilter can accept or reject them together.
_GRADE_BITS = 2


@dataclass(frozen=True)
class FeatureSet:
    """Sorted 64-bit feature hashes to match against texts."""

    hashes: np.ndarray

    def present_in(self, texts: pa.Array) -> pa.ListArray:
        """Return the distinct indices into ``hashes`` of the features found in each text."""
        features, offsets = _extract_features(texts, self._sieve)
        feature_idx = find_sorted(self.hashes, features)
        match_idx = np.flatnonzero(feature_idx < len(self.hashes))
        return to_list_array(
            feature_idx[match_idx].astype(np.int32), np.searchsorted(match_idx, offsets)
        )

    @cached_property
    def _sieve(self) -> np.ndarray:
        prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
        prefilter[self.hashes >> 64 - _PREFILTER_BITS] = True
        return prefilter


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic regression model over binary features. Only nonzero weights are stored."""

    features: FeatureSet
    weights: np.ndarray
    intercept: float

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Return the ``toxicity`` score of each text."""
        feature_idx, offsets = flatten_list_array(self.features.present_in(texts))
        return to_struct_array(
            toxicity=sigmoid(
                self.intercept + reduce_lists(self.weights[feature_idx], offsets)
            )
        )


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "toxic",
    max_rows: int = 10_000,
    max_features: int = 8_192,
    learner: FtrlOptimizer = FtrlOptimizer(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> ToxicityModel:
    """Train a model on the full text of up to ``max_rows`` documents labelled 0 or 1 in ``labels``.

    The learner sees only which of up to ``max_features`` features each document contains. Null labels are
    dropped and duplicate rows count once. With fewer than two classes, the model is just the label prior.
    """
    spark = documents.sparkSession
    sample_df = materialize(
        sample_labelled_documents(
            documents, labels, label_column, max_rows, id_column, text_column
        )
    )
    top_features = _select_top_features(sample_df, max_features)
    hashes = as_numpy(top_features["feature"]).view(np.uint64)
    features = FeatureSet(np.sort(hashes))
    values = as_numpy(top_features["value"])[np.argsort(hashes)]

    indices_udf = make_batch_udf(spark, features.present_in, "ARRAY<INT>")
    train_data = (
        sample_df.select(
            "id", "label", indices_udf(make_valid_utf8("text")).alias("places")
        )
        .toArrow()
        .sort_by("id")
    )
    feature_idx, offsets = flatten_list_array(train_data["places"])
    weights, intercept = learner.fit(
        np.split(feature_idx, offsets[1:])[:-1], values, as_numpy(train_data["label"])
    )
    is_nonzero = weights != 0
    return ToxicityModel(
        FeatureSet(features.hashes[is_nonzero]),
        (weights * values)[is_nonzero],
        intercept,
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add or replace a ``toxicity`` column with scores from 0 to 1. Does not shuffle.

    Texts are never truncated. Null or empty text is scored with the model's intercept alone.
    """
    score_udf = make_batch_udf(documents.sparkSession, model.score, "toxicity DOUBLE")
    return with_struct_fields(
        documents, score_udf(make_valid_utf8(text_of(text_column)))
    )


def hashed_features(texts: pa.Array) -> pa.ListArray:
    """Return the distinct features of each text as signed 64-bit hashes."""
    features, offsets = _extract_features(texts)
    return to_list_array(features.view(np.int64), offsets)


def _extract_features(
    texts: pa.Array, prefilter: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct features and per-text offsets, skipping terms rejected by ``prefilter``."""
    words = TextBuffer.of(pc.utf8_lower(texts)).words(ALPHANUMERIC)
    occurrences = []
    for text_idx, hashes in _hash_terms(words):
        selected = (
            slice(None)
            if prefilter is None
            else np.flatnonzero(
                prefilter[(hashes >> 64 - _PREFILTER_BITS).view(np.int64)]
            )
        )
        occurrences.append(
            (text_idx[selected], hashes[selected] >> _GRADE_BITS << _GRADE_BITS)
        )
    text_idx, hashes = map(np.concatenate, zip(*occurrences))
    hashes_by_text = hashes[np.argsort(text_idx, kind="stable")]
    terms, offsets, term_counts = deduplicate_lists(
        hashes_by_text, lengths_to_offsets(np.bincount(text_idx, minlength=len(texts)))
    )
    is_dense = (
        term_counts * DENSE_WORDS >= words.counts[offsets_to_parent_indices(offsets)]
    )
    term_idx, feature_types = np.nonzero(
        np.column_stack([term_counts >= 1, term_counts >= 2, is_dense])
    )
    return terms[term_idx] + feature_types.astype(np.uint64), np.searchsorted(
        term_idx, offsets
    )


def _hash_terms(words: WordSpans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text indices and hashes of all occurrences of each term type: unigrams, pairs and stems."""
    text_idx = offsets_to_parent_indices(words.bounds)
    lengths = words.stops - words.starts
    yield text_idx, words.hashes
    for distance in PAIR_DISTANCES:
        in_same_text = text_idx[:-distance] == text_idx[distance:]
        pair_hashes = mix64(
            words.hashes[:-distance] * GOLDEN_GAMMA
            + words.hashes[distance:]
            + np.uint64(distance)
        )
        yield text_idx[distance:][in_same_text], pair_hashes[in_same_text]
    for stem_length in STEM_BYTES:
        long_word_idx = np.flatnonzero(lengths >= stem_length)
        stems = replace(
            words,
            starts=words.starts[long_word_idx],
            stops=words.starts[long_word_idx] + stem_length,
        )
        yield text_idx[long_word_idx], ~stems.hashes


def _select_top_features(sample_df: DataFrame, max_features: int) -> pa.Table:
    """Select the features most associated with toxic texts by G-test. ``value`` is the log-count ratio.

    Features associated with non-toxic texts are excluded so that polite phrases cannot offset an insult.
    """
    total_pos, total_neg = sample_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    features_udf = make_batch_udf(
        sample_df.sparkSession, hashed_features, "ARRAY<BIGINT>"
    )
    pos_count = col("in_positive")
    neg_count = col("in_negative")
    entropy_present = _entropy(pos_count, neg_count)
    entropy_absent = _entropy(total_pos - pos_count, total_neg - neg_count)
    g_statistic = 2 * (
        _entropy(lit(total_pos), lit(total_neg)) - entropy_present - entropy_absent
    )
    prior = (total_pos + 0.5) / (total_pos + total_neg + 1)
    log_ratio = log((pos_count + prior) / prior) - log(
        (neg_count + 1 - prior) / (1 - prior)
    )
    return (
        sample_df.select(
            "label", explode(features_udf(make_valid_utf8("text"))).alias("feature")
        )
        .groupBy("feature")
        .agg(
            F.sum("label").alias("in_positive"),
            F.sum(1 - col("label")).alias("in_negative"),
        )
        .filter(
            (pos_count + neg_count > 1)
            & (log_ratio > 0)
            & (g_statistic >= MIN_G_STATISTIC)
        )
        .orderBy(g_statistic.desc(), "feature")
        .limit(max_features)
        .select("feature", log_ratio.alias("value"))
        .toArrow()
    )


def _entropy(pos_count: Column, neg_count: Column) -> Column:
    """Return the binary entropy of the label counts in nats, multiplied by the total count."""
    total_term, pos_term, neg_term = (
        count * log(greatest(count, lit(1)))
        for count in (pos_count + neg_count, pos_count, neg_count)
    )
    return total_term - pos_term - neg_term
