"""Score document quality with gradient-boosted trees over language-independent text statistics."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tidegate.llm.arrays import (
    as_numpy,
    deduplicate_lists,
    flatten_list_array,
    reduce_lists,
    to_list_array,
    to_struct_array,
)
from tidegate.llm.boosting import GradientBoosting, TreeEnsemble
from tidegate.llm.columns import make_batch_udf, text_of, with_struct_fields
from tidegate.llm.sampling import sample_labelled_documents
from tidegate.llm.texts import NOT_LINE_END, TextBuffer, WordSpans, build_byte_mask

BYTE_CLASSES = {
    "lower_case": build_byte_mask(rb"[a-z]"),
    "upper_case": build_byte_mask(rb"[A-Z]"),
    "digits": build_byte_mask(rb"[0-9]"),
    "beyond_ascii": build_byte_mask(rb"[\x80-\xFF]"),
    "punctuation": build_byte_mask(rb"[.,;:'\"()-]"),
    "exclamations": build_byte_mask(rb"[!?]"),
    "symbols": build_byte_mask(rb"[#$%&*+/<=>@\[\\\]^_`{|}~]"),
    "white_space": build_byte_mask(rb"\s"),
}
SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 16

_IS_SENTENCE_END = np.frombuffer(build_byte_mask(rb"[.!?\"]"), bool)


@dataclass(frozen=True)
class QualityModel:
    """A tree ensemble trained on the features from ``compute_document_statistics``."""

    forest: TreeEnsemble

    def score(self, texts: pa.Array) -> pa.StructArray:
        """Predict the ``quality_score`` of each text."""
        return to_struct_array(
            quality_score=self.forest.predict(_statistics_matrix(texts))
        )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    *,
    label_column: str = "quality",
    max_rows: int = 50_000,
    learner: GradientBoosting = GradientBoosting(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train a quality model on at most ``max_rows`` documents labelled 0 or 1 in ``labels``.

    Features are computed from the full texts on the executors, and the learner receives only those features.
    Null labels are dropped and duplicate rows count once. With no labels, every text scores 0.5.
    """
    sample = sample_labelled_documents(
        documents, labels, label_column, max_rows, id_column, text_column
    )
    features_udf = make_batch_udf(
        documents.sparkSession, _statistics_lists, "ARRAY<DOUBLE>"
    )
    rows = (
        sample.select("id", "label", features_udf("text").alias("values"))
        .toArrow()
        .sort_by("id")
    )
    num_features = len(compute_document_statistics(pa.array([], pa.string())))
    return QualityModel(
        learner.fit(
            flatten_list_array(rows["values"])[0].reshape(-1, num_features),
            as_numpy(rows["label"]),
        )
    )


def score_quality(
    documents: DataFrame, model: QualityModel, *, text_column: str = "text"
) -> DataFrame:
    """Add or replace the ``quality_score`` column, ranging from 0 to 1, without a shuffle.

    Texts are never truncated. A null text is scored as an empty string, whose statistics are all 0.
    """
    score_udf = make_batch_udf(
        documents.sparkSession, model.score, "quality_score DOUBLE"
    )
    return with_struct_fields(documents, score_udf(text_of(text_column)))


def compute_document_statistics(column: pa.Array) -> dict[str, np.ndarray]:
    """Compute length, composition and repetition features for each text. Ratios with a zero denominator are 0."""
    texts = TextBuffer.of(column)
    words = texts.lower().words()
    lines = texts.words(NOT_LINE_END)
    word_lengths = words.stops - words.starts
    bigram_starts, bigram_offsets = words.windows(2)
    trigram_starts, trigram_offsets = words.windows(3)
    _, vocabulary_offsets, term_counts = deduplicate_lists(words.hashes, words.bounds)
    return {
        **_compute_byte_statistics(TextBuffer.of(column, after=b"")),
        "words": words.counts,
        "word_length": _mean_per_list(word_lengths, words.bounds),
        "short_words": _mean_per_list(word_lengths <= SHORT_WORD_BYTES, words.bounds),
        "long_words": _mean_per_list(word_lengths >= LONG_WORD_BYTES, words.bounds),
        "sentence_ends": _terminal_punctuation_ratio(words),
        "distinct_words": _safe_ratio(np.diff(vocabulary_offsets), words.counts),
        "top_word": _safe_ratio(
            reduce_lists(term_counts, vocabulary_offsets, np.maximum), words.counts
        ),
        "doubled_words": _mean_per_list(
            words.hashes[bigram_starts] == words.hashes[bigram_starts + 1],
            bigram_offsets,
        ),
        "repeated_triples": _duplicate_ratio(
            words.sequence_hashes(trigram_starts, 3), trigram_offsets
        ),
        "lines": lines.counts,
        "line_length": _mean_per_list(lines.stops - lines.starts, lines.bounds),
        "finished_lines": _terminal_punctuation_ratio(lines),
        "repeated_lines": _duplicate_ratio(lines.hashes, lines.bounds),
    }


def _compute_byte_statistics(texts: TextBuffer) -> dict[str, np.ndarray]:
    ratios = {
        name: _mean_per_list(texts.matches(mask), texts.bounds)
        for name, mask in BYTE_CLASSES.items()
    }
    return {"bytes": np.diff(texts.bounds), **ratios}


def _terminal_punctuation_ratio(spans: WordSpans) -> np.ndarray:
    return _mean_per_list(
        _IS_SENTENCE_END[spans.texts.data[spans.stops - 1]], spans.bounds
    )


def _duplicate_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    counts = np.diff(offsets)
    return _safe_ratio(counts - np.diff(deduplicate_lists(hashes, offsets)[1]), counts)


def _mean_per_list(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return _safe_ratio(reduce_lists(values, offsets), np.diff(offsets))


def _safe_ratio(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return numerators / np.maximum(denominators, 1)


def _statistics_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(compute_document_statistics(texts).values()))


def _statistics_lists(texts: pa.Array) -> pa.ListArray:
    matrix = _statistics_matrix(texts)
    return to_list_array(matrix.ravel(), matrix.shape[1] * np.arange(len(matrix) + 1))
