"""Language identification: predict the language whose context tree compresses the text best."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tidegate.llm.arrays import (
    as_numpy,
    coalesce_batches,
    reduce_lists,
    to_struct_array,
)
from tidegate.llm.columns import (
    make_batch_udf,
    slice_by_bytes,
    prepare_workers,
    text_of,
    with_struct_fields,
)
from tidegate.llm.context_trees import MAX_ORDER, ContextTree, extract_max_order_nodes
from tidegate.operators.frames import broadcast_if_small
from tidegate.storage import materialize

UNDETERMINED = "und"
COUNT_BUFFER_ROWS = 1_000_000

_PREDICTION_SCHEMA = "lang_pred STRING, lang_score DOUBLE, bits_per_byte DOUBLE"


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name."""

    order: int
    trees: Mapping[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return the total code length, in bits, of each text (row) in each language (column)."""
        nodes, offsets = extract_max_order_nodes(texts, self.order)
        encoded = pc.dictionary_encode(pa.array(nodes))
        distinct_nodes, inverse_indices = np.unique(
            as_numpy(encoded.dictionary), return_inverse=True
        )
        node_indices = inverse_indices.take(as_numpy(encoded.indices))
        bits = np.zeros((len(texts), len(self.trees)))
        for language_index, tree in enumerate(self.trees.values()):
            bits[:, language_index] = reduce_lists(
                tree.code_lengths(distinct_nodes).take(node_indices), offsets
            )
        return bits

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the prediction columns that ``identify_language`` adds."""
        is_scorable = as_numpy(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        ) & bool(self.trees)
        language_indices = np.full(len(texts), len(self.trees))
        scores = np.zeros(len(texts))
        bits_per_byte = np.zeros(len(texts))
        if is_scorable.any():
            scorable_texts = texts.filter(is_scorable)
            bits = self.code_lengths(scorable_texts)
            min_bits = bits.min(axis=1)
            language_indices[is_scorable] = bits.argmin(axis=1)
            scores[is_scorable] = 1 / np.exp2(min_bits[:, None] - bits).sum(axis=1)
            bits_per_byte[is_scorable] = min_bits / as_numpy(
                pc.binary_length(scorable_texts)
            )
        languages = pa.array([*self.trees, UNDETERMINED]).take(language_indices)
        return to_struct_array(
            lang_pred=languages,
            lang_score=scores,
            bits_per_byte=pa.array(bits_per_byte, mask=~is_scorable),
        )


def fit_language_model(
    documents: DataFrame,
    *,
    order: int = 3,
    max_nodes: int = 1_000_000,
    language_column: str = "lang",
    text_column: str = "text",
) -> LanguageModel:
    """Fit a model by counting byte contexts in all rows with a non-null language and text, including duplicates.

    The trees hold at most ``max_nodes`` nodes in total, which bounds the broadcast size. Above that limit, the
    nodes that are rarest within their own language are pruned, and their bytes are coded with escapes.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    prepare_workers(documents.sparkSession)
    training_rows = documents.select(
        text_of(language_column).alias("language"), text_of(text_column).alias("text")
    ).dropna()
    nodes_by_order_sql = ", ".join(
        f"node % {1 << 8 * length}L + {1 << 8 * length}L"
        for length in range(1, order + 2)
    )
    counts = materialize(
        training_rows.mapInArrow(
            partial(_count_nodes, order=order),
            "language STRING, node BIGINT, count BIGINT",
        )
        .selectExpr(
            "language", f"explode(array({nodes_by_order_sql})) AS node", "count"
        )
        .groupBy("language", "node")
        .agg(F.sum("count").alias("count"))
    )
    retained_counts = _prune_rare_nodes(counts, max_nodes).toArrow()
    trees = {
        language: ContextTree(order, as_numpy(group["node"]), as_numpy(group["count"]))
        for language, group in _group_by_language(retained_counts)
    }
    return LanguageModel(order, trees)


def identify_language(
    documents: DataFrame, model: LanguageModel, *, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` and ``bits_per_byte``, replacing existing columns with those names.

    Texts are scored without truncation, and no shuffle is needed. The score is the language's posterior
    probability under a uniform prior; ties go to the name that sorts first. A text that is null or has no letters
    gets ``und``, score 0 and null ``bits_per_byte``, as does every text if the model has no languages.
    """
    predict = make_batch_udf(documents.sparkSession, model.predict, _PREDICTION_SCHEMA)
    return with_struct_fields(documents, predict(text_of(text_column)))


def filter_by_language_score(
    documents: DataFrame,
    model: LanguageModel,
    *,
    min_score: float = 0.65,
    text_column: str = "text",
) -> DataFrame:
    """Return the rows, unchanged, for which ``identify_language`` finds a language scoring at least ``min_score``."""
    prediction = make_batch_udf(
        documents.sparkSession, model.predict, _PREDICTION_SCHEMA
    )(text_of(text_column))
    return documents.filter(
        (prediction["lang_pred"] != UNDETERMINED)
        & (prediction["lang_score"] >= min_score)
    )


def _group_by_language(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[str, pa.Table | pa.RecordBatch]]:
    for language in sorted(pc.unique(rows["language"]).to_pylist()):
        yield language, rows.filter(pc.equal(rows["language"], language))


def _count_nodes(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[pa.RecordBatch]:
    def iter_partial_counts() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language, group in _group_by_language(batch):
                for (texts,) in slice_by_bytes(group["text"]):
                    nodes, counts = np.unique(
                        extract_max_order_nodes(texts, order)[0], return_counts=True
                    )
                    yield pa.record_batch(
                        {
                            "language": pa.repeat(language, len(nodes)),
                            "node": nodes,
                            "count": counts,
                        }
                    )

    for counts in coalesce_batches(iter_partial_counts(), COUNT_BUFFER_ROWS):
        summed = counts.group_by(["language", "node"], use_threads=False).aggregate(
            [("count", "sum")]
        )
        yield from summed.rename_columns({"count_sum": "count"}).select(
            counts.column_names
        ).to_batches()


def _prune_rare_nodes(counts: DataFrame, max_nodes: int) -> DataFrame:
    """Keep whole log-frequency buckets, most frequent first, while they fit within ``max_nodes``.

    The lower-order nodes of a retained node are always retained too.
    """
    totals = counts.groupBy("language").agg(F.sum("count").alias("total"))
    rarity = expr("ceil(log2(total / count))")
    bucketed_counts = counts.join(broadcast_if_small(totals), "language").withColumn(
        "rarity", rarity
    )
    histogram = bucketed_counts.groupBy("rarity").count().toArrow().sort_by("rarity")
    retained_buckets = as_numpy(histogram["rarity"])[
        np.cumsum(as_numpy(histogram["count"])) <= max_nodes
    ]
    return bucketed_counts.filter(
        col("rarity") <= int(retained_buckets.max(initial=-1))
    ).select("language", "node", "count")
