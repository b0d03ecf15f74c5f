"""Exact top-k search by inner product, with a ball tree per shard.

Candidates are hash-partitioned into shards and queries into blocks, both of bounded size, and each task searches
one shard for one block. Each query first searches a single shard. Its k-th score there becomes the threshold for
all other shards, which prune the tree nodes and omit the rows that cannot beat it.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    floor,
    lit,
    row_number,
    transform,
    when,
)

from tidegate.envelope import field
from tidegate.llm.arrays import as_numpy, flatten_list_array
from tidegate.llm.ball_tree import LAST_ID, LOWEST_SCORE, BallTreeNode, TopKSearch
from tidegate.llm.columns import prepare_workers
from tidegate.storage import materialize

QUERY_BATCH_SIZE = 4096

_MATCH_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("query_id", "place", "id", "score")]
)


def quantize(vector: Column, scale: float) -> Column:
    """Quantize each component x to the integer floor(scale * x), or null if x is null or not finite."""
    return transform(
        vector.cast("array<double>"),
        lambda x: when(F.abs(x) < math.inf, floor(x * scale)),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = True,
    values_per_task: int = 1 << 22,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to ``k`` top candidates per query: ``query_id``, 1-based ``rank``, the candidate id and ``score``.

    Both inputs have integer ids and integer vectors; see ``quantize``. Ties go to the smaller id. Rows with a
    null id, vector or component are dropped. Rows are deduplicated by id, keeping the lexicographically
    greatest vector. Shorter vectors are zero-padded, and scores are clamped to the 64-bit range.
    Other columns are ignored. Each shard and each query block holds about ``values_per_task`` components.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = candidates.sparkSession
    prepare_workers(spark)
    queries, candidates = (
        materialize(_select_valid_vectors(df, id_column, vector_column))
        for df in (queries, candidates)
    )
    num_blocks = _estimate_num_partitions(queries, values_per_task)
    num_shards = max(
        _estimate_num_partitions(candidates, values_per_task),
        math.ceil(spark.sparkContext.defaultParallelism / num_blocks),
    )
    shard_expr = f"pmod(xxhash64(id), {num_shards}) AS shard"
    tiles = candidates.selectExpr(
        "*", shard_expr, f"explode(sequence(0L, {num_blocks - 1})) AS block"
    )

    def search_shards(query_df: DataFrame) -> DataFrame:
        cogrouped = query_df.groupBy("shard", "block").cogroup(
            tiles.groupBy("shard", "block")
        )
        schema = ", ".join(f"{name} BIGINT" for name in _MATCH_SCHEMA.names)
        return cogrouped.applyInArrow(
            lambda block, shard: _search_shard(block, shard, k, exclude_own_id), schema
        )

    keyed_queries = queries.selectExpr(
        "*", shard_expr, f"pmod(xxhash64(id, 'block'), {num_blocks}) AS block"
    )
    null_long = lit(None).cast("long")
    initial_matches = materialize(
        search_shards(
            keyed_queries.withColumns({"kth_score": null_long, "kth_id": null_long})
        )
    )
    thresholds = initial_matches.filter(col("place") == k - 1).selectExpr(
        "query_id AS id", "score AS kth_score", "id AS kth_id"
    )
    other_shards = expr(f"explode(array_remove(sequence(0L, {num_shards - 1}), shard))")
    other_matches = search_shards(
        keyed_queries.join(thresholds, "id", "left").withColumn("shard", other_shards)
    )

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "id")
    )
    ranked = (
        initial_matches.union(other_matches)
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
    )
    return ranked.select("query_id", "rank", col("id").alias(id_column), "score")


def _select_valid_vectors(
    df: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    return (
        df.select(
            field(id_column).cast("long").alias("id"),
            field(vector_column).cast("array<long>").alias("vector"),
        )
        .filter("id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")
        .groupBy("id")
        .agg(F.max("vector").alias("vector"))
    )


def _estimate_num_partitions(df: DataFrame, values_per_partition: int) -> int:
    num_values = df.selectExpr(
        "count(*) * (1 + zeroifnull(max(size(vector))))"
    ).first()[0]
    return max(1, math.ceil(num_values / values_per_partition))


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> pa.Table:
    if not len(block) or not len(shard):
        return _MATCH_SCHEMA.empty_table()
    queries, vectors = _to_matrices(block["vector"], shard["vector"])
    tree = BallTreeNode(as_numpy(shard["id"]), vectors)
    query_ids = as_numpy(block["id"])
    kth_scores = as_numpy(block["kth_score"].fill_null(LOWEST_SCORE))[:, None]
    kth_ids = as_numpy(block["kth_id"].fill_null(LAST_ID))[:, None]
    scores = kth_scores.repeat(k, axis=1)
    ids = kth_ids.repeat(k, axis=1)
    for start in range(0, len(block), QUERY_BATCH_SIZE):
        batch = slice(start, start + QUERY_BATCH_SIZE)
        TopKSearch(
            query_ids[batch], queries[batch], scores[batch], ids[batch], exclude_own_id
        ).run(tree)
    rows, positions = np.nonzero((scores != kth_scores) | (ids != kth_ids))
    return pa.table(
        [query_ids[rows], positions, ids[rows, positions], scores[rows, positions]],
        schema=_MATCH_SCHEMA,
    )


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert vector columns to matrices, zero-padded to a common width."""
    flattened = [flatten_list_array(column) for column in columns]
    width = max(np.diff(offsets).max() for _, offsets in flattened)
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, (values, offsets) in zip(matrices, flattened):
        matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrices
