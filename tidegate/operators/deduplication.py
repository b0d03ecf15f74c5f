"""Deduplicate repeated extractions of the same logical row."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import desc, row_number, struct, xxhash64

from tidegate.envelope import KEY, failed, field, healthy


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by`` descending with nulls last.

    Spark plans this as a window group limit on both sides of the shuffle, so each input partition
    shuffles only one row per key, regardless of skew.
    """
    sort_cols = [desc(field(col) if isinstance(col, str) else col) for col in order_by]
    window = Window.partitionBy(*map(field, keys)).orderBy(*sort_cols)
    ranked_df = df.withColumn("_rank", row_number().over(window))
    return ranked_df.filter("_rank = 1").drop("_rank")


def content_hash(columns: Sequence[str]) -> Column:
    """Hash a row's values for use as a deterministic tiebreaker, independent of row order."""
    return xxhash64(struct(*map(field, columns)).cast("string"))


def deduplicate(
    records: DataFrame, order_by: Sequence[str | Column], keys: Sequence[str] = (KEY,)
) -> DataFrame:
    """Keep the latest valid record per key, plus all failed records.

    Failed records are excluded from ranking, so a bad redelivery never replaces a valid record. Ties in
    ``order_by`` are broken by content hash.
    """
    latest_df = latest_per_key(
        healthy(records), keys, [*order_by, content_hash(records.columns)]
    )
    return latest_df.unionByName(failed(records))
