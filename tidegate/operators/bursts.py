"""Sessionize failures into bursts without sorting all of a source's failures in one task.

Time is split into buckets (the ``cell`` column) as wide as the maximum gap within a burst. Failures in one bucket
always belong to the same burst, so they are pre-aggregated before the shuffle. Buckets are sorted within blocks,
and bursts are merged across blocks using one summary row per block. With the default gap, a block spans one day.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, floor, lit, when

from tidegate.envelope import field
from tidegate.functions.times import EPOCH, moment, seconds_between
from tidegate.policies import OutagePolicy

BUCKET_KEYS = ("source_name", "cell", "error_type")
CELLS_PER_BLOCK = 2880

# Functions for merging partial aggregates of the same bucket.
BUCKET_AGGREGATES = {"failures": F.sum, "first_at": F.min, "last_at": F.max}


def time_bucket(timestamp: Column, policy: OutagePolicy) -> Column:
    """Return the index of the time bucket containing ``timestamp``."""
    return floor(
        seconds_between(moment(EPOCH), timestamp) / _max_gap_seconds(policy)
    ).cast("bigint")


def aggregate_failures_by_bucket(entries: DataFrame, policy: OutagePolicy) -> DataFrame:
    """Compute the failure count and the earliest and latest ``failed_at`` per source, bucket and error type."""
    bucketed_df = entries.withColumn("cell", time_bucket(field("failed_at"), policy))
    return bucketed_df.groupBy(*BUCKET_KEYS).agg(
        expr("count(*) AS failures"),
        expr("min(failed_at) AS first_at"),
        expr("max(failed_at) AS last_at"),
    )


def with_burst_start(buckets: DataFrame, policy: OutagePolicy) -> DataFrame:
    """Add ``started_at``, the time of the first failure in each bucket's burst, regardless of burst size."""
    block_keys = ["source_name", "_block"]
    block_window = Window.partitionBy(*block_keys).orderBy("first_at", "error_type")
    continues_burst = _is_within_gap(
        F.max("last_at").over(_preceding_rows_window(block_window)),
        field("first_at"),
        policy,
    )
    local_bursts_df = (
        buckets.withColumn("_block", expr(f"cell - pmod(cell, {CELLS_PER_BLOCK})"))
        .withColumn("_opening", when(~continues_burst, field("first_at")))
        .withColumn("started_at", F.max("_opening").over(block_window))
    )

    # A block's last burst starts within the block, unless it is the only burst and continues from an earlier block.
    prior_blocks_window = _preceding_rows_window(
        Window.partitionBy("source_name").orderBy("_block")
    )
    start_in_block = expr("IF(_carries_on AND _last_start = _first, NULL, _last_start)")
    continued_blocks_df = (
        local_bursts_df.groupBy(*block_keys)
        .agg(
            *map(
                expr,
                (
                    "min(first_at) AS _first",
                    "max(last_at) AS _last",
                    "max(started_at) AS _last_start",
                ),
            )
        )
        .withColumn(
            "_carries_on",
            _is_within_gap(
                F.max("_last").over(prior_blocks_window), field("_first"), policy
            ),
        )
        .withColumn("_true_start", F.max(start_in_block).over(prior_blocks_window))
        .filter("_carries_on")
    )
    started_at_expr = "IF(started_at = _first, _true_start, started_at) AS started_at"
    return local_bursts_df.join(continued_blocks_df, block_keys, "left").selectExpr(
        *buckets.columns, started_at_expr
    )


def summarize_bursts(buckets: DataFrame, policy: OutagePolicy) -> DataFrame:
    """Return the time range, failure count and most frequent error type of each burst.

    Bursts with fewer than ``policy.min_failures`` failures are dropped.
    """
    counts_by_type_df = (
        with_burst_start(buckets, policy)
        .groupBy("source_name", "started_at", "error_type")
        .agg(expr("sum(failures) AS failures"), expr("max(last_at) AS last_at"))
    )
    bursts_df = counts_by_type_df.groupBy("source_name", "started_at").agg(
        expr("max(last_at) AS ended_at"),
        expr("sum(failures) AS failures"),
        expr("min_by(error_type, struct(-failures, error_type)) AS main_error_type"),
    )
    return bursts_df.filter(field("failures") >= policy.min_failures)


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _is_within_gap(before: Column, after: Column, policy: OutagePolicy) -> Column:
    return coalesce(
        seconds_between(before, after) <= _max_gap_seconds(policy), lit(False)
    )


def _max_gap_seconds(policy: OutagePolicy) -> Column:
    return lit(Decimal(str(policy.max_gap_s)))
