"""Approximate queries that use mergeable sketches where an exact answer would shuffle the whole feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    expr,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    zeroifnull,
)

from tidegate.envelope import field
from tidegate.functions.times import seconds_between, week_start
from tidegate.operators.frames import rollup_with_total
from tidegate.operators.key_summary import screen_keys, summarize_keys
from tidegate.plans.orders import ORDER_KEY, read_valid_orders
from tidegate.plans.outputs import Outputs
from tidegate.sinks.parquet import ParquetTable
from tidegate.sources.tables import read_table

# 2^14 HyperLogLog registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14

# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 5000

# A key is hot above HOT_KEY_MIN_SHARE of all rows. HOT_KEY_MAX_TRACKED bounds the count error at
# 0.03% of all rows, and HOT_KEY_CANDIDATES exceeds the maximum possible number of hot keys.
HOT_KEY_MIN_SHARE = 0.0015
HOT_KEY_MAX_TRACKED = 10_000
HOT_KEY_CANDIDATES = 1000
HOT_KEY_FIELDS = ("order_id", "customer_ref")
SKETCH_MERGE_PARTITIONS = 512


def approx_distinct_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct order count per source and week. Subtotals merge the weekly sketches."""
    weekly_sketches = (
        read_valid_orders(spark, data_dir, ORDER_KEY)
        .groupBy("source_name", week_start(field("extracted_at")).alias("week_start"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg("order_id", HLL_LG_CONFIG_K).alias("sketch"),
        )
    )
    return rollup_with_total(
        weekly_sketches,
        ["source_name", "week_start"],
        zeroifnull(F.sum("rows")).alias("deliveries"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_orders"),
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival lag percentiles in seconds per source, to help choose a safe lookback window."""
    lag = floor(seconds_between(field("last_seen"), field("extracted_at"))).cast(
        "bigint"
    )
    lag_stats = (
        read_valid_orders(spark, data_dir, ["last_seen"])
        .select("source_name", lag.alias("lag"))
        .groupBy("source_name")
        .agg(
            count("*").alias("deliveries"),
            percentile_approx("lag", [0.5, 0.95, 0.99], QUANTILE_ACCURACY).alias("at"),
            F.max("lag").alias("max_lag"),
        )
    )
    quantiles = ("at[0] AS p50", "at[1] AS p95", "at[2] AS p99")
    return lag_stats.selectExpr("source_name", "deliveries", *quantiles, "max_lag")


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot order ids and customers in the raw feed, in one pass with frequent-item sketches.

    Partial sketches from the scan tasks are merged in two stages, so no single task receives them all.
    """
    sketches = [
        f"approx_top_k_accumulate({name}, {HOT_KEY_MAX_TRACKED}) AS {name}"
        for name in HOT_KEY_FIELDS
    ]
    estimates = [
        f"approx_top_k_estimate(approx_top_k_combine({name}, {HOT_KEY_MAX_TRACKED}), {HOT_KEY_CANDIDATES}) AS {name}"
        for name in HOT_KEY_FIELDS
    ]
    return (
        read_table(spark, data_dir, "order_feed")
        .selectExpr(
            *HOT_KEY_FIELDS,
            f"spark_partition_id() % {SKETCH_MERGE_PARTITIONS} AS merger",
        )
        .groupBy("merger")
        .agg(count("*").alias("rows"), *map(expr, sketches))
        .groupBy(lit(True))
        .agg(F.sum("rows").alias("all_rows"), *map(expr, estimates))
        .unpivot("all_rows", list(HOT_KEY_FIELDS), "field_name", "candidates")
        .selectExpr(
            "all_rows", "field_name", "inline(candidates) AS (field_value, approx_rows)"
        )
        .filter(
            f"field_value IS NOT NULL AND approx_rows > {HOT_KEY_MIN_SHARE} * all_rows"
        )
        .drop("all_rows")
    )


def approx_new_key_screen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Classify staged orders as definitely new or possibly stored, using a summary of the stored keys.

    The summary is persisted as the ``key_summary`` table for later loads.
    """
    summary_table = ParquetTable(spark, Outputs(spark, output).path("key_summary"))
    summary_table.replace(
        summarize_keys(read_table(spark, data_dir, "order_store"), ORDER_KEY)
    )
    staged = read_table(spark, data_dir, "load_batches")
    incoming_keys = staged.groupBy(*ORDER_KEY).agg(count("*").alias("deliveries"))
    return screen_keys(incoming_keys, summary_table.read(), ORDER_KEY)
