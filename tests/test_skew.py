"""Test that skew-resistant operators match standard window functions and distribute a hot key across tasks."""

from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, lag, spark_partition_id, struct

from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows_equal,
    get_physical_plan,
    settings,
)
from tidegate import OutagePolicy
from tidegate.operators import bursts
from tidegate.operators.frames import broadcast_if_small
from tidegate.operators.skew import (
    number_runs,
    with_group_aggregates,
    with_preceding_max,
    salted_left_join,
)

NUM_ROWS = 6000


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame where two thirds of the rows share one key. Includes null keys and null values."""
    key = "CASE WHEN id % 3 > 0 THEN 7 WHEN id % 30 > 0 THEN id % 101 END AS key"
    level = "IF(id % 5 = 0, NULL, id + pmod(hash(id), 500)) AS level"
    state = "nullif(IF(id < 1000, pmod(hash(id), 3), id DIV 2500), 1) AS state"
    with settings(spark, LARGE_SCALE_CONF):
        yield spark.range(NUM_ROWS, numPartitions=3).selectExpr("id", key, level, state)


def ordered_key_window():
    return Window.partitionBy("key").orderBy("id")


def assert_partitions_balanced(df):
    partition_sizes = (
        df.withColumn("task", spark_partition_id()).toPandas()["task"].value_counts()
    )
    assert partition_sizes.max() < NUM_ROWS / 2


def test_group_aggregates_match_window_aggregates(skewed):
    result = with_group_aggregates(
        skewed, ["key"], {"top": F.max("level")}, spread_by="id"
    )
    assert_rows_equal(
        result, skewed.withColumn("top", F.max("level").over(Window.partitionBy("key")))
    )
    assert_partitions_balanced(result)


def test_salted_left_join_matches_standard_left_join(spark, skewed):
    lookup_df = spark.range(50).selectExpr("id AS key", "id * 2 AS double")
    result = salted_left_join(skewed, lookup_df, ["key"], spread_by="id")
    assert_rows_equal(
        result, skewed.join(lookup_df, "key", "left").select(*result.columns)
    )
    assert_partitions_balanced(result)


def test_preceding_max_matches_window_max(skewed):
    result = with_preceding_max(skewed, ["key"], ["id"], "level", "top")
    preceding_window = ordered_key_window().rowsBetween(Window.unboundedPreceding, -1)
    assert_rows_equal(
        result, skewed.withColumn("top", F.max("level").over(preceding_window))
    )
    assert_partitions_balanced(result)


def test_run_numbering_continues_across_partitions(skewed):
    result = number_runs(skewed, ["key"], ["id"], ["state"])
    is_run_start = ~struct("state").eqNullSafe(
        lag(struct("state")).over(ordered_key_window())
    )
    flagged_df = skewed.withColumn("starts_run", is_run_start)
    expected = flagged_df.withColumn(
        "run_no", count_if("starts_run").over(ordered_key_window())
    )
    assert_rows_equal(result, expected.select(*result.columns))
    assert_partitions_balanced(result)


def test_bursts_are_merged_across_multiple_blocks(frame, monkeypatch):
    monkeypatch.setattr(bursts, "CELLS_PER_BLOCK", 3)
    gaps = Random(5).choices(
        [0, 1, 20, 30, 30, 30, 30.000001, 400], weights=[2, 2, 9, 5, 5, 5, 2, 1], k=600
    )
    failed_at, runs = datetime(1969, 12, 31, 23), [[]]
    for gap in gaps:
        failed_at += timedelta(seconds=gap)
        runs += [[]] if gap > 30 else []
        runs[-1].append(failed_at)

    failures = [("a", "LoadError", failed_at) for run in runs for failed_at in run]
    entries = frame(
        "source_name STRING, error_type STRING, failed_at TIMESTAMP_NTZ", *failures
    )
    policy = OutagePolicy()
    assert_rows_equal(
        bursts.summarize_bursts(
            bursts.aggregate_failures_by_bucket(entries, policy), policy
        ),
        [
            ("a", run[0], run[-1], len(run), "LoadError")
            for run in runs
            if len(run) >= 5
        ],
    )


def test_broadcasts_only_within_size_limit(spark, skewed):
    lookup_df = spark.range(50).selectExpr("id AS key")
    within_limit_df, over_limit_df = [
        skewed.join(broadcast_if_small(lookup_df, limit), "key") for limit in (50, 49)
    ]
    assert "BroadcastHashJoin" in get_physical_plan(within_limit_df)
    assert "Broadcast" not in get_physical_plan(over_limit_df)
    assert_rows_equal(within_limit_df, over_limit_df)
