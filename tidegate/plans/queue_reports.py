"""Reporting and maintenance jobs for the dead-letter queue."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, row_number

from tidegate.envelope import field, healthy
from tidegate.functions.text import message_pattern
from tidegate.operators.decoding import quarantine_corrupt
from tidegate.operators.failures import TRANSIENT, classify_failures
from tidegate.operators.frames import broadcast_if_small
from tidegate.operators.retries import schedule_retries, filter_unresolved
from tidegate.operators.skew import salted_left_join
from tidegate.plans.orders import ORDER_KEY, VERSION_FIELDS, validate_fields
from tidegate.plans.outputs import Outputs
from tidegate.policies import RetryPolicy
from tidegate.sinks.dead_letters import AREA, compact_dead_letters
from tidegate.sinks.parquet import ParquetTable
from tidegate.sources.tables import read_table


def latest_failure_time(entries: DataFrame) -> Column:
    """Return the latest failure timestamp, used as the as-of time for a queue snapshot."""
    return entries.agg(F.max("failed_at")).scalar()


def classified_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each entry as transient, permanent or unclassified using the error type hierarchy."""
    entries = (
        read_table(spark, data_dir, "dead_letters")
        .select("dlq_id", "error_type")
        .distinct()
    )
    classified = classify_failures(entries, read_table(spark, data_dir, "error_types"))
    return classified.withColumn("auto_retry", field("failure_class") == TRANSIENT)


def replay_schedule(
    spark: SparkSession, data_dir: str, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Report which unresolved transient failures are due, still waiting, or out of attempts."""
    entries = read_table(spark, data_dir, "dead_letters")
    normalized = entries.withColumn("attempts", expr("greatest(attempts, 1)"))
    error_types = read_table(spark, data_dir, "error_types")
    scheduled = schedule_retries(
        normalized, latest_failure_time(entries), policy, error_types
    )
    return scheduled.select(
        "dlq_id", "source_name", "state", "attempts_left", "due_at"
    ).distinct()


def dlq_triage_report(
    spark: SparkSession, data_dir: str, policy: RetryPolicy = RetryPolicy()
) -> DataFrame:
    """Group unresolved, non-retryable failures by source, error type and message pattern."""
    entries = filter_unresolved(read_table(spark, data_dir, "dead_letters"))
    classified = classify_failures(entries, read_table(spark, data_dir, "error_types"))
    group_keys = ("source_name", "error_type", "message_pattern")
    return (
        classified.filter(
            f"failure_class <> '{TRANSIENT}' OR attempts >= {policy.max_attempts}"
        )
        .withColumn("message_pattern", message_pattern(field("error_message")))
        .select(*group_keys, "dlq_id", "run_id", "failed_at")
        .distinct()
        .groupBy(*group_keys)
        .agg(
            expr("count(*) AS entries"),
            expr("count(DISTINCT run_id) AS runs"),
            expr("min(failed_at) AS first_failed_at"),
            expr("max(failed_at) AS last_failed_at"),
            expr("min(dlq_id) AS example_dlq_id"),
        )
    )


def dlq_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count entries opened, entries closed and the end-of-day backlog per source and day."""
    intervals = read_table(spark, data_dir, "dead_letters").selectExpr(
        "dlq_id",
        "source_name",
        "date(failed_at) AS opens",
        "date(IF(resolved_at < failed_at, failed_at, resolved_at)) AS closes",
    )
    daily_counts = (
        intervals.distinct()
        .selectExpr(
            "source_name", "stack(2, opens, true, closes, false) AS (on_date, opening)"
        )
        .filter("on_date IS NOT NULL")
        .groupBy("source_name", "on_date")
        .agg(
            expr("count_if(opening) AS opened"), expr("count_if(NOT opening) AS closed")
        )
    )
    cumulative_window = Window.partitionBy("source_name").orderBy("on_date")
    return daily_counts.withColumn(
        "backlog", F.sum(expr("opened - closed")).over(cumulative_window)
    )


def dlq_sample_picks(
    spark: SparkSession, data_dir: str, per_group: int = 5
) -> DataFrame:
    """Return a deterministic, hash-based sample of unresolved entry IDs, stratified by source and error type."""
    group_keys = ["source_name", "error_type"]
    entries = (
        filter_unresolved(read_table(spark, data_dir, "dead_letters"))
        .select("dlq_id", *group_keys)
        .distinct()
    )
    hash_window = Window.partitionBy(*group_keys).orderBy(
        expr("sha2(string(dlq_id), 256)")
    )
    sample = entries.withColumn("pick_no", row_number().over(hash_window)).filter(
        field("pick_no") <= per_group
    )
    group_sizes = entries.groupBy(*group_keys).agg(expr("count(*) AS group_size"))
    return sample.join(group_sizes, group_keys).select(
        "dlq_id", *group_keys, "pick_no", "group_size"
    )


def dlq_review_sample(
    spark: SparkSession, data_dir: str, per_group: int = 5
) -> DataFrame:
    """Join payloads to ``dlq_sample_picks`` for manual review, without shuffling unsampled payloads."""
    sample = dlq_sample_picks(spark, data_dir, per_group)
    payloads = read_table(spark, data_dir, "dead_letters").select("dlq_id", "payload")
    return (
        payloads.join(broadcast_if_small(sample), "dlq_id")
        .select(*sample.columns, "payload")
        .distinct()
    )


def dlq_obsolete_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unresolved entries whose order is already stored at the same or a newer version."""
    entries = filter_unresolved(read_table(spark, data_dir, "dead_letters")).select(
        "dlq_id", "payload"
    )
    parsed = quarantine_corrupt(entries, "payload", "json", VERSION_FIELDS)
    payload_versions = (
        healthy(validate_fields(parsed, VERSION_FIELDS))
        .selectExpr("dlq_id", "order_id", "last_seen AS payload_seen")
        .distinct()
    )
    stored_versions = read_table(spark, data_dir, "order_store").selectExpr(
        "order_id", "last_seen AS store_seen"
    )
    return (
        salted_left_join(
            payload_versions, stored_versions, ORDER_KEY, spread_by="dlq_id"
        )
        .filter("store_seen >= payload_seen")
        .withColumn(
            "reason",
            expr("IF(store_seen = payload_seen, 'same_version', 'newer_stored')"),
        )
    )


def dlq_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rewrite the queue deduplicated and split into unresolved and resolved entries; return compaction stats."""
    entries = read_table(spark, data_dir, "dead_letters")
    compacted_table = ParquetTable(spark, Outputs(spark, output).path("compacted"))
    compact_dead_letters(entries, "dlq_id", compacted_table)

    group_keys = (expr(AREA).alias("area"), "source_name")
    input_counts = entries.groupBy(*group_keys).agg(expr("count(*) AS input_rows"))
    compacted_entries = compacted_table.read()
    output_stats = compacted_entries.groupBy(*group_keys).agg(
        expr("count(*) AS entries"),
        expr("zeroifnull(sum(octet_length(payload))) AS payload_bytes"),
        expr("min(failed_at) AS oldest_failed_at"),
    )
    return output_stats.join(input_counts, ["area", "source_name"]).selectExpr(
        "area",
        "source_name",
        "entries",
        "input_rows - entries AS copies_dropped",
        "payload_bytes",
        "oldest_failed_at",
    )
