"""Group unresolved failures by probable root cause."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from tidegate.envelope import field
from tidegate.functions.text import message_pattern
from tidegate.operators.bursts import (
    BUCKET_KEYS,
    time_bucket,
    aggregate_failures_by_bucket,
    with_burst_start,
)
from tidegate.operators.frames import broadcast_if_small
from tidegate.operators.retries import filter_unresolved
from tidegate.operators.skew import with_group_aggregates, salted_left_join
from tidegate.plans.orders import NO_PAYLOAD, VALID_PAYLOAD, with_payload_shape
from tidegate.policies import OutagePolicy
from tidegate.sources.tables import read_table
from tidegate.storage import materialize

# An error type is a data quality error if at least this share of its unresolved entries has an invalid payload.
DATA_ERROR_SHARE = 0.5

_ENTRY_COLUMNS = ("dlq_id", "source_name", "error_type")
_HAS_DEFECT = f"payload_shape NOT IN ('{VALID_PAYLOAD}', '{NO_PAYLOAD}')"


def dlq_root_cause_groups(
    spark: SparkSession, data_dir: str, policy: OutagePolicy = OutagePolicy()
) -> DataFrame:
    """Assign each unresolved entry to a group of entries that probably share a root ``cause``.

    ``cause_kind`` is the first of these that applies:

    * ``bad_data``: the payload has a defect, and defects are common for its error type. Grouped by error type and
      defect. An incidental defect, such as one on an entry that failed with a deadlock, is ignored.
    * ``outage``: the entry failed during a burst of failures from its source. Grouped by burst.
    * ``recurring``: other entries of the same error type, from any source, have the same message pattern.
    * ``unexplained``: all remaining entries, grouped by error type.

    Each entry keeps its ``error_type``, and therefore its retry class. ``group_id`` is the group's lowest ``dlq_id``.
    """
    features = materialize(
        _extract_failure_features(read_table(spark, data_dir, "dead_letters"), policy)
    )
    classified = materialize(_assign_root_causes(features))
    aggregates = {
        "group_id": F.min("dlq_id"),
        "group_size": count("*"),
        "only_source": expr(
            "IF(min(source_name) = max(source_name), min(source_name), NULL)"
        ),
        "first_failed_at": F.min("failed_at"),
        "last_failed_at": F.max("failed_at"),
    }
    return with_group_aggregates(
        classified, ["cause_kind", "cause"], aggregates, spread_by="dlq_id"
    ).drop("failed_at")


def _extract_failure_features(
    dead_letters: DataFrame, policy: OutagePolicy
) -> DataFrame:
    """Return each unresolved entry's payload shape, message pattern and burst start time, if any."""
    failures = dead_letters.select(*_ENTRY_COLUMNS, "failed_at").distinct()
    buckets = materialize(
        with_burst_start(aggregate_failures_by_bucket(failures, policy), policy)
    )
    burst_sizes = with_group_aggregates(
        buckets,
        ["source_name", "started_at"],
        {"size": F.sum("failures")},
        spread_by="cell",
    )
    bursts = burst_sizes.filter(field("size") >= policy.min_failures).select(
        *BUCKET_KEYS, "started_at"
    )
    entries = with_payload_shape(filter_unresolved(dead_letters)).select(
        *failures.columns,
        "payload_shape",
        message_pattern(field("error_message")).alias("pattern"),
        time_bucket(field("failed_at"), policy).alias("cell"),
    )
    return salted_left_join(entries.distinct(), bursts, BUCKET_KEYS, spread_by="dlq_id")


def _assign_root_causes(features: DataFrame) -> DataFrame:
    data_error_flags = features.groupBy("error_type").agg(
        expr(f"avg(int({_HAS_DEFECT})) >= {DATA_ERROR_SHARE} AS is_about_data")
    )
    with_pattern_counts = with_group_aggregates(
        features, ["error_type", "pattern"], {"alike": count("*")}, spread_by="dlq_id"
    )
    cause_expr = f"""
        CASE WHEN is_about_data AND {_HAS_DEFECT} THEN array('bad_data', error_type || ': ' || payload_shape)
             WHEN started_at IS NOT NULL THEN array('outage', source_name || ' failing from ' || started_at)
             WHEN alike > 1 AND pattern <> '' THEN array('recurring', error_type || ': ' || pattern)
             ELSE array('unexplained', error_type) END"""
    return (
        with_pattern_counts.join(broadcast_if_small(data_error_flags), "error_type")
        .withColumn("explanation", expr(cause_expr))
        .selectExpr(
            *_ENTRY_COLUMNS,
            "failed_at",
            "explanation[0] AS cause_kind",
            "explanation[1] AS cause",
        )
    )
