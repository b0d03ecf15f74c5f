"""Streaming monitors for high failure rates and outages.

Both monitors deduplicate using streaming state, aggregate each micro-batch into partial counts, and merge
these into a stored table. A late record therefore updates its window or burst however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tidegate.envelope import error_type
from tidegate.errors import TransformError, ValidationError
from tidegate.operators.bursts import (
    BUCKET_KEYS,
    BUCKET_AGGREGATES,
    aggregate_failures_by_bucket,
    summarize_bursts,
)
from tidegate.operators.failures import ErrorTypes
from tidegate.operators.retries import transient
from tidegate.plans.orders import judge_orders
from tidegate.plans.outputs import Outputs
from tidegate.policies import OutagePolicy
from tidegate.sinks.keyed import KeyedTable
from tidegate.sources.tables import read_table_stream, read_table
from tidegate.streaming.runner import start_deduplicated_stream, await_queries

WINDOW_DURATION = "24 hours"
SLIDE_DURATION = "6 hours"

# A window raises an alert when its error count reaches the count threshold and its error rate exceeds the rate threshold.
ALERT_ERROR_COUNT_THRESHOLD = 5
ALERT_ERROR_RATE_THRESHOLD = 0.25

_COUNT_COLUMNS = ("extracted", "validation_errors", "transform_errors")


class FailureRateMonitor:
    """Counts total and rejected records per source in sliding windows over extraction time."""

    def __init__(self, spark: SparkSession, output: str | None = None) -> None:
        self.outputs = Outputs(spark, output)
        counts_schema = ", ".join(f"{name} BIGINT" for name in _COUNT_COLUMNS)
        self.windows = KeyedTable(
            spark,
            self.outputs.path("windows"),
            ["source_name", "window_start"],
            schema=f"source_name STRING, window_start TIMESTAMP_NTZ, {counts_schema}",
        )

    def start(
        self, feed_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the job on a stream of feed rows."""
        validated_df = judge_orders(feed_df).select(
            "record_id", "source_name", "extracted_at", error_type()
        )
        checkpoint_dir = self.outputs.path("progress")
        return [
            start_deduplicated_stream(
                validated_df,
                validated_df.columns,
                self._count,
                checkpoint_dir,
                trigger_interval,
            )
        ]

    def rates(self) -> DataFrame:
        """Return all windows so far, with their counts and an ``alert`` flag."""
        errors_expr = "validation_errors + transform_errors"
        alert_expr = f"{errors_expr} >= {ALERT_ERROR_COUNT_THRESHOLD} AND {errors_expr} > {ALERT_ERROR_RATE_THRESHOLD} * extracted"
        return self.windows.read().withColumn("alert", expr(alert_expr))

    def _count(self, batch_df: DataFrame, label: str) -> None:
        window = F.window("extracted_at", WINDOW_DURATION, SLIDE_DURATION)
        counts_df = batch_df.groupBy("source_name", window).agg(
            expr("count(*) AS extracted"),
            expr(
                f"count_if(error_type = '{ValidationError.__name__}') AS validation_errors"
            ),
            expr(
                f"count_if(error_type = '{TransformError.__name__}') AS transform_errors"
            ),
        )
        partial_counts_df = counts_df.selectExpr(
            "source_name", "window.start AS window_start", *_COUNT_COLUMNS
        )
        self.windows.accumulate(
            partial_counts_df, dict.fromkeys(_COUNT_COLUMNS, F.sum), label
        )


class OutageMonitor:
    """Detects outages, defined as bursts of transient failures from a single source."""

    def __init__(
        self,
        spark: SparkSession,
        error_types: ErrorTypes = None,
        output: str | None = None,
        policy: OutagePolicy = OutagePolicy(),
    ) -> None:
        self.outputs = Outputs(spark, output)
        self._error_types = error_types
        self._policy = policy
        schema = (
            "source_name STRING, cell BIGINT, error_type STRING, failures BIGINT, "
            "first_at TIMESTAMP_NTZ, last_at TIMESTAMP_NTZ"
        )
        self.cells = KeyedTable(
            spark, self.outputs.path("cells"), BUCKET_KEYS, schema=schema
        )

    def start(
        self, dlq_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the job on a stream of dead-letter queue entries."""
        failures_df = dlq_df.select("dlq_id", "source_name", "error_type", "failed_at")
        failures_df = transient(failures_df, self._error_types)
        checkpoint_dir = self.outputs.path("progress")
        return [
            start_deduplicated_stream(
                failures_df,
                failures_df.columns,
                self._count,
                checkpoint_dir,
                trigger_interval,
            )
        ]

    def bursts(self) -> DataFrame:
        """Return all bursts detected so far, including ongoing ones."""
        return summarize_bursts(self.cells.read(), self._policy)

    def _count(self, failures_df: DataFrame, label: str) -> None:
        self.cells.accumulate(
            aggregate_failures_by_bucket(failures_df, self._policy),
            BUCKET_AGGREGATES,
            label,
        )


def stream_failure_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the failure rate monitor on all available feed rows and return its windows."""
    monitor = FailureRateMonitor(spark, output)
    await_queries(monitor.start(read_table_stream(spark, data_dir, "order_feed")))
    return monitor.rates()


def stream_failure_bursts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the outage monitor on all available dead-letter queue entries and return its bursts."""
    monitor = OutageMonitor(spark, read_table(spark, data_dir, "error_types"), output)
    await_queries(monitor.start(read_table_stream(spark, data_dir, "dead_letters")))
    return monitor.bursts()
