"""Routing of new dead-letter queue entries to retry or manual review."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tidegate.envelope import field
from tidegate.operators.deduplication import latest_per_key
from tidegate.operators.failures import TRANSIENT, ErrorTypes, classify_failures
from tidegate.operators.frames import union_by_name
from tidegate.operators.retries import filter_unresolved
from tidegate.plans.outputs import Outputs
from tidegate.policies import RetryPolicy
from tidegate.session import run_concurrently
from tidegate.sinks.keyed import KeyedTable
from tidegate.sources.tables import SCHEMAS
from tidegate.streaming.runner import start_stream


class DeadLetterRouter:
    """Writes each unresolved entry exactly once, with all its columns, to the ``retry`` or ``review`` table.

    Transient failures with attempts remaining are routed to retry. All others go to manual review with a
    ``reason`` of ``exhausted``, ``permanent`` or ``unclassified``.
    """

    def __init__(
        self,
        spark: SparkSession,
        error_types: ErrorTypes = None,
        output: str | None = None,
        policy: RetryPolicy = RetryPolicy(),
    ) -> None:
        self.outputs = Outputs(spark, output)
        self._error_types = error_types
        self._policy = policy
        schema = f"{SCHEMAS['dead_letters']}, lane STRING, reason STRING"
        self.lanes = {
            route: KeyedTable(
                spark, self.outputs.path(route), ["dlq_id"], schema=schema
            )
            for route in ("retry", "review")
        }

    def start(
        self, dlq_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the job on a stream of dead-letter queue entries."""
        exhausted_expr = (
            f"failure_class = '{TRANSIENT}' AND attempts >= {self._policy.max_attempts}"
        )
        routed_df = (
            classify_failures(filter_unresolved(dlq_df), self._error_types)
            .withColumn(
                "reason", expr(f"IF({exhausted_expr}, 'exhausted', failure_class)")
            )
            .withColumn("lane", expr(f"IF(reason = '{TRANSIENT}', 'retry', 'review')"))
        )
        return [
            start_stream(
                routed_df, self._write, self.outputs.path("progress"), trigger_interval
            )
        ]

    def routed(self) -> DataFrame:
        """Return the union of the retry and review tables."""
        return union_by_name([table.read() for table in self.lanes.values()])

    def _write(self, batch_df: DataFrame, label: str) -> None:
        def write_route(route: str) -> None:
            route_df = batch_df.filter(field("lane") == route)
            self.lanes[route].insert_new(
                latest_per_key(route_df, ["dlq_id"], ["attempts"])
            )

        run_concurrently(
            batch_df.sparkSession,
            *[partial(write_route, route) for route in self.lanes],
        )
