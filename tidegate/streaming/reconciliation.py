"""Streaming reconciliation of order totals against line items from a separate stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidegate.operators.deduplication import latest_per_key
from tidegate.operators.frames import union_by_name
from tidegate.operators.reconciliation import reconcile_totals
from tidegate.plans.orders import (
    LINE_KEY,
    LINE_VERSION,
    ORDER_KEY,
    STAGED_VERSION,
    get_latest_lines,
)
from tidegate.plans.outputs import Outputs
from tidegate.session import cached, run_concurrently
from tidegate.sinks.keyed import KeyedTable
from tidegate.sources.tables import read_table_stream
from tidegate.streaming.runner import start_stream, await_queries

_TOTALS_SCHEMA = (
    "order_id BIGINT, total DECIMAL(18,2), last_seen TIMESTAMP_NTZ, stage_id BIGINT"
)
_LINES_SCHEMA = "order_id BIGINT, line_no INT, amount DECIMAL(18,2), extracted_at TIMESTAMP_NTZ, line_id BIGINT"
_RESULTS_SCHEMA = "order_id BIGINT, total DECIMAL(18,2), line_count BIGINT, line_sum DECIMAL(38,2), verdict STRING"


class TotalReconciliation:
    """Maintains one row per order in ``verdicts``: ``waiting`` (no lines yet), ``match`` or ``mismatch``.

    The latest total of each order and the latest version of each line are persisted in tables, so either
    side may arrive first, with any delay. Each micro-batch reconciles only the orders it affects.
    """

    def __init__(self, spark: SparkSession, output: str | None = None) -> None:
        self.outputs = Outputs(spark, output)
        path = self.outputs.path
        self._totals = KeyedTable(
            spark, path("totals"), ORDER_KEY, STAGED_VERSION, _TOTALS_SCHEMA
        )
        self._lines = KeyedTable(
            spark, path("lines"), LINE_KEY, LINE_VERSION, _LINES_SCHEMA
        )
        self.verdicts = KeyedTable(
            spark, path("verdicts"), ORDER_KEY, schema=_RESULTS_SCHEMA
        )

    def start(
        self,
        orders_df: DataFrame,
        lines_df: DataFrame,
        trigger_interval: str | None = None,
    ) -> list[StreamingQuery]:
        """Start or resume the job on a stream of staged orders and a stream of order lines."""
        totals_df = orders_df.select("order_id", "total", *STAGED_VERSION)
        combined_df = union_by_name(
            [totals_df, lines_df.select(*LINE_KEY, "amount", *LINE_VERSION)]
        )
        return [
            start_stream(
                combined_df, self._take, self.outputs.path("progress"), trigger_interval
            )
        ]

    def _take(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            self._reconcile(batch_df)

    def _reconcile(self, batch_df: DataFrame) -> None:
        totals_df = latest_per_key(
            batch_df.filter("stage_id IS NOT NULL"), ORDER_KEY, STAGED_VERSION
        )
        run_concurrently(
            batch_df.sparkSession,
            lambda: self._totals.load(totals_df),
            lambda: self._lines.load(get_latest_lines(batch_df)),
        )
        affected_keys_df = batch_df.select("order_id").distinct()
        orders_df = self._totals.read_around(affected_keys_df).join(
            affected_keys_df, "order_id", "left_semi"
        )
        reconciled_df = reconcile_totals(
            orders_df,
            "total",
            self._lines.read_around(affected_keys_df),
            "amount",
            ORDER_KEY,
        )
        self.verdicts.put(reconciled_df.replace("no_lines", "waiting", "verdict"))


def stream_reconcile_totals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile all available staged orders and order lines, and return the results."""
    job = TotalReconciliation(spark, output)
    orders_df = read_table_stream(spark, data_dir, "load_batches")
    await_queries(
        job.start(orders_df, read_table_stream(spark, data_dir, "order_lines"))
    )
    return job.verdicts.read()
