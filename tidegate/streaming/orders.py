"""Streaming ingestion and deduplication of the order feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tidegate.envelope import failed, healthy
from tidegate.operators.failures import dead_letter
from tidegate.operators.keying import idempotency_key
from tidegate.plans.orders import (
    ORDER_KEY,
    STORED_FIELDS,
    VERSION_FIELDS,
    to_feed_records,
    build_order_spec,
    validate_fields,
)
from tidegate.plans.outputs import Outputs
from tidegate.plans.spec import RECORD_KEY
from tidegate.sinks.keyed import KeyedTable
from tidegate.sinks.parquet import ParquetTable
from tidegate.sources.tables import STORED_ORDER_SCHEMA
from tidegate.streaming.ingest import ingest_stream
from tidegate.streaming.runner import start_deduplicated_stream, start_stream


class OrderIngestion:
    """Upserts each order's latest valid record into ``orders`` and dead-letters each rejected record once."""

    def __init__(self, spark: SparkSession, output: str | None = None) -> None:
        self.outputs = Outputs(spark, output)
        schema = f"{STORED_ORDER_SCHEMA}, record_id BIGINT, {RECORD_KEY} STRING"
        version_columns = ["last_seen", "record_id"]
        self.orders = KeyedTable(
            spark, self.outputs.destination, ORDER_KEY, version_columns, schema
        )

    def start(
        self, feed_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the job on a stream of feed rows."""
        spec = build_order_spec(
            self.orders, self.outputs, [*STORED_FIELDS, "record_id"]
        )
        return [
            ingest_stream(
                to_feed_records(feed_df),
                spec,
                self.outputs.path("progress"),
                trigger_interval,
            )
        ]


class VersionDeduplication:
    """Appends each order version to ``versions`` exactly once, regardless of duplicates or late arrivals.

    A version is identified by ``order_id`` and ``last_seen``. Records where either is invalid are dead-lettered.
    """

    def __init__(self, spark: SparkSession, output: str | None = None) -> None:
        self.outputs = Outputs(spark, output)
        schema = f"order_id BIGINT, last_seen TIMESTAMP_NTZ, {RECORD_KEY} STRING, record_id BIGINT"
        self.versions = ParquetTable(spark, self.outputs.path("versions"), schema)

    def start(
        self, feed_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the job. Rejected records use a separate query to keep payloads out of the state store."""
        validated_df = validate_fields(to_feed_records(feed_df), VERSION_FIELDS)
        versions_df = healthy(validated_df).select(*VERSION_FIELDS, "record_id")
        checkpoint_dir = self.outputs.path("progress")
        return [
            start_deduplicated_stream(
                versions_df,
                VERSION_FIELDS,
                self._append,
                f"{checkpoint_dir}/versions",
                trigger_interval,
            ),
            start_stream(
                failed(validated_df).drop(*feed_df.columns),
                self._queue,
                f"{checkpoint_dir}/rejects",
                trigger_interval,
            ),
        ]

    def _append(self, versions_df: DataFrame, label: str) -> None:
        keyed_df = idempotency_key(versions_df, VERSION_FIELDS, name=RECORD_KEY)
        self.versions.append(
            keyed_df.select(*VERSION_FIELDS, RECORD_KEY, "record_id"), label
        )

    def _queue(self, rejected_df: DataFrame, label: str) -> None:
        self.outputs.dead_letters.send(dead_letter(rejected_df, label))
