"""Helpers for running streaming queries that process micro-batches with ``foreachBatch``."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr
from pyspark.sql.streaming import StreamingQuery

from tidegate.session import cached

BatchHandler = Callable[[DataFrame, str], object]

# State is never evicted, so use RocksDB to store it on disk rather than on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_query_start_lock = threading.Lock()


def start_stream(
    stream_df: DataFrame,
    handler: BatchHandler,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Call ``handler(batch_df, label)`` for each micro-batch, resuming from ``checkpoint_dir``.

    The label is stable across replays of a micro-batch, so sinks can use it for idempotent writes. With a
    ``trigger_interval``, such as ``"1 minute"``, the query runs until it is stopped. Otherwise, it
    processes all available data and then terminates.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        # Spark disables adaptive query execution for streaming queries, but the batch handler needs it.
        with _override_spark_conf(spark, {"spark.sql.adaptive.enabled": "true"}):
            handler(batch_df, f"{query_id or checkpoint_dir}/{batch_id}")

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.foreachBatch(handle_batch)
        .outputMode("update")
        .trigger(**trigger)
    )
    conf = stream_df.sparkSession.conf
    state_store_conf = {
        name: conf.get(name, None) or value
        for name, value in _STATE_STORE_DEFAULTS.items()
    }
    # A query copies the session config at startup, so the original values can be restored right afterwards.
    with _query_start_lock, _override_spark_conf(
        stream_df.sparkSession, state_store_conf
    ):
        return writer.start(checkpointLocation=checkpoint_dir)


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all of a job's queries to terminate. If one fails, stop the rest and raise."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            continue
    finally:
        for query in queries:
            query.stop()


def start_deduplicated_stream(
    stream_df: DataFrame,
    keys: Sequence[str],
    handler: BatchHandler,
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Like ``start_stream``, but deduplicate on ``keys``, however late the duplicates arrive.

    Each non-key column is aggregated to its minimum. Unlike ``dropDuplicates``, this keeps its state in an
    aggregation, so hot keys are partially aggregated before the shuffle. A key is new if and only if all
    its rows have the same micro-batch timestamp.
    """

    def materialize_and_handle(batch_df: DataFrame, label: str) -> None:
        # State is only committed when the micro-batch is read. Force that here, as a sink may skip a replayed batch.
        with cached(batch_df):
            batch_df.count()
            handler(batch_df, label)

    grouped = stream_df.withColumn("_batch_at", current_timestamp()).groupBy(*keys)
    non_key_aggs = [
        F.min(name).alias(name) for name in stream_df.columns if name not in keys
    ]
    aggregated_df = grouped.agg(
        expr("min(_batch_at) = max(_batch_at) AS _is_new"), *non_key_aggs
    )
    return start_stream(
        aggregated_df.filter("_is_new").drop("_is_new"),
        materialize_and_handle,
        checkpoint_dir,
        trigger_interval,
    )


@contextmanager
def _override_spark_conf(
    spark: SparkSession, overrides: Mapping[str, str]
) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
