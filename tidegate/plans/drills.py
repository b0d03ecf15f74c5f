"""Fault-injection drills for the failures that loads are designed to tolerate.

Each drill runs a real load, injects one fault, recovers, and returns a result that should
match a fault-free load. Run them to validate new storage before relying on it.
"""

from __future__ import annotations

from collections import Counter
from contextlib import closing, suppress
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from typing import Any

import pyarrow as pa
import pyarrow.fs
import pyarrow.parquet
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import to_arrow_schema

from tidegate.envelope import POSITION, field
from tidegate.errors import LoadError, PermanentError
from tidegate.functions.times import week_start
from tidegate.logs import RunLog
from tidegate.operators.frames import collect_metadata_rows
from tidegate.plans.backfill import Backfill
from tidegate.plans.ingest import ingest
from tidegate.plans.orders import (
    ORDER_FEED,
    ORDER_KEY,
    STAGED_VERSION,
    STORED_FIELDS,
    to_feed_records,
    build_order_spec,
)
from tidegate.plans.outputs import Outputs
from tidegate.plans.replay import replay, filter_retryable
from tidegate.plans.source_runs import (
    ensure_orders_table,
    replay_into,
    run_sources_into,
)
from tidegate.plans.spec import RECORD_KEY
from tidegate.plans.user_loads import load_through
from tidegate.policies import RetryPolicy
from tidegate.session import run_concurrently
from tidegate.sinks.interfaces import CheckpointStore, LoadReport
from tidegate.sinks.keyed import KeyedTable
from tidegate.sources.extractors import Extraction, ExtractorRegistry
from tidegate.sources.tables import RAW_ORDER_SCHEMA, read_table
from tidegate.storage import Folder


class SimulatedCrash(Exception):
    """Raised to abort a run, simulating a node failure."""


@dataclass
class CrashingCheckpointStore:
    """A checkpoint store that allows ``saves_left`` saves, then raises ``SimulatedCrash`` instead of saving."""

    store: CheckpointStore
    saves_left: int

    def read(self) -> DataFrame:
        return self.store.read()

    def save(self, checkpoints: DataFrame) -> None:
        if not self.saves_left:
            raise SimulatedCrash("stopped between a batch's writes and its checkpoint")
        self.saves_left -= 1
        self.store.save(checkpoints)


@dataclass(frozen=True)
class UnreachableDestination:
    """A destination that simulates an outage by failing every load."""

    keys: tuple[str, ...]

    def load(self, batch: DataFrame, label: str | None = None) -> LoadReport:
        raise LoadError("the destination is down")


class RefusedBatchError(PermanentError):
    """Raised when a loader permanently rejects a batch."""


class FlakyLoader:
    """A fault-injecting loader that writes one Parquet file per accepted batch, dropping rows with a zero total.

    A batch fails transiently once per negative total, and is rejected permanently if any status is null.
    """

    def __init__(self, folder_uri: str, schema: pa.Schema) -> None:
        self._folder_uri = folder_uri
        self._schema = schema
        self._tries: Counter = Counter()

    def __call__(self, records: list[dict[str, Any]]) -> int:
        batch_id = records[0]["batch_id"]
        self._tries[batch_id] += 1
        if self._tries[batch_id] <= sum(record["total"] < 0 for record in records):
            raise LoadError("the destination is busy")
        if any(record["status"] is None for record in records):
            raise RefusedBatchError("a row has no status")
        table = pa.Table.from_pylist(
            [record for record in records if record["total"]], self._schema
        )
        filesystem, folder = pyarrow.fs.FileSystem.from_uri(self._folder_uri)
        filesystem.create_dir(folder)
        pyarrow.parquet.write_table(
            table, f"{folder}/batch-{batch_id}.parquet", filesystem=filesystem
        )
        return table.num_rows


def ingest_resume_after_crash(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the feed by week, crash halfway just before a checkpoint, resume, and return the ledger."""
    outputs = Outputs(spark, output)
    records = to_feed_records(read_table(spark, data_dir, "order_feed"))
    spec = build_order_spec(
        KeyedTable(spark, outputs.destination, ORDER_KEY, ["last_seen"]), outputs
    )
    make_backfill = partial(Backfill, spark, "order_feed", outputs.path("backfill"))

    weeks = make_backfill(spec).prepare(records, week_start(field("extracted_at")))
    crashing_store = CrashingCheckpointStore(
        outputs.checkpoints, saves_left=len(weeks) // 2
    )
    with suppress(SimulatedCrash):
        make_backfill(replace(spec, checkpoints=crashing_store)).run()

    restarted = make_backfill(spec)
    restarted.run()
    column_renames = {
        "batch_start": "week_start",
        "inserted_so_far": "destination_rows",
    }
    return restarted.ledger.read().withColumnsRenamed(column_renames)


def ingest_outage_recovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the feed with simulated weekend outages, replay the dead letters, and return the destination table.

    ``replayed`` marks the rows loaded from the dead-letter queue. Permanent failures stay in the queue.
    """
    outputs = Outputs(spark, output)
    records = to_feed_records(read_table(spark, data_dir, "order_feed", spread=True))
    orders = KeyedTable(
        spark, outputs.destination, ORDER_KEY, ["last_seen", "record_id"]
    )
    columns = [*STORED_FIELDS, f"{POSITION} AS record_id"]

    spec = build_order_spec(orders, outputs, [*columns, "false AS replayed"])
    outage_spec = replace(spec, destination=UnreachableDestination(ORDER_KEY))
    is_weekend = expr("weekday(date(extracted_at)) >= 5")
    run_concurrently(
        spark,
        lambda: ingest(
            Extraction(records.where(~is_weekend)), spec, RunLog(extractor="orders")
        ),
        lambda: ingest(
            Extraction(records.where(is_weekend)),
            outage_spec,
            RunLog(extractor="orders"),
        ),
    )

    retryable = filter_retryable(outputs.dead_letters.read(), RetryPolicy())
    replay(
        retryable,
        replace(spec, columns=[*columns, "true AS replayed"]),
        RAW_ORDER_SCHEMA,
    )
    return orders.read().select(
        "order_id", RECORD_KEY, "record_id", "total", "last_seen", "replayed"
    )


def upsert_concurrent_writers(
    spark: SparkSession, data_dir: str, output: str | None = None, num_writers: int = 2
) -> DataFrame:
    """Split the staged batches across writers that concurrently upsert into one table, and return the table.

    On a commit conflict, a writer retries against the newly committed table, so every order ends up
    at its latest version regardless of how the writes interleave.
    """
    open_table = partial(
        KeyedTable, spark, Outputs(spark, output).destination, ORDER_KEY, STAGED_VERSION
    )
    stored = read_table(spark, data_dir, "order_store")
    open_table().initialize(stored.selectExpr("*", "CAST(NULL AS BIGINT) AS stage_id"))
    staged = read_table(spark, data_dir, "load_batches")

    def run_writer(writer_id: int) -> None:
        with RunLog(source=f"writer-{writer_id}").running() as run:
            assigned_batches = staged.where(
                f"pmod(batch_id, {num_writers}) = {writer_id}"
            )
            report = open_table().upsert(
                assigned_batches.select(*STORED_FIELDS, "stage_id")
            )
            run.event("batch_loaded", written=report.written)

    run_concurrently(
        spark, *[partial(run_writer, writer_id) for writer_id in range(num_writers)]
    )
    return (
        open_table()
        .read()
        .select("order_id", "status", "total", "last_seen", "stage_id")
    )


def run_and_replay_database(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the feed's sources while an embedded database rejects app sources, then replay and return the table.

    ``replayed`` marks the rows loaded from the dead-letter queue.
    """
    outputs = Outputs(spark, output)
    database = outputs.embedded_database()
    registry = ExtractorRegistry({"orders": ORDER_FEED})
    orders = ensure_orders_table(database)
    queue_path = outputs.path("dead_letters")
    order_sources = (
        read_table(spark, data_dir, "feed_sources")
        .where("extractor = 'orders'")
        .select("source_name")
    )
    source_names = [row["source_name"] for row in collect_metadata_rows(order_sources)]

    with closing(database.connect()) as connection:
        connection.execute(
            f"CREATE TRIGGER IF NOT EXISTS outage BEFORE INSERT ON {orders.name} WHEN new.source_name GLOB 'app_*'"
            " BEGIN SELECT raise(ABORT, 'the source is locked out'); END"
        )
        run_sources_into(
            spark,
            data_dir,
            source_names,
            database,
            queue_path,
            outputs.path("checkpoints"),
            registry,
        )
        connection.execute("DROP TRIGGER outage")
    replay_into(spark, data_dir, database, queue_path, registry, as_of=datetime.max)
    return orders.read(spark).drop("line_no")


def load_with_user_sinks(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: RetryPolicy = RetryPolicy(3, 0.001),
) -> DataFrame:
    """Load the staged batches with a ``FlakyLoader`` and return each batch's receipt and dead-letter count."""
    outputs = Outputs(spark, output)
    staged = read_table(spark, data_dir, "load_batches")
    receipts = load_through(
        staged,
        FlakyLoader(
            Folder(spark, outputs.destination).uri_of(), to_arrow_schema(staged.schema)
        ),
        outputs.dead_letters,
        outputs.checkpoints,
        source="load_batches",
        batch_column="batch_id",
        position_column="stage_id",
        policy=policy,
    )
    dead_letter_counts = (
        outputs.dead_letters.read()
        .groupBy(expr("bigint(source_ref) AS batch_id"))
        .count()
    )
    return receipts.join(dead_letter_counts, "batch_id", "left").selectExpr(
        "batch_id",
        "received",
        "attempts",
        "written",
        "zeroifnull(count) AS queued",
        "error_type",
        "failure_class",
    )
