"""Order ingestion jobs for the order feed and landed files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tidegate.envelope import LINE, POSITION, field
from tidegate.logs import RunLog
from tidegate.operators.frames import to_struct_type
from tidegate.plans.ingest import ingest
from tidegate.plans.orders import (
    CSV_FIELDS,
    CSV_FILES,
    JSON_LINES_FILES,
    ORDER_FEED,
    ORDER_KEY,
    STORED_FIELDS,
    build_order_spec,
    with_order_key,
)
from tidegate.plans.outputs import Outputs
from tidegate.plans.spec import RECORD_KEY
from tidegate.sinks.database import Database, DatabaseTable
from tidegate.sinks.keyed import KeyedTable
from tidegate.sources.extractors import FileExtractor
from tidegate.sources.tables import STORED_ORDER_SCHEMA, read_table


def ingest_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the order feed into the stored orders and return the destination table.

    The latest record for each order replaces the stored row unless that row is newer. Records that fail
    validation or reconciliation go to the dead-letter queue, and each source's checkpoint is saved last.
    The first run reads the full feed and writes the merged table; later runs write only changed rows.
    """
    outputs = Outputs(spark, output)
    orders = KeyedTable(
        spark,
        outputs.destination,
        ORDER_KEY,
        ["last_seen"],
        rewrite=outputs.is_first_run(),
    )
    orders.initialize(with_order_key(read_table(spark, data_dir, "order_store")))
    feed = ORDER_FEED.extract(
        read_table(spark, data_dir, "order_feed", spread=True),
        outputs.checkpoints.read(),
    )
    ingest(feed, build_order_spec(orders, outputs), RunLog(extractor="orders"))
    return orders.read().select("order_id", RECORD_KEY, *STORED_FIELDS[1:])


def ingest_csv_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest landed CSV files with any encoding and column order, and return the order table.

    Files with access, decoding or quoting errors are dead-lettered as a whole. Invalid records are
    dead-lettered individually.
    """
    return _ingest_files(spark, data_dir, output, "csv", CSV_FILES, CSV_FIELDS[1:])


def ingest_jsonl_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest landed JSON Lines files and return the order table.

    Corrupt lines, invalid orders and orders whose total does not match their line items are
    dead-lettered with the original raw line.
    """
    value_columns = ("status", "total", "last_seen", "line_count")
    return _ingest_files(
        spark, data_dir, output, "jsonl", JSON_LINES_FILES, value_columns
    )


def load_orders_into(
    database: Database, spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert new feed records into the ``orders`` table of ``database`` and return its contents.

    The first run seeds the table from the stored orders. ``record_id`` identifies the record that last
    updated a row. Records in a failed transaction are dead-lettered as ``LoadError``.
    """
    outputs = Outputs(spark, output)
    schema = to_struct_type(f"{STORED_ORDER_SCHEMA}, record_id BIGINT")
    orders = DatabaseTable(database, "orders", schema, ORDER_KEY, ["last_seen"])
    orders.create()
    if outputs.is_first_run():
        stored_df = read_table(spark, data_dir, "order_store")
        orders.load(
            stored_df.selectExpr("*", "CAST(NULL AS BIGINT) AS record_id")
        ).require_whole()
    checkpoints_df = outputs.resume_from(
        read_table(spark, data_dir, "saved_checkpoints")
    )
    feed = ORDER_FEED.extract(
        read_table(spark, data_dir, "order_feed", spread=True), checkpoints_df
    )
    ingest(
        feed,
        build_order_spec(orders, outputs, schema.names),
        RunLog(extractor="orders"),
    )
    return orders.read(spark)


def ingest_into_database(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run ``load_orders_into`` against an embedded database in the output directory."""
    outputs = Outputs(spark, output)
    return load_orders_into(
        outputs.embedded_database(), spark, data_dir, outputs.folder
    )


def _ingest_files(
    spark: SparkSession,
    data_dir: str,
    output: str | None,
    file_format: str,
    extractor: FileExtractor,
    value_columns: Sequence[str],
) -> DataFrame:
    outputs = Outputs(spark, output)
    files_df = read_table(spark, data_dir, "landed_files", spread=True).filter(
        field("file_format") == file_format
    )
    orders = KeyedTable(spark, outputs.destination, ORDER_KEY, ["last_seen", "file_id"])
    columns = ["order_id", *value_columns, f"{POSITION} AS file_id"]
    spec = build_order_spec(orders, outputs, columns, tie_break=(POSITION, LINE))
    ingest(
        extractor.extract(files_df, outputs.checkpoints.read()),
        spec,
        RunLog(extractor=file_format),
    )
    return orders.read().select("order_id", RECORD_KEY, *value_columns, "file_id")
