"""Tests that job results are unchanged when tables and queues are treated as large and reads are pruned per batch."""

from contextlib import closing
from pathlib import Path

import pytest
from pyspark import SparkFiles
from pyspark.sql.functions import udf
from pyspark.testing.utils import eventually

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    get_physical_plan,
    read_rows,
    write_tables,
)
from tidegate import Database, DatabaseTable, DeadLetterQueue, dead_letter, validate
from tidegate.envelope import keep_raw_fields
from tidegate.plans import drills, drills_sql
from tidegate.plans.orders_sql import LATEST_FEED_ORDERS, VALIDATED_FEED
from tidegate.plans.outputs import Outputs
from tidegate.session import session_with_shuffle_cleanup
from tidegate.sinks import keyed
from tidegate.sources.tables import read_table_stream
from tidegate.storage import materialize
from tidegate.streaming.orders import OrderIngestion, VersionDeduplication
from tidegate.streaming.runner import start_stream, await_queries
from tidegate.streaming.watched import FolderIngestion, read_landing_stream


@pytest.fixture(autouse=True)
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(keyed, "LARGE_TABLE_BYTES", 0)


def assert_unresolved_dead_letters(outputs, condition, data_dir):
    entries_df = (
        outputs.dead_letters.read().filter("resolved_at IS NULL").select("position")
    )
    assert_matches_sql(
        entries_df,
        f"SELECT record_id AS position FROM ({VALIDATED_FEED}) WHERE {condition}",
        data_dir,
    )


@pytest.mark.parametrize("max_keys", [1, 100])
def test_large_dlq_inserts_only_new_entries(
    spark, frame, tmp_path, monkeypatch, max_keys
):
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", max_keys)
    queue = DeadLetterQueue(spark, tmp_path)

    def send(ids):
        return queue.send(
            dead_letter(
                validate(keep_raw_fields(frame("id STRING", *zip(ids))), "id INT")
            )
        )

    assert [send("xx"), send("xxxy")] == [2, 2]
    assert_rows_equal(
        queue.read().groupBy("payload").count(), [('{"id":"x"}', 3), ('{"id":"y"}', 1)]
    )


def test_outage_failures_are_replayed_from_large_dlq(spark, awkward_dir, tmp_path):
    orders_df = drills.ingest_outage_recovery(spark, awkward_dir, tmp_path)
    assert_matches_sql(orders_df, drills_sql.ORDERS_AFTER_OUTAGE, awkward_dir)
    assert_unresolved_dead_letters(
        Outputs(spark, tmp_path), "failure IS NOT NULL", awkward_dir
    )


def test_resumed_backfill_adds_no_duplicates_to_large_dlq(spark, awkward_dir, tmp_path):
    ledger_df = drills.ingest_resume_after_crash(spark, awkward_dir, tmp_path)
    assert_matches_sql(ledger_df, drills_sql.WEEKLY_LEDGER, awkward_dir)
    assert_unresolved_dead_letters(
        Outputs(spark, tmp_path), "failure IS NOT NULL", awkward_dir
    )


def test_streamed_orders_are_loaded_or_dead_lettered_with_large_tables(
    spark, awkward_dir, tmp_path
):
    job = OrderIngestion(spark, tmp_path)
    await_queries(
        job.start(
            read_table_stream(spark, awkward_dir, "order_feed", files_per_batch=1)
        )
    )
    orders_df = job.orders.read().drop("record_key")
    assert_matches_sql(
        orders_df,
        f"SELECT {', '.join(orders_df.columns)} FROM ({LATEST_FEED_ORDERS})",
        awkward_dir,
    )
    assert_unresolved_dead_letters(job.outputs, "failure IS NOT NULL", awkward_dir)


def test_few_but_long_keys_are_not_broadcast(spark, tmp_path):
    df = spark.range(1000).selectExpr("rpad(string(id), 10000, 'x') AS name")
    table = keyed.KeyedTable(spark, tmp_path, ["name"])
    table.initialize(df.filter("name LIKE '7x%'"))
    assert "BroadcastHashJoin" not in get_physical_plan(table.read_around(df))
    assert table.insert_new(df) == 999


def test_keys_are_broadcast_only_when_batch_is_small_relative_to_table(spark, tmp_path):
    table = keyed.KeyedTable(spark, tmp_path, ["id"])
    table.initialize(spark.range(200_000))
    small_df = spark.range(199_950, 200_050)
    large_df = spark.range(150_000, 250_000)
    assert [
        "BroadcastHashJoin" in get_physical_plan(table.read_around(df))
        for df in (small_df, large_df)
    ] == [True, False]
    assert [table.load(df).inserted for df in (small_df, large_df)] == [50, 49_950]


def test_database_load_failures_are_replayed_from_large_dlq(
    spark, awkward_dir, tmp_path
):
    source_names = ("app_one", "shop_two")
    feed = [
        {**row, "source_name": source_names[row["record_id"] % 2]}
        for row in read_rows(awkward_dir, "order_feed")
    ]
    sources = [{"source_name": name, "extractor": "orders"} for name in source_names]
    data_dir = write_tables(tmp_path / "in", order_feed=feed, feed_sources=sources)
    orders_df = drills.run_and_replay_database(spark, data_dir, tmp_path)
    assert_matches_sql(orders_df, drills_sql.ORDERS_AFTER_DATABASE_REPLAY, data_dir)
    load_errors_df = (
        Outputs(spark, tmp_path).dead_letters.read().filter("error_type = 'LoadError'")
    )
    assert_rows_equal(
        load_errors_df.selectExpr("resolved_at IS NOT NULL").distinct(), [(True,)]
    )


def test_large_dlq_evaluates_new_entries_once_and_leaves_no_temp_data(
    spark, frame, tmp_path
):
    queue = DeadLetterQueue(spark, tmp_path)
    eval_count = spark.sparkContext.accumulator(0)
    first, second = (
        dead_letter(validate(keep_raw_fields(frame("id STRING", *zip(ids))), "id INT"))
        for ids in ("x", "xyz")
    )
    counting_udf = udf(lambda entry_id: eval_count.add(1) or entry_id)
    assert [
        queue.send(first),
        queue.send(second.withColumn("entry_id", counting_udf("entry_id"))),
    ] == [1, 2]
    assert eval_count.value == 3
    assert queue.table.files.unused_folders() == []


def test_materialize_leaves_no_shuffle_files_and_preserves_session_conf(spark):
    local_dir = Path(SparkFiles.getRootDirectory()).parents[1]
    existing_files = set(local_dir.glob("blockmgr-*/*/shuffle_*"))
    original_conf = spark.conf.getAll
    df = session_with_shuffle_cleanup(spark).range(1000).repartition(3)
    materialized_df = materialize(df)
    eventually(timeout=5)(
        lambda: set(local_dir.glob("blockmgr-*/*/shuffle_*")) <= existing_files
    )()
    assert materialized_df.count() == 1000 and spark.conf.getAll == original_conf


def test_sqlite_wal_is_truncated_after_load(spark, tmp_path):
    df = spark.range(80).selectExpr("id", "repeat('x', 1000000) AS note")
    table = DatabaseTable(
        Database(f"sqlite:///{tmp_path}/notes.db", 1), "notes", df.schema, ["id"]
    )
    table.create()
    with closing(table.database.connect()) as reader_conn:
        assert reader_conn.execute("SELECT count(*) FROM notes").fetchall() == [(0,)]
        assert table.load(df).written == 80
        assert (tmp_path / "notes.db-wal").stat().st_size == 0
        assert reader_conn.execute("SELECT count(*) FROM notes").fetchall() == [(80,)]


def test_streaming_deduplication_sends_rejects_to_large_dlq(
    spark, awkward_dir, tmp_path
):
    job = VersionDeduplication(spark, tmp_path)
    await_queries(
        job.start(
            read_table_stream(spark, awkward_dir, "order_feed", files_per_batch=1)
        )
    )
    null_key_condition = "order_id IS NULL OR last_seen IS NULL"
    expected_sql = f"SELECT DISTINCT order_id, last_seen FROM ({VALIDATED_FEED}) WHERE NOT ({null_key_condition})"
    assert_matches_sql(
        job.versions.read().select("order_id", "last_seen"), expected_sql, awkward_dir
    )
    assert_unresolved_dead_letters(job.outputs, null_key_condition, awkward_dir)


def test_tables_use_session_compression_codec(spark, tmp_path):
    gzip_session = spark.newSession()
    gzip_session.conf.set("spark.sql.parquet.compression.codec", "gzip")
    keyed.KeyedTable(gzip_session, tmp_path, ["id"]).initialize(gzip_session.range(3))
    assert {file.suffixes[-2] for file in tmp_path.rglob("part-*.parquet")} == {".gz"}


def write_order_files(landing_dir, file_ids):
    """Write synthetic CSV files, each containing a version of order 1 and an invalid record."""
    (landing_dir / "source=shop").mkdir(parents=True, exist_ok=True)
    for file_id in file_ids:
        (landing_dir / "source=shop" / f"{file_id}.csv").write_text(
            "order_id,total,last_seen\n1,2,2025-03-01 10:00:00\nx,,"
        )


def test_folder_ingestion_sends_rejects_to_large_dlq(spark, tmp_path):
    job = FolderIngestion(spark, tmp_path / "out")
    for file_id in (2, 1):
        write_order_files(tmp_path / "drop", [file_id])
        await_queries(job.start(read_landing_stream(spark, f"{tmp_path}/drop")))
    expected = [
        (1, 1, "superseded"),
        (2, 1, "stored"),
        (1, 2, "ValidationError"),
        (2, 2, "ValidationError"),
    ]
    assert_rows_equal(job.trace().select("file_id", "record_no", "outcome"), expected)


def test_small_files_are_packed_into_few_partitions_without_changing_session_conf(
    spark, tmp_path
):
    cores = spark.sparkContext.defaultParallelism
    batch_stats = []
    write_order_files(tmp_path / "drop", range(100 * cores))
    original_conf = spark.conf.getAll
    files_df = read_landing_stream(spark, f"{tmp_path}/drop")
    assert files_df.sparkSession is spark and spark.conf.getAll == original_conf

    def record_batch_stats(batch_df, label):
        batch_stats.append(
            (batch_df.count(), batch_df.rdd.getNumPartitions() <= 2 * cores)
        )

    await_queries([start_stream(files_df, record_batch_stats, f"{tmp_path}/progress")])
    assert batch_stats == [(100 * cores, True)]
