"""Test that streaming results match batch results despite micro-batch boundaries, duplicates, late data and crashes."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException

from tests import plain
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_dicts,
    read_rows,
    run_sql,
    sha256,
    write_rows,
)
from tidegate.plans.orders_sql import LATEST_FEED_ORDERS, VALIDATED_FEED, OPEN_ENTRIES
from tidegate.sinks.parquet import ParquetTable
from tidegate.sources.tables import read_table_stream, read_table
from tidegate.streaming import monitors_sql, reconciliation_sql
from tidegate.streaming.files import RawFileIngestion
from tidegate.streaming.monitors import FailureRateMonitor, OutageMonitor
from tidegate.streaming.orders import OrderIngestion, VersionDeduplication
from tidegate.streaming.reconciliation import TotalReconciliation
from tidegate.streaming.routing import DeadLetterRouter
from tidegate.streaming.runner import await_queries


@pytest.fixture
def stream_roughly(spark, awkward_dir, tmp_path, monkeypatch):
    """Return a function that streams tables into a job in two overlapping, out-of-order deliveries.

    Between deliveries, the job crashes just after committing a write to the ``crash_at`` table, so
    the restart replays a micro-batch that is already partially or fully persisted.
    """

    def run_stream(job, *tables, crash_at):
        def write_and_ingest(file_name, slice_rows):
            for table in tables:
                rows = read_rows(awkward_dir, table)
                write_rows(
                    tmp_path / "in" / f"{table}.parquet" / file_name,
                    table,
                    slice_rows(rows, len(rows) // 3),
                )
            await_queries(
                job.start(
                    *[
                        read_table_stream(
                            spark, tmp_path / "in", table, files_per_batch=1
                        )
                        for table in tables
                    ]
                )
            )

        def publish_and_crash(*args):
            ParquetTable.publish(crash_at, *args)
            raise RuntimeError("machine lost")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="machine lost"
        ):
            patch.setattr(crash_at, "publish", publish_and_crash)
            write_and_ingest("first.parquet", lambda rows, one_third: rows[one_third:])
        write_and_ingest("second.parquet", lambda rows, one_third: rows[:-one_third])

    return run_stream


def assert_dead_letters(job, condition, data_dir):
    rejected_sql = (
        f"SELECT record_id AS position FROM ({VALIDATED_FEED}) WHERE {condition}"
    )
    assert_matches_sql(
        job.outputs.dead_letters.read().select("position"), rejected_sql, data_dir
    )


def test_streamed_orders_match_batch_load(spark, awkward_dir, stream_roughly):
    job = OrderIngestion(spark)
    stream_roughly(job, "order_feed", crash_at=job.orders.files)
    orders = job.orders.read().drop("record_key")
    assert_matches_sql(
        orders,
        f"SELECT {', '.join(orders.columns)} FROM ({LATEST_FEED_ORDERS})",
        awkward_dir,
    )
    assert_dead_letters(job, "failure IS NOT NULL", awkward_dir)


def test_each_version_is_emitted_exactly_once(spark, awkward_dir, stream_roughly):
    job = VersionDeduplication(spark)
    stream_roughly(job, "order_feed", crash_at=job.versions)
    assert_versions_exactly_once(job.versions.read(), awkward_dir)
    assert_dead_letters(job, "order_id IS NULL OR last_seen IS NULL", awkward_dir)


def test_storage_per_version_is_smaller_than_hex_encoded_key(spark, tmp_path):
    # Synthetic order feed.
    common_fields = {"source_name": "shop", "last_seen": "2025-03-01 10:00:00"}
    feed = [
        {**common_fields, "record_id": i, "order_id": str(i)} for i in range(20_000)
    ]
    write_rows(
        tmp_path / "in" / "order_feed.parquet" / "all.parquet", "order_feed", feed
    )
    job = VersionDeduplication(spark, tmp_path / "out")
    await_queries(job.start(read_table_stream(spark, tmp_path / "in", "order_feed")))
    assert job.versions.read().count() == len(feed)
    assert job.versions.folder.size("data") < len(feed) * len(sha256(""))


def assert_versions_exactly_once(versions, data_dir):
    non_null_keys_sql = f"SELECT * FROM ({VALIDATED_FEED}) WHERE order_id IS NOT NULL AND last_seen IS NOT NULL"
    records = run_sql(non_null_keys_sql, data_dir).to_pylist()
    version_by_record_id = {
        row["record_id"]: (row["order_id"], row["last_seen"]) for row in records
    }
    expected = [
        (order_id, last_seen, sha256(f"{order_id}|{last_seen}"))
        for order_id, last_seen in set(version_by_record_id.values())
    ]
    assert_rows_equal(versions.drop("record_id"), expected)
    assert all(
        version_by_record_id[row["record_id"]] == (row["order_id"], row["last_seen"])
        for row in collect_dicts(versions)
    )


def test_landed_files_are_appended_exactly_once(spark, awkward_dir, stream_roughly):
    job = RawFileIngestion(spark)
    stream_roughly(job, "landed_files", crash_at=job.raw)
    ledger = job.ledger.read()
    assert_rows_equal(ledger, expected_ledger(awkward_dir))
    assert_rows_equal(
        job.raw.read().groupBy("file_id").count(),
        ledger.filter("records > 0").select("file_id", "records"),
    )
    failure_count = ledger.selectExpr("sum(corrupt_lines) + count(error_type)").first()[
        0
    ]
    assert job.outputs.dead_letters.read().count() == failure_count


def expected_ledger(data_dir):
    for file in read_rows(data_dir, "landed_files"):
        if file["file_format"] == "jsonl":
            errors_by_line = {
                line_no: error
                for line_no, _, error in plain.parse_file_records(
                    file["file_bytes"], "jsonl"
                )
            }
            file_error = errors_by_line.pop(0, None)
            line_counts = Counter(errors_by_line.values())
            yield file["file_id"], file["source_name"], line_counts[None], line_counts[
                "DecodingError"
            ], file_error


def test_each_unresolved_entry_is_routed_intact_to_one_queue(
    spark, awkward_dir, stream_roughly
):
    job = DeadLetterRouter(spark, read_table(spark, awkward_dir, "error_types"))
    stream_roughly(job, "dead_letters", crash_at=job.lanes["retry"].files)
    for queue, is_retryable in (("retry", True), ("review", False)):
        entries_sql = f"{OPEN_ENTRIES} AND (failure_class = 'transient' AND attempts < 3) = {is_retryable}"
        expected_sql = f"SELECT * EXCLUDE (hops, failure_class) FROM ({entries_sql})"
        assert_matches_sql(
            job.lanes[queue].read().drop("lane", "reason"), expected_sql, awkward_dir
        )
    assert_rows_equal(
        job.routed().select("reason").distinct(),
        zip(["transient", "exhausted", "permanent", "unclassified"]),
    )


def test_late_records_update_their_windows(spark, awkward_dir, stream_roughly):
    monitor = FailureRateMonitor(spark)
    stream_roughly(monitor, "order_feed", crash_at=monitor.windows.files)
    assert_matches_sql(monitor.rates(), monitors_sql.FAILURE_RATES_SQL, awkward_dir)


def test_late_failures_are_merged_into_their_bursts(spark, awkward_dir, stream_roughly):
    monitor = OutageMonitor(spark, read_table(spark, awkward_dir, "error_types"))
    stream_roughly(monitor, "dead_letters", crash_at=monitor.cells.files)
    assert_matches_sql(monitor.bursts(), monitors_sql.FAILURE_BURSTS_SQL, awkward_dir)


def test_reconciliation_results_update_from_either_stream(
    spark, awkward_dir, stream_roughly
):
    job = TotalReconciliation(spark)
    stream_roughly(job, "load_batches", "order_lines", crash_at=job.verdicts.files)
    assert_matches_sql(
        job.verdicts.read(), reconciliation_sql.RECONCILIATION_RESULTS_SQL, awkward_dir
    )
