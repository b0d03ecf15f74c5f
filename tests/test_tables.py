"""Tests for the Parquet sinks: atomic commits, upserts, write conflicts and partitioning."""

from datetime import date
from pathlib import Path
from random import Random

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from tests.support import (
    LARGE_SCALE_CONF,
    assert_rows_equal,
    get_physical_plan,
    count_rows_read,
    settings,
)
from tidegate import (
    CatalogTable,
    CheckpointStore,
    DeadLetterQueue,
    KeyedTable,
    PartitionedTable,
)
from tidegate.errors import LoadError
from tidegate.operators.failures import ENTRY_SCHEMA
from tidegate.operators.frames import to_struct_type
from tidegate.sinks import keyed, parquet
from tidegate.sinks.dead_letters import compact_dead_letters
from tidegate.sinks.parquet import ParquetTable
from tidegate.sinks.per_source import TablePerSource

SCHEMA = "id INT, seen INT, note STRING"


def inject_failure(df):
    return df.repartition(2).withColumn(
        "note", expr("IF(id > 0, raise_error('lost'), note)")
    )


def inject_first_attempt_failure(df):
    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    return df.mapInArrow(yield_then_fail, df.schema)


@pytest.mark.parametrize("rewrite", [False, True])
def test_keyed_table_upserts_match_dict_model(
    spark, frame, tmp_path, monkeypatch, rewrite
):
    monkeypatch.setattr(keyed, "MAX_FOLDERS", 4)
    table = KeyedTable(spark, tmp_path, ["id"], ["seen"], rewrite=rewrite)
    model = {}
    rng = Random(3)
    for step in range(7):
        batch = [
            (key, rng.randrange(step + 2), f"step {step}")
            for key in rng.sample(range(12), 5)
        ]
        accepted = {
            row[0]: row
            for row in batch
            if row[0] not in model or model[row[0]][1] <= row[1]
        }
        report = table.load(frame(SCHEMA, *batch))
        assert (report.written, report.inserted) == (
            len(accepted),
            len(accepted.keys() - model.keys()),
        )
        model.update(accepted)
        assert len(table.files.snapshot().folders) <= (1 if rewrite else 4)
    assert_rows_equal(KeyedTable(spark, tmp_path, ["id"]).read(), model.values())
    table.compact()
    assert_rows_equal(table.files.read(), model.values())


def test_small_updates_do_not_rewrite_large_table(spark, frame, tmp_path, monkeypatch):
    monkeypatch.setattr(keyed, "MAX_FOLDERS", 3)
    table = KeyedTable(spark, tmp_path, ["id"])
    table.initialize(
        spark.range(5000).selectExpr("int(id)", "0 AS seen", "md5(string(id)) AS note")
    )
    (base_folder,) = table.files.snapshot().folders
    for version in range(1, 5):
        table.put(frame(SCHEMA, (1, version, None), (-version, version, None)))
    assert (
        table.files.snapshot().folders[0] == base_folder
        and len(table.files.snapshot().folders) <= 3
    )
    assert_rows_equal(table.read().selectExpr("count(*)", "sum(seen)"), [(5004, 14)])


@pytest.mark.parametrize("max_keys", [1, 100])
def test_large_table_is_filtered_by_batch_keys(
    spark, frame, tmp_path, monkeypatch, max_keys
):
    monkeypatch.setattr(keyed, "LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", max_keys)
    table = KeyedTable(spark, tmp_path, ["note", "id"], ["seen"])
    table.initialize(frame(SCHEMA, (1, 5, "a"), (2, 5, "a"), (3, 5, "b")))
    assert table.load(frame(SCHEMA, (1, 4, "a"), (2, 6, "a"))).written == 1
    assert table.insert_new(frame(SCHEMA, (2, 9, "a"), (4, 1, "a"))) == 1
    with settings(spark, LARGE_SCALE_CONF):
        candidates_df = table.read_around(frame("note STRING", ("a",), ("c",))).select(
            "id", "seen"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(candidates_df)) == (
            max_keys > 1
        )
        assert_rows_equal(
            candidates_df, [(1, 5), (2, 6), (4, 1), *([] if max_keys > 1 else [(3, 5)])]
        )


def test_upsert_keeps_latest_row_per_key_and_is_idempotent(spark, frame, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"], ["seen"])
    for _ in range(2):
        assert (
            table.upsert(
                frame(SCHEMA, (1, 1, "a"), (1, 2, "b"), (2, None, "c"))
            ).written
            == 2
        )
        assert_rows_equal(table.read(), [(1, 2, "b"), (2, None, "c")])


def test_labelled_writes_are_idempotent(spark, frame, tmp_path):
    table = KeyedTable(spark, tmp_path / "keyed", ["id"])
    df = frame("id INT, n BIGINT", (1, 1))
    assert [table.load(df, "first").inserted for _ in range(2)] == [1, 1]
    log = ParquetTable(spark, tmp_path / "log")
    for label in ("second", "third", "second"):
        table.accumulate(df, {"n": F.sum}, label)
        log.append(df, label)
    assert_rows_equal(table.read(), [(1, 3)])
    assert log.read().count() == 2


def test_labels_never_expire_and_each_stream_keeps_one_receipt(spark, frame, tmp_path):
    log = ParquetTable(spark, tmp_path)
    df = frame("id INT", (1,))
    for label in ("once", "stream/0"):
        log.append(df, label)
    for batch_id in range(1, 101):
        for label in (f"other-{batch_id}/0", f"stream/{batch_id}"):
            log.publish(log.snapshot(), log.snapshot().folders, df.schema, label)
    for label in ("once", "stream/0", "stream/57", "other-1/0", "stream/102"):
        log.append(df, label)
    assert log.read().count() == 3 and len(log.snapshot().receipts) == 103
    assert log.snapshot().counts_of("stream/101") is None


def test_small_batch_avoids_full_scan_of_table_or_queue(spark, tmp_path, monkeypatch):
    def build_entries(ids_df):
        return ids_df.selectExpr(
            "string(hash(id)) || id AS entry_id", "id AS position"
        ).to(to_struct_type(ENTRY_SCHEMA))

    existing_df = spark.range(2_000_000, numPartitions=4)
    batch_df = spark.range(1_999_900, 2_000_100).union(spark.range(1))
    table = KeyedTable(spark, tmp_path / "table", ["id"])
    queue = DeadLetterQueue(spark, tmp_path / "queue")
    table.initialize(existing_df.withColumn("n", F.hash("id")))
    queue.table.initialize(build_entries(existing_df))
    assert (
        0
        < count_rows_read(spark, lambda: queue.send(build_entries(batch_df)))
        < 100_000
    )
    for max_keys in (1000, 10):
        monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", max_keys)
        assert (
            0
            < count_rows_read(
                spark, lambda: table.load(batch_df.withColumn("n", lit(0)))
            )
            < 100_000
        )
    assert table.load(batch_df.withColumn("n", lit(1))).inserted == 0
    assert queue.table.files.read().count() == 2_000_100


def test_noop_load_leaves_no_orphan_folder(spark, frame, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"], ["seen"])
    assert [
        table.load(frame(SCHEMA, (1, version, None))).written for version in (2, 1)
    ] == [1, 0]
    assert table.files.unused_folders() == []
    with pytest.raises(KeyError):
        ParquetTable(spark, tmp_path).folder.discard(table.files.snapshot().folders[0])


def test_repeated_appends_keep_folder_count_bounded(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(parquet, "MAX_APPENDED_FOLDERS", 4)
    log = ParquetTable(spark, tmp_path)
    for start in range(0, 70, 10):
        log.append(spark.range(start, start + 10, numPartitions=1))
    assert len(log.snapshot().folders) == 4
    assert_rows_equal(log.read(), spark.range(70))


def test_failed_write_leaves_table_unchanged(spark, frame, tmp_path):
    table = KeyedTable(spark, tmp_path, ["id"], rewrite=True)
    table.initialize(frame(SCHEMA, (1, 1, "kept")))
    with pytest.raises(PySparkException, match="lost"):
        table.load(inject_failure(frame(SCHEMA, (0, 2, "new"), (1, 2, "new"))))
    with pytest.raises(TypeError, match="seen:string"):
        table.load(frame("id INT, seen STRING, note STRING", (1, "2", "new")))
    with pytest.raises(ValueError, match="null in"):
        table.load(frame(SCHEMA, (None, 2, "new"), (1, 2, "new")))
    assert_rows_equal(table.read(), [(1, 1, "kept")])


@pytest.mark.parametrize("rewrite", [False, True])
def test_retried_tasks_write_and_count_rows_exactly_once(spark, tmp_path, rewrite):
    table = KeyedTable(spark, tmp_path, ["id"], rewrite=rewrite)
    reports = [
        table.load(inject_first_attempt_failure(spark.range(stop, numPartitions=2)))
        for stop in (50_000, 60_000)
    ]
    assert [(report.written, report.inserted) for report in reports] == [
        (50_000, 50_000),
        (60_000, 10_000),
    ]
    assert_rows_equal(
        table.read().selectExpr("count(*)", "count(DISTINCT id)"), [(60_000, 60_000)]
    )


def test_catalog_table_skips_stale_rows_and_builds_resolvable_merge(spark, frame):
    frame(SCHEMA, (1, 5, "old")).write.saveAsTable("plain_parquet")
    table = CatalogTable("plain_parquet", ["id"], ["seen"])
    assert table.load(frame(SCHEMA, (1, 4, "stale"))).written == 0
    with pytest.raises(PySparkException, match="does not support MERGE INTO"):
        table.load(frame(SCHEMA, (1, 6, "new")))


def test_reader_keeps_snapshot_and_unused_folders_are_listed_not_deleted(
    spark, frame, tmp_path
):
    table = ParquetTable(spark, tmp_path / "odd [name]")
    table.replace(frame(SCHEMA, (1, 1, "old")))
    snapshot_df = table.read()
    table.replace(snapshot_df.withColumn("note", lit("new")))
    assert_rows_equal(snapshot_df.union(table.read()), [(1, 1, "old"), (1, 1, "new")])
    (unused_folder,) = table.unused_folders()
    assert any(Path(unused_folder).glob("*.parquet"))


def test_write_conflict_retries_against_latest_snapshot(
    spark, frame, tmp_path, monkeypatch, events
):
    slow_writer, fast_writer = [
        KeyedTable(spark, tmp_path, ["id"], ["seen"]) for _ in range(2)
    ]
    original_stage = slow_writer.files.stage
    concurrent_batches = [frame(SCHEMA, (1, 9, "fast"), (2, 1, "fast"))]

    def stage_after_concurrent_write(df):
        if concurrent_batches:
            fast_writer.load(concurrent_batches.pop())
        return original_stage(df)

    monkeypatch.setattr(slow_writer.files, "stage", stage_after_concurrent_write)
    assert slow_writer.load(frame(SCHEMA, (1, 5, "slow"), (2, 5, "slow"))).written == 1
    assert_rows_equal(fast_writer.read(), [(1, 9, "fast"), (2, 5, "slow")])
    assert [event["attempt"] for event in events("retry_planned")] == [1]


def test_unwritable_storage_raises_load_error(spark, frame, tmp_path):
    (tmp_path / "data").write_text("a file where the table needs a folder")
    with pytest.raises(LoadError):
        KeyedTable(spark, tmp_path, ["id"]).load(frame(SCHEMA, (1, 1, None)))


def test_only_changed_partitions_are_rewritten(spark, frame, tmp_path):
    days = [date(2025, 3, day) for day in (1, 2, 3, 4)]
    table = PartitionedTable(
        spark, tmp_path, ["id"], "day", col("seen"), version=["seen"]
    )
    table.initialize(
        frame(
            "id INT, seen DATE", (1, days[0]), (2, days[1]), (3, days[2]), (4, days[2])
        )
    )
    files_before = set(table.read().inputFiles())
    batch_df = frame(
        "id INT, seen DATE", (1, days[3]), (2, days[0]), (3, days[2]), (5, days[3])
    )
    assert_rows_equal(
        table.merge(batch_df), [(days[0], 1, 0), (days[2], 1, 1), (days[3], 0, 2)]
    )

    files_after = set(table.read().inputFiles())
    assert {Path(file).parent.name for file in files_before & files_after} == {
        "day=2025-03-02"
    }
    assert not any("day=2025-03-01" in file for file in files_after)
    assert_rows_equal(
        table.read(),
        [(1, days[3]), (2, days[1]), (3, days[2]), (4, days[2]), (5, days[3])],
    )
    reload_report = table.load(batch_df)
    assert (reload_report.written, reload_report.inserted) == (3, 0)


def test_rows_move_into_and_out_of_null_partition(spark, frame, tmp_path):
    table = PartitionedTable(spark, tmp_path, ["id"], "part", col("note"))
    table.load(frame(SCHEMA, (1, 1, None), (2, 1, "a")))
    table.load(frame(SCHEMA, (1, 2, "b"), (2, 2, None)))
    assert_rows_equal(table.read(), [(1, 2, "b"), (2, 2, None)])


def test_per_source_destination_writes_separate_tables_and_isolates_failures(
    spark, frame, tmp_path, monkeypatch
):
    def raise_load_error(batch, label):
        raise LoadError("full")

    destination = TablePerSource(spark, tmp_path, ["a", "A", "down", "idle"], ["id"])
    monkeypatch.setattr(destination.tables["down"], "load", raise_load_error)
    report = destination.load(
        frame("source_name STRING, id INT", ("a", 1), ("a", 2), ("A", 1), ("down", 1))
    )
    assert {name: part.written for name, part in report.parts.items()} == {
        "a": 2,
        "A": 1,
        "down": 0,
    }
    assert_rows_equal(report.refused, [("down", 1, "full")])
    assert_rows_equal(
        KeyedTable(spark, tmp_path / "a", ["id"]).read(), [("a", 1), ("a", 2)]
    )


def test_checkpoints_are_stored_per_source(spark, tmp_path):
    store = CheckpointStore(spark, tmp_path)
    assert store.get("a") is None
    for source, value in [("a", "1"), ("b", "2"), ("a", "3")]:
        store.set(source, value)
    assert [CheckpointStore(spark, tmp_path).get(source) for source in "ab"] == [
        "3",
        "2",
    ]


def test_dead_letter_compaction_is_atomic_and_partitions_by_area_and_source(
    spark, frame, tmp_path
):
    rows = [
        (1, "a", None, "x"),
        (1, "a", None, "x"),
        (2, "a", 1, "y"),
        (3, "b", None, "z"),
    ]
    queue = ParquetTable(spark, tmp_path)
    queue.replace(
        frame("id INT, source_name STRING, resolved_at INT, note STRING", *rows)
    )
    with pytest.raises(PySparkException, match="lost"):
        compact_dead_letters(inject_failure(queue.read()), "id", queue)
    assert_rows_equal(queue.read(), rows)

    compact_dead_letters(queue.read(), "id", queue)
    assert_rows_equal(queue.read(), rows[1:])
    partition_paths = {
        "/".join(Path(file).parts[-3:-1]) for file in queue.read().inputFiles()
    }
    assert partition_paths == {
        "area=open/source=a",
        "area=open/source=b",
        "area=archive/source=a",
    }
