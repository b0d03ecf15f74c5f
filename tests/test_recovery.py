"""Test folder ingestion, file recovery, custom loaders and reruns against a Python reference, using synthetic files."""

import json
from datetime import datetime
from urllib.parse import quote_plus

import pytest
from pyspark.sql.functions import expr

from tests import plain
from tests.support import (
    assert_rows_equal,
    to_multiset,
    collect_dicts,
    read_rows,
    write_tables,
)
from tidegate import KeyedTable, RetryPolicy, load_through
from tidegate.errors import LoadError, PermanentError
from tidegate.plans.file_recovery import FileRecovery
from tidegate.plans.source_runs import ingest_mixed_sources, run_named_sources
from tidegate.sources.tables import read_table
from tidegate.streaming.runner import await_queries
from tidegate.streaming.watched import FolderIngestion, read_landing_stream


def expected_trace(files):
    records, latest_by_order = [], {}
    for file in (
        file
        for file in files
        if file["file_bytes"] is not None and file["file_format"] in ("csv", "jsonl")
    ):
        for record_no, (line_no, raw, error) in enumerate(
            plain.parse_file_records(file["file_bytes"], file["file_format"]), 1
        ):
            order, rejection = plain.judge(
                {**raw, "line_items": None, "status": None}, itemised=False
            )
            position = (file["file_id"], line_no and record_no)
            error = error or rejection
            records.append(
                (position, file, None if error else order["order_id"], error)
            )
            if not error:
                latest_by_order[order["order_id"]] = max(
                    latest_by_order.get(order["order_id"], ()),
                    (order["last_seen"], position),
                )
    for position, file, order_id, error in records:
        outcome = error or (
            "stored" if latest_by_order[order_id][1] == position else "superseded"
        )
        yield *position, file["source_name"], file["file_path"], order_id, outcome


def expected_recoveries(files, is_unreachable):
    for file in (
        file for file in files if file["file_bytes"] is None or is_unreachable(file)
    ):
        file_key = (file["source_name"], file["file_path"])
        readable_files = [
            candidate
            for candidate in files
            if (candidate["source_name"], candidate["file_path"]) == file_key
            and candidate["file_bytes"] is not None
            and candidate["modified_at"] >= file["modified_at"]
        ]
        if not readable_files:
            yield file["file_id"], *file_key, "exhausted", 3, "ExtractionError", None, 0
            continue
        selected = max(
            readable_files,
            key=lambda candidate: (
                candidate is file,
                candidate["modified_at"],
                candidate["file_id"],
            ),
        )
        text, error = plain.read_file_text(selected["file_bytes"])
        outcome = (
            ("permanent", 2, error) if error else ("recovered", 1, "ExtractionError")
        )
        yield file["file_id"], *file_key, *outcome, selected["file_id"], len(
            plain.numbered_lines(text or "")
        )


def test_folder_ingestion_traces_every_record_after_crash(
    spark, awkward_dir, tmp_path, monkeypatch
):
    files = [
        file
        for file in read_rows(awkward_dir, "landed_files")
        if file["file_bytes"] is not None
    ]
    job = FolderIngestion(spark, tmp_path / "out")

    def write_and_ingest(batch_files):
        for file in batch_files:
            folder = tmp_path / "drop" / f"source={quote_plus(file['source_name'])}"
            folder.mkdir(parents=True, exist_ok=True)
            (folder / f"{file['file_id']}.{file['file_format']}").write_bytes(
                file["file_bytes"]
            )
            file["file_path"] = f"file:{folder}/{file['file_id']}.{file['file_format']}"
        await_queries(job.start(read_landing_stream(spark, f"{tmp_path}/drop")))

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="ZeroDivisionError"
    ):
        patch.setattr(job.outputs.dead_letters, "send", lambda entries: 1 / 0)
        write_and_ingest(files[1::2])
    write_and_ingest(files[::2])
    assert_rows_equal(job.trace(), expected_trace(files))
    assert (
        job.outputs.dead_letters.read()
        .filter("payload IS NULL AND payload_bytes IS NULL")
        .isEmpty()
    )


def test_unreachable_files_are_recovered_replaced_or_exhausted_without_duplicates(
    spark, awkward_dir, tmp_path
):
    files_df = read_table(spark, awkward_dir, "landed_files")
    files = read_rows(awkward_dir, "landed_files")
    job = FileRecovery(spark, tmp_path)
    job.extract(
        files_df.withColumn("file_bytes", expr("IF(file_id % 2 = 0, NULL, file_bytes)"))
    )
    assert [job.retry(files_df) for _ in range(3)] == [True, True, False]
    assert_rows_equal(
        job.report(), expected_recoveries(files, lambda file: file["file_id"] % 2 == 0)
    )
    texts = {
        file["file_id"]: plain.read_file_text(file["file_bytes"])[0] or ""
        for file in files
    }
    expected_lines = [
        (file_id, *line)
        for file_id, text in texts.items()
        for line in plain.numbered_lines(text)
    ]
    assert_rows_equal(
        job.raw.read().select("file_id", "line_no", "line_text"), expected_lines
    )


def test_tie_breaking_is_deterministic_across_reruns_with_unreachable_file(
    spark, tmp_path
):
    def make_landed_file(file_id, total):
        content = (
            total
            and f"order_id,total,last_seen\n1,{total},2025-03-01 10:00:00".encode()
        )
        metadata = {
            "file_id": file_id,
            "source_name": "drop",
            "file_path": f"{file_id}.csv",
        }
        return {
            **metadata,
            "modified_at": datetime(2025, 3, 9 - file_id),
            "file_bytes": content,
        }

    sources = [{"source_name": "drop", "extractor": "csv"}]
    input_dir = write_tables(
        tmp_path,
        feed_sources=sources,
        landed_files=[
            make_landed_file(3, 1),
            make_landed_file(2, None),
            make_landed_file(1, 2),
        ],
    )
    for _ in range(2):
        run_named_sources(
            spark,
            input_dir,
            ["drop"],
            *[f"{tmp_path}/{name}" for name in ("own", "queue", "checkpoints")],
        )
        assert_rows_equal(
            KeyedTable(spark, tmp_path / "own/drop", ["order_id"])
            .read()
            .select("total"),
            [(1,)],
        )
        assert_rows_equal(
            ingest_mixed_sources(spark, input_dir, tmp_path / "mixed").select("total"),
            [(1,)],
        )


def test_load_through_supports_custom_loader_queue_and_checkpoint_store(frame):
    class Busy(LoadError):
        pass

    class InMemoryStore:
        entries, saved = [], []

        def send(self, entries):
            self.entries += collect_dicts(entries)

        def read(self):
            return frame("source_name STRING, saved_value STRING", *self.saved)

        def save(self, checkpoints):
            self.saved = list(to_multiset(checkpoints))

    def loader(records):
        errors = {
            "busy": Busy("permanent"),
            "never": PermanentError("try again"),
            "bug": KeyError("typo"),
        }
        if records[0]["note"] in errors:
            raise errors[records[0]["note"]]
        return len(records)

    def run_load(*extra_rows):
        rows = [
            (1, 9, "fine", 0.5),
            (2, 9, None, None),
            (3, 10, "busy", -0.0),
            (4, 2, "never", 1e300),
            *extra_rows,
        ]
        input_df = frame("at INT, batch INT, note STRING, x DOUBLE", *rows)
        batch_options = {"batch_column": "batch"}
        options = {
            "source": "own",
            "position_column": "at",
            "policy": RetryPolicy(3, 0.001),
            **batch_options,
        }
        return load_through(input_df, loader, store, store, **options).drop(
            "error_message"
        )

    store = InMemoryStore()
    with pytest.raises(Exception, match="typo"):
        run_load((5, 1, "bug", None))
    assert store.entries == store.saved == []
    failures = [
        (10, 1, 3, 0, "Busy", "transient"),
        (2, 1, 1, 0, "PermanentError", "permanent"),
    ]
    assert_rows_equal(run_load(), [(9, 2, 1, 2, None, None), *failures])
    assert run_load().isEmpty() and store.saved == [("own", "10")]
    queued_values = {
        entry["error_type"]: repr(json.loads(entry["payload"])["x"])
        for entry in store.entries
    }
    assert (
        queued_values == {"Busy": "-0.0", "PermanentError": "1e+300"}
        and len(store.entries) == 2
    )
