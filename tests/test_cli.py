"""End-to-end CLI tests covering the initial run, dead-letter correction and replay."""

import json
from contextlib import closing
from datetime import datetime

from pyspark.sql.functions import expr

from tests.support import assert_rows_equal, write_tables
from tidegate import Database, DeadLetterQueue, KeyedTable
from tidegate.cli import main
from tidegate.plans.source_runs import ensure_orders_table
from tidegate.sources.extractors import FileExtractor
from tidegate.sources.landed import read_fixed_width

NARROW_FILES = FileExtractor(
    read_fixed_width, {"order_id": 2, "status": 4, "total": 4, "last_seen": 19}
)
PLUGIN_ARGS = ["--extractor", f"narrow={__name__}.NARROW_FILES"]


def test_lists_builtin_and_plugin_extractors(capsys):
    assert main([*PLUGIN_ARGS, "extractors"]) == 0
    assert capsys.readouterr().out.split() == [
        "csv",
        "fixed",
        "jsonl",
        "narrow",
        "orders",
    ]


def test_runs_plugin_source_and_replays_corrected_records(spark, tmp_path, capsys):
    lines = b" 1 new1.502025-03-01 10:00:00\n 2 new1,502025-03-01 10:00:00\n"
    file_metadata = {
        "file_id": 1,
        "source_name": "till",
        "file_path": "a.txt",
        "modified_at": datetime(2025, 3, 1),
    }
    data_dir = write_tables(
        tmp_path / "data",
        feed_sources=[{"source_name": "till", "extractor": "narrow"}],
        landed_files=[{**file_metadata, "file_bytes": lines}],
    )
    path_args = [
        "--data",
        data_dir,
        "--destination",
        f"{tmp_path}/orders",
        "--dead-letters",
        f"{tmp_path}/queue",
    ]
    orders = KeyedTable(spark, tmp_path / "orders/till", ["order_id"])
    queue = DeadLetterQueue(spark, path_args[-1])

    assert (
        main(
            [
                *PLUGIN_ARGS,
                "run",
                *path_args,
                "--checkpoints",
                f"{tmp_path}/checkpoints",
                "till",
                "typo",
            ]
        )
        == 1
    )
    assert "UnknownExtractorError" in capsys.readouterr().out
    assert_rows_equal(orders.read().select("order_id"), [(1,)])

    queue.update(
        queue.read().withColumn(
            "corrected_payload", expr("replace(payload, '1,50', '1.50')")
        )
    )
    assert main([*PLUGIN_ARGS, "replay", *path_args]) == 0
    assert "0 entries resolved" in capsys.readouterr().out
    assert (
        main(
            [
                *PLUGIN_ARGS,
                "--log-json",
                "replay",
                *path_args,
                "--error-type",
                "PermanentError",
            ]
        )
        == 0
    )
    captured = capsys.readouterr()
    assert "1 entries resolved" in captured.out
    assert json.loads(captured.err.splitlines()[-1])["event"] == "run_finished"
    assert_rows_equal(
        orders.read().select("order_id", "status"), [(1, "NEW"), (2, "NEW")]
    )


def test_job_command_saves_report(spark, awkward_dir, tmp_path):
    assert (
        main(
            [
                "job",
                "plans.resumption.source_backlog",
                "--data",
                awkward_dir,
                "--save",
                f"{tmp_path}/out",
            ]
        )
        == 0
    )
    assert "pending" in spark.read.parquet(f"{tmp_path}/out").columns


def test_runs_and_replays_source_into_database_sink(spark, tmp_path, capsys):
    line = b" 1 new1.502025-03-01 10:00:00"
    file_metadata = {
        "file_id": 1,
        "source_name": "till",
        "file_path": "a.txt",
        "modified_at": datetime(2025, 3, 1),
    }
    data_dir = write_tables(
        tmp_path / "data",
        feed_sources=[{"source_name": "till", "extractor": "narrow"}],
        landed_files=[{**file_metadata, "file_bytes": line}],
    )
    database = Database(f"sqlite:///{tmp_path}/orders.db")
    orders = ensure_orders_table(database)
    common_args = ["--data", data_dir, "--database", database.url]
    common_args += ["--dead-letters", f"{tmp_path}/queue"]
    with closing(database.connect()) as connection:
        connection.execute(
            f"CREATE TRIGGER shut BEFORE INSERT ON {orders.name} BEGIN SELECT raise(ABORT, 'no'); END"
        )
        assert (
            main(
                [
                    *PLUGIN_ARGS,
                    "run",
                    *common_args,
                    "--checkpoints",
                    f"{tmp_path}/checkpoints",
                    "till",
                ]
            )
            == 0
        )
        connection.execute("DROP TRIGGER shut")
    assert "0 rows written, 1 records queued" in capsys.readouterr().out
    for resolved_count in (1, 0):
        assert (
            main([*PLUGIN_ARGS, "replay", *common_args, "--base-delay", "0.001"]) == 0
        )
        assert f"{resolved_count} entries resolved" in capsys.readouterr().out
    assert_rows_equal(
        orders.read(spark).select("order_id", "source_name", "replayed"),
        [(1, "till", True)],
    )
