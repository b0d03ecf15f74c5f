"""Tests that the dead-letter queue preserves records without lineage, typed records and unreachable paths."""

from dataclasses import replace

import pytest

import tidegate as tg
from tests.support import assert_rows_equal
from tidegate.plans.outputs import Outputs


@pytest.fixture
def spec(spark, tmp_path):
    outputs = Outputs(spark, tmp_path / "out")
    table = tg.KeyedTable(spark, outputs.destination, ["id"])
    return tg.IngestSpec(
        lambda df: tg.validate(df, "id INT NOT NULL"),
        ["id"],
        ["id"],
        [],
        table,
        outputs.dead_letters,
    )


def test_stream_without_lineage_dead_letters_duplicate_invalid_rows_separately(
    spark, frame, spec, tmp_path
):
    for _ in range(2):
        frame("id STRING", ("x",), ("x",), ("y",)).write.parquet(
            f"{tmp_path}/in", mode="append"
        )
        stream_df = spark.readStream.schema("id STRING").parquet(f"{tmp_path}/in")
        tg.ingest_stream(stream_df, spec, f"{tmp_path}/progress").awaitTermination()
    assert_rows_equal(
        spec.dead_letters.read().groupBy("payload").count(),
        [('{"id":"x"}', 4), ('{"id":"y"}', 2)],
    )


def test_extract_stream_adds_source_file_and_line_number(spark, spec, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("v,id\n0,1\n0,x\n0,x\n", "utf-16")
    stream_df = tg.extract_stream(spark, "csv", f"{tmp_path}/in", "drop", ["id"])
    tg.ingest_stream(stream_df, spec, f"{tmp_path}/progress").awaitTermination()
    assert_rows_equal(spec.destination.read().select("id"), [(1,)])
    entries_df = spec.dead_letters.read().selectExpr(
        "source_name", "source_ref LIKE '%/a.csv'", "line_no"
    )
    assert_rows_equal(entries_df, [("drop", True, 2), ("drop", True, 3)])
