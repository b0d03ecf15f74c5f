"""Tests that ingestion, replay and backfill account for every record when failures occur."""

import json
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import expr, lit

from tests.support import assert_rows_equal, sha256
from tidegate import (
    Backfill,
    IngestSpec,
    KeyedTable,
    check_rules,
    ingest_stream,
    replay,
    transform,
    validate,
)
from tidegate.envelope import POSITION
from tidegate.plans.drills import SimulatedCrash, CrashingCheckpointStore
from tidegate.plans.outputs import Outputs
from tidegate.sources.extractors import FeedExtractor

METER_EXTRACTOR = FeedExtractor("readings", "at", ["meter", "level"])
READINGS = [
    (1, "1", "5"),
    (2, "01", "6"),
    (2, "01", "6"),
    (3, "x", "1"),
    (4, "2", "-1"),
    (5, "3", "7"),
]
EXPECTED_LOADED = [(1, 6, 2, sha256("1")), (3, 7, 5, sha256("3"))]
EXPECTED_REJECTED = [(3, "ValidationError"), (4, "TransformError")]
FAR_FUTURE = datetime(2999, 1, 1)


def judge(records):
    return check_rules(
        validate(records, "meter INT NOT NULL, level INT"), {"rises": expr("level > 0")}
    )


@pytest.fixture
def readings(frame):
    return frame("at BIGINT, meter STRING, level STRING", *READINGS).withColumn(
        "source_name", lit("grid")
    )


@pytest.fixture
def spec(spark, tmp_path):
    outputs = Outputs(spark, tmp_path)
    table = KeyedTable(spark, outputs.destination, ["record_key"], ["at"])
    columns = ["meter", "level", f"{POSITION} AS at"]
    return IngestSpec(
        judge,
        columns,
        ["meter"],
        [POSITION],
        table,
        outputs.dead_letters,
        outputs.checkpoints,
    )


def read_unresolved_dead_letters(spec, *extra_columns):
    return (
        spec.dead_letters.read()
        .filter("resolved_at IS NULL")
        .select("position", "error_type", *extra_columns)
    )


def test_resumed_backfill_reprocesses_only_interrupted_batch(
    spark, readings, spec, tmp_path, events
):
    crashing_spec = replace(
        spec, checkpoints=CrashingCheckpointStore(spec.checkpoints, saves_left=1)
    )
    initial, resumed = [
        Backfill(spark, "history", f"{tmp_path}/backfill", run_spec)
        for run_spec in (crashing_spec, spec)
    ]
    records = METER_EXTRACTOR.extract(readings, None).records
    days = initial.prepare(records, expr("date_add(DATE '2025-03-01', int(at DIV 2))"))
    with pytest.raises(SimulatedCrash):
        initial.run()
    resumed.run()

    assert days == [date(2025, 3, day) for day in (1, 2, 3)]
    assert len(events("batch_loaded")) == 4
    assert [event["checkpoint"] for event in events("checkpoint_saved")] == list(
        map(str, days)
    )
    expected_counts = [(1, 0, 1, 0, 0, 1), (2, 1, 0, 1, 0, 1), (2, 1, 1, 0, 0, 2)]
    assert_rows_equal(
        resumed.ledger.read(),
        [(day, *counts) for day, counts in zip(days, expected_counts)],
    )
    assert_rows_equal(spec.destination.read(), EXPECTED_LOADED)
    assert_rows_equal(read_unresolved_dead_letters(spec), EXPECTED_REJECTED)


def test_stream_ingests_new_files_until_unexpected_error(
    spark, readings, spec, tmp_path
):
    def apply_buggy_stages(records):
        return transform(
            judge(records), {"level": expr("IF(level = 7, raise_error('typo'), level)")}
        )

    landing_dir = str(tmp_path / "landing")
    readings.filter("at = 1").write.parquet(landing_dir)
    records = METER_EXTRACTOR.extract(
        spark.readStream.schema(readings.schema).parquet(landing_dir), None
    ).records
    query = ingest_stream(
        records,
        replace(spec, stages=apply_buggy_stages),
        f"{tmp_path}/progress",
        every="200 milliseconds",
    )
    try:
        readings.filter("at BETWEEN 2 AND 4").coalesce(1).write.parquet(
            landing_dir, mode="append"
        )
        query.processAllAvailable()
        readings.filter("at = 5").coalesce(1).write.parquet(landing_dir, mode="append")
        with pytest.raises(StreamingQueryException, match="typo"):
            query.awaitTermination(120)
    finally:
        query.stop()
    assert_rows_equal(spec.destination.read(), EXPECTED_LOADED[:1])
    assert_rows_equal(read_unresolved_dead_letters(spec), EXPECTED_REJECTED)
