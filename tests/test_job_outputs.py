"""Tests for the persisted outputs and idempotency of the order jobs."""

import json
from pathlib import Path

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    to_multiset,
    collect_dicts,
    read_rows,
    run_sql,
    write_tables,
)
from tidegate import KeyedTable
from tidegate.plans import (
    configured,
    drills,
    file_extracts,
    order_loads,
    order_quality,
    queue_replays,
    resumption,
    run_reports,
    source_runs,
)
from tidegate.plans.orders import FEED_FIELDS
from tidegate.plans.orders_sql import VALIDATED_FEED, PARSEABLE_FEED
from tidegate.plans.outputs import Outputs
from tidegate.plans.queue_replays_sql import FEED_FAILURES

UNPARSEABLE_RECORDS_SQL = (
    f"SELECT record_id FROM order_feed EXCEPT SELECT record_id FROM ({PARSEABLE_FEED})"
)


@pytest.fixture
def outputs(spark, tmp_path):
    return Outputs(spark, tmp_path / "output")


@pytest.fixture
def run(spark, awkward_dir, outputs):
    return lambda job, **options: job(spark, awkward_dir, outputs.folder, **options)


def failures(outputs):
    return (
        outputs.dead_letters.read()
        .filter("resolved_at IS NULL")
        .select("position", "error_type")
    )


def saved(outputs):
    return dict(
        outputs.checkpoints.read().select("source_name", "saved_value").collect()
    )


@pytest.mark.parametrize(
    "job",
    [
        order_loads.ingest_orders,
        order_loads.ingest_csv_files,
        order_loads.ingest_into_database,
        configured.ingest_configured_records,
        queue_replays.dead_letter_routing,
    ],
    ids=lambda job: job.__name__,
)
def test_job_is_idempotent(run, outputs, job):
    first, second = [
        (
            to_multiset(run(job)),
            to_multiset(outputs.dead_letters.read()),
            saved(outputs),
        )
        for _ in range(2)
    ]
    assert first == second and first[1]


def test_ingest_orders_dead_letters_rejects_and_checkpoints_every_source(
    run, outputs, awkward_dir, events
):
    run(order_loads.ingest_orders)
    assert [event["rejected"] for event in events("records_rejected")] == [
        failures(outputs).count()
    ]
    assert_matches_sql(failures(outputs), FEED_FAILURES, awkward_dir)
    high_water_marks = run_sql(
        "SELECT source_name, max(record_id)::VARCHAR FROM order_feed GROUP BY ALL",
        awkward_dir,
    )
    assert_rows_equal(saved(outputs).items(), high_water_marks.to_pylist())


def test_dead_letter_entries_preserve_raw_records(spark, data_dir):
    dlq_df = queue_replays.dead_letter_routing(spark, data_dir)
    assert_matches_sql(
        dlq_df.selectExpr("record_id AS position", "error_type"),
        FEED_FAILURES,
        data_dir,
    )
    entries = collect_dicts(dlq_df)
    feed_by_id = {row["record_id"]: row for row in read_rows(data_dir, "order_feed")}
    assert len({entry["entry_id"] for entry in entries}) == len(entries)
    stage_by_error = {"ValidationError": "validate", "TransformError": "transform"}
    for entry in entries:
        record = feed_by_id[entry["record_id"]]
        assert json.loads(entry["payload"]) == {
            name: record[name] for name in FEED_FIELDS
        }
        assert (entry["source_name"], entry["stage"]) == (
            record["source_name"],
            stage_by_error[entry["error_type"]],
        )
        assert entry["error_message"] and entry["attempts"] == 1


def test_source_runs_load_separate_tables_and_log_events_for_run_history(
    spark, run, outputs, events, tmp_path
):
    report_df = run(source_runs.run_sources)
    (shop,) = collect_dicts(report_df.filter("source_name = 'shop'"))
    assert (
        KeyedTable(spark, f"{outputs.destination}/shop", ["order_id"]).read().count()
        == shop["loaded"]
        > 0
    )
    assert saved(outputs)["shop"] == shop["new_checkpoint"]
    skip_reasons = {
        event["source"]: event["reason"] for event in events("source_skipped")
    }
    assert (
        skip_reasons.keys() == {"Shop", "till"} and "['orders']" in skip_reasons["Shop"]
    )

    lines = [
        json.dumps(event)
        for name in ("batch_loaded", "records_rejected", "run_finished")
        for event in events(name)
    ]
    logs_dir = write_tables(
        tmp_path,
        run_logs=[{"log_id": i, "log_text": line} for i, line in enumerate(lines)],
    )
    history_df = run_reports.run_history(spark, logs_dir)
    succeeded_df = report_df.filter("outcome = 'ok'")
    assert_rows_equal(
        history_df.select("source_name", "extractor", "written", "rejected", "outcome"),
        succeeded_df.selectExpr(
            "source_name",
            "'orders'",
            "loaded",
            "validation_errors + transform_errors",
            "'finished'",
        ),
    )
    dlq_counts_df = outputs.dead_letters.read().groupBy("run_id").count()
    assert_rows_equal(
        dlq_counts_df, history_df.filter("rejected > 0").select("run_id", "rejected")
    )


def test_configured_sources_load_into_typed_tables(spark, run, outputs, awkward_dir):
    delivery_count = (
        run(configured.ingest_configured_records).groupBy().sum("deliveries").first()[0]
    )
    dtypes = dict(
        KeyedTable(spark, f"{outputs.destination}/pairs", ["record_key"]).read().dtypes
    )
    assert {
        "A": "bigint",
        "a_": "string",
        "x.y": "decimal(18,2)",
        "loose_id_": "boolean",
    }.items() <= dtypes.items()
    source_rows = [
        row
        for row in read_rows(awkward_dir, "loose_records")
        if row["source_name"].lower() == "pairs"
    ]
    assert delivery_count + failures(outputs).count() == len(source_rows)


def test_outage_recovery_leaves_only_permanent_failures_unresolved(
    run, outputs, awkward_dir
):
    run(drills.ingest_outage_recovery)
    assert_matches_sql(failures(outputs), FEED_FAILURES, awkward_dir)
    expected_sql = f"SELECT record_id AS position FROM ({VALIDATED_FEED}) WHERE failure IS NULL AND isodow(extracted_at) > 5"
    resolved_df = outputs.dead_letters.read().filter(
        "error_type = 'LoadError' AND resolved_at IS NOT NULL"
    )
    assert_matches_sql(resolved_df.select("position"), expected_sql, awkward_dir)


def test_replay_updates_only_replayed_entries(spark, run, outputs, awkward_dir):
    outcomes = {
        row["dlq_id"]: row
        for row in collect_dicts(run(queue_replays.replay_dead_letters))
    }
    original_entries = {
        row.pop("dlq_id"): row for row in read_rows(awkward_dir, "dead_letters")
    }
    assert_rows_equal(outputs.dead_letters.read().select("position"), zip(outcomes))
    entries = collect_dicts(
        queue_replays.read_current_entries(spark, awkward_dir, outputs).distinct()
    )
    assert len(entries) == len(original_entries)
    for entry in entries:
        original = original_entries[entry["position"]]
        replay_result = outcomes.get(entry["position"])
        if replay_result is None:
            assert original.items() <= entry.items()
        elif replay_result["record_key"]:
            assert entry["resolved_at"] and entry["attempts"] == original["attempts"]
        else:
            assert not entry["resolved_at"]
            assert (entry["error_type"], entry["attempts"]) == (
                replay_result["outcome"],
                replay_result["attempts"],
            )


def test_rule_change_replays_only_specified_error_family(
    spark, run, outputs, awkward_dir
):
    outcomes_df = run(queue_replays.replay_after_rule_change, error_family="FieldError")
    expected_sql = "SELECT DISTINCT dlq_id FROM dead_letters WHERE error_type = 'FieldError' AND resolved_at IS NULL"
    assert_matches_sql(outcomes_df.select("dlq_id"), expected_sql, awkward_dir)
    recovered_df = outcomes_df.filter("outcome = 'recovered'").select("dlq_id")
    assert_rows_equal(
        KeyedTable(spark, outputs.path("recovered"), ["dlq_id"])
        .read()
        .select("dlq_id"),
        recovered_df,
    )
    assert_rows_equal(
        outputs.dead_letters.read()
        .filter("resolved_at > '2025-05-01'")
        .select("position"),
        recovered_df,
    )


def test_lookback_stores_records_and_advances_checkpoints_only_on_new_data(
    spark, run, outputs
):
    result_df = run(resumption.incremental_extract_lookback)
    raw_df = KeyedTable(spark, outputs.path("raw"), ["loose_id"]).read()
    assert_rows_equal(
        raw_df.select("loose_id"),
        result_df.filter("verdict <> 'no_cursor'").select("loose_id"),
    )
    assert_rows_equal(
        failures(outputs),
        result_df.filter("verdict = 'no_cursor'").selectExpr(
            "loose_id", "'ValidationError'"
        ),
    )
    assert [saved(outputs)[name] for name in ("pairs", "Pairs")] == [
        "2025-04-14 06:01:30",
        "2030-01-01 00:00:00",
    ]


def test_unreachable_files_are_dead_lettered_and_retried_on_next_run(run, outputs):
    first, second = [
        run(resumption.incremental_new_files).filter("action = 'retry'")
        for _ in range(2)
    ]
    assert_rows_equal(first.select("file_id"), second.select("file_id"))
    assert_rows_equal(
        failures(outputs), first.selectExpr("file_id", "'ExtractionError'")
    )


def test_user_stage_dead_letters_expected_errors_and_propagates_unexpected_ones(
    run, outputs
):
    with pytest.raises(Exception, match="KeyError"):
        run(
            order_quality.transform_with_user_stage,
            transformer=lambda record: record["wieght_kg"],
        )
    assert failures(outputs).isEmpty()
    failed_df = run(order_quality.transform_with_user_stage).filter(
        "error_type IS NOT NULL"
    )
    assert_rows_equal(failures(outputs), failed_df.select("stage_id", "error_type"))


def test_every_log_line_is_counted_or_dead_lettered(run, outputs, awkward_dir):
    line_count = run(run_reports.run_history).groupBy().sum("log_lines").first()[0]
    assert line_count + failures(outputs).count() == len(
        {row["log_id"] for row in read_rows(awkward_dir, "run_logs")}
    )


def test_feed_records_are_traced_to_source_file_and_row_number(spark, awkward_dir):
    feed_dir = f"{awkward_dir}/order_feed.parquet"
    assert_rows_equal(
        file_extracts.trace_feed_records(spark, awkward_dir),
        [
            (file.name, row_no, row["record_id"], row["source_name"], row["order_id"])
            for file in Path(feed_dir).iterdir()
            for row_no, row in enumerate(read_rows(feed_dir, file.stem), 1)
        ],
    )
