"""Tests for physical plan properties that affect performance at scale."""

import pytest

from tests.support import get_physical_plan, sample_tables, settings
from tidegate.plans import file_extracts, order_versions, queue_reports
from tidegate.plans.orders import judge_orders
from tidegate.plans.source_runs import build_order_registry
from tidegate.sources.tables import INPUT_PARTITIONS_CONF, read_table


@pytest.fixture(autouse=True)
def unabridged_plans(spark):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "9999",
            "spark.sql.debug.maxToStringFields": "999",
        },
    ):
        yield


@pytest.mark.parametrize("name", build_order_registry().names)
def test_orders_are_extracted_and_validated_in_jvm_without_shuffle(
    spark, sample_dir, name
):
    extractor = build_order_registry().resolve(name)
    records_df = extractor.extract(
        read_table(spark, sample_dir, extractor.table), None
    ).records
    plan = get_physical_plan(judge_orders(records_df))
    assert "Python" not in plan and "Exchange" not in plan


def test_audit_prunes_columns_and_parses_each_value_once(spark, sample_dir):
    plan = get_physical_plan(order_versions.destination_audit(spark, sample_dir))
    assert "line_items:array<struct<amount:string>>" in plan and "note" not in plan
    assert plan.count("[0-9]{1,18}") == 1


@pytest.mark.parametrize(
    "job", [order_versions.destination_audit, queue_reports.dlq_sample_picks]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, job):
    plan_lines = get_physical_plan(job(spark, sample_dir)).splitlines()
    assert any(
        "WindowGroupLimit" in line and line.endswith("Partial") for line in plan_lines
    )


def test_dlq_sample_is_ranked_without_reading_payloads(spark, sample_dir):
    assert "payload" not in get_physical_plan(
        queue_reports.dlq_sample_picks(spark, sample_dir)
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        queue_reports.dlq_review_sample(spark, sample_dir)
    )


@pytest.mark.parametrize(
    "job", [file_extracts.decode_files, file_extracts.extract_csv_records]
)
def test_job_result_does_not_rescan_files(spark, sample_dir, job):
    assert "FileScan" not in get_physical_plan(job(spark, sample_dir))


def test_table_is_repartitioned_only_when_configured_regardless_of_size(spark):
    configured_session = spark.newSession()
    configured_session.conf.set(INPUT_PARTITIONS_CONF, 3)
    for folder in map(sample_tables, ("sf0.001", "sf0.1")):
        assert "Exchange" not in get_physical_plan(
            read_table(spark, folder, "order_feed", spread=True)
        )
        assert "RoundRobinPartitioning(3)" in get_physical_plan(
            read_table(configured_session, folder, "order_feed", spread=True)
        )
