"""Tests for dead-letter entries, failure classification and retry scheduling."""

from datetime import datetime, timedelta

import pytest

from tests.awkward import ERROR_HIERARCHY
from tests.support import assert_rows_equal, collect_dicts
from tidegate import OutagePolicy, RetryPolicy, classify_failures, dead_letter, validate
from tidegate.operators.failures import ENTRY_SCHEMA, resolve_error_families
from tidegate.operators.frames import to_struct_type
from tidegate.operators.retries import schedule_retries
from tidegate.sources.extractors import as_raw_records

NOON = datetime(2025, 3, 1, 12)


def test_classifies_error_types_by_hierarchy(frame):
    expected_classes = {
        **dict.fromkeys(
            ["ExtractionError", "LoadError", "CircuitOpenError", "QuotaError"],
            "transient",
        ),
        **dict.fromkeys(
            ["DecodingError", "ValidationError", "TransformError"], "permanent"
        ),
        **dict.fromkeys(
            ["PipelineError", "UnknownExtractorError", "KeyError", "loaderror"],
            "unclassified",
        ),
    }
    classified_df = classify_failures(
        frame("error_type STRING", *zip(expected_classes)), {"QuotaError": "LoadError"}
    )
    assert_rows_equal(classified_df.drop("hops"), expected_classes.items())


def test_error_families_match_when_hierarchy_is_too_large_to_collect(spark, frame):
    parent_types = {**ERROR_HIERARCHY, "PermanentError": "LoopBack"}
    hierarchy_df = frame("error_type STRING, parent_type STRING", *parent_types.items())
    roots = {"ValidationError": "first", "TransientError": "second"}
    families_df = resolve_error_families(spark, roots, hierarchy_df)
    assert {"error_type": "FieldError", "family": "first", "hops": 1} in collect_dicts(
        families_df
    )
    assert_rows_equal(
        resolve_error_families(spark, roots, hierarchy_df, max_local_types=2),
        families_df,
    )


def test_entry_id_depends_on_record_and_lineage_but_not_run(frame):
    df = frame(
        "source_name STRING, at INT, id STRING",
        ("a", 1, "x"),
        ("a", 2, "x"),
        ("b", 1, "x"),
    )
    validated_df = validate(as_raw_records(df, "at", ["id"]), "id INT")
    first = dead_letter(validated_df, "first", NOON)
    second = dead_letter(validated_df.repartition(3), "second")
    assert first.schema.simpleString() == to_struct_type(ENTRY_SCHEMA).simpleString()
    assert first.select("entry_id").distinct().count() == 3
    assert_rows_equal(first.select("entry_id"), second.select("entry_id"))
    assert_rows_equal(
        first.select("payload", "run_id", "attempts", "failed_at"),
        [('{"id":"x"}', "first", 1, NOON)] * 3,
    )


def test_retries_back_off_exponentially_until_exhausted(frame):
    entries_df = frame(
        "error_type STRING, attempts INT, failed_at TIMESTAMP_NTZ, resolved_at TIMESTAMP_NTZ",
        *[("LoadError", attempts, NOON, None) for attempts in (1, 3, 4, 5, 2**31 - 1)],
        ("LoadError", 1, NOON, NOON),
        ("ValidationError", 1, NOON, None),
    )
    scheduled_df = schedule_retries(
        entries_df, NOON + timedelta(seconds=2), RetryPolicy(5, 0.5)
    )
    assert_rows_equal(
        scheduled_df.select("attempts_left", "due_at", "state"),
        [
            (4, NOON + timedelta(seconds=0.5), "due"),
            (2, NOON + timedelta(seconds=2), "due"),
            (1, NOON + timedelta(seconds=4), "waiting"),
            *[(0, None, "exhausted")] * 2,
        ],
    )


@pytest.mark.parametrize("policy", [RetryPolicy, OutagePolicy])
@pytest.mark.parametrize("limits", [(0, 1), (1, 0), (1, -1), (1, float("nan"))])
def test_limits_must_be_positive(policy, limits):
    with pytest.raises(ValueError, match="above zero"):
        policy(*limits)
