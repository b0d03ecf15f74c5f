"""Test validation, transformation, rules, reconciliation, deduplication and upserts on small DataFrames."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import expr

from tests.support import assert_rows_equal, to_multiset
from tidegate import (
    apply_user_stage,
    check_rules,
    classify_failures,
    deduplicate,
    idempotency_key,
    reconcile_totals,
    transform,
    upsert,
    validate,
)
from tidegate.envelope import error_causes, error_type
from tidegate.errors import CircuitOpenError, ValidationError


def test_validation_reports_all_invalid_fields_without_dropping_data(frame):
    raw_df = frame(
        "id STRING, size STRING, extra STRING",
        ("1", None, "a"),
        (None, "big", "b"),
        ("x", "2", "c"),
    )
    validated_df = validate(raw_df, "id INT NOT NULL, size INT, colour STRING")
    assert_rows_equal(
        validated_df.select(
            "id", "size", "colour", "extra", error_type(), error_causes()
        ),
        [
            (1, None, None, "a", None, []),
            (None, None, None, "b", "ValidationError", ["id", "size"]),
            (None, 2, None, "c", "ValidationError", ["id"]),
        ],
    )


def test_missing_required_column_fails_every_record(frame):
    validated_df = validate(frame("other INT", (1,)), "id INT NOT NULL")
    assert_rows_equal(validated_df.select(error_causes()), [(["id"],)])


def test_datetime_patterns_override_default_cast(frame):
    raw_df = frame(
        "day STRING, at STRING",
        ("09/03/2025", "09.03.2025 02:30"),
        ("2025-03-09", "30.02.2025 00:00"),
    )
    validated_df = validate(
        raw_df,
        "day DATE, at TIMESTAMP_NTZ",
        {"day": "dd/MM/yyyy", "at": "dd.MM.yyyy HH:mm"},
    )
    assert_rows_equal(
        validated_df.select("day", "at", error_causes()),
        [
            (date(2025, 3, 9), datetime(2025, 3, 9, 2, 30), []),
            (None, None, ["day", "at"]),
        ],
    )
    with pytest.raises(KeyError, match="dya"):
        validate(raw_df, "day DATE", {"dya": "dd/MM/yyyy"})


def test_nested_type_mismatch_fails_top_level_field(frame):
    raw_df = frame(
        "items STRING, sizes ARRAY<STRING>",
        ('[{"n": 1}]', ["1", None]),
        ('[{"n": "x"}]', ["1", "null"]),
    )
    validated_df = validate(raw_df, "items ARRAY<STRUCT<n: INT>>, sizes ARRAY<INT>")
    assert_rows_equal(
        validated_df.select("items.n", "sizes", error_causes()),
        [([1], [1, None], []), (None, None, ["items", "sizes"])],
    )


def test_first_error_is_preserved_and_later_stages_skip_failed_records(frame):
    raw_df = frame(
        "id STRING, parts INT", ("1", 4), ("x", 0), ("3", None), ("4", -1)
    ).repartition(2)
    transformed_df = transform(
        validate(raw_df, "id INT"), {"share": expr("100 DIV parts")}, required=["share"]
    )
    checked_df = check_rules(
        transformed_df, {"small": expr("id < 4"), "positive": expr("100 DIV parts > 0")}
    )
    assert_rows_equal(
        checked_df.select("id", "share", "_error.stage", error_causes()),
        [
            (1, 25, None, []),
            (None, None, "validate", ["id"]),
            (3, None, "transform", ["share"]),
            (4, -100, "transform", ["positive", "small"]),
        ],
    )


def test_rule_evaluating_to_null_is_a_violation(frame):
    checked_df = check_rules(frame("n INT", (None,)), {"positive": expr("n > 0")})
    assert_rows_equal(checked_df.select(error_type()), [("TransformError",)])


def test_nested_and_child_table_lines_reconcile_identically_within_tolerance(frame):
    orders = frame(
        "id INT, total DOUBLE, lines ARRAY<STRUCT<price: DOUBLE>>",
        (1, 0.3, [(0.1,), (0.2,)]),
        (2, 100.0, [(91.0,)]),
        (3, 100.0, [(89.0,)]),
        (4, 1.0, [(1.0,), (None,)]),
        (5, 0.0, []),
    )
    expected = [
        (1, 2, Decimal(0), "match", None),
        (2, 1, Decimal(9), "match", None),
        (3, 1, Decimal(11), "mismatch", "TransformError"),
        (4, 2, None, "mismatch", "TransformError"),
        (5, 0, None, "no_lines", "TransformError"),
    ]
    for lines in ("lines", orders.selectExpr("id", "inline(lines)")):
        reconciled_df = reconcile_totals(
            orders, "total", lines, "price", ["id"], tolerance=expr("total / 10")
        )
        assert_rows_equal(
            reconciled_df.select(
                "id", "line_count", "difference", "verdict", error_type()
            ),
            expected,
        )


def test_invalid_duplicate_does_not_replace_valid_record(frame):
    raw_df = frame(
        "id INT, seen INT, n STRING",
        (1, 1, "1"),
        (1, 2, "2"),
        (1, 3, "x"),
        (1, None, "4"),
    )
    deduplicated_df = deduplicate(
        idempotency_key(validate(raw_df, "n INT"), ["id"]), ["seen"]
    )
    assert_rows_equal(
        deduplicated_df.select("seen", error_type()),
        [(2, None), (3, "ValidationError")],
    )


def test_tie_breaking_is_independent_of_row_order(frame):
    rows = [(1, 1, {"n": i}) for i in range(20)]
    schema = "id INT, seen INT, tags MAP<STRING, INT>"
    input_dfs = [
        frame(schema, *rows),
        frame(schema, *rows[::-1]).coalesce(1),
        frame(schema, *rows).repartition(3),
    ]
    first, *others = [
        to_multiset(deduplicate(df, ["seen"], ["id"])) for df in input_dfs
    ]
    assert first.total() == 1 and others == [first, first]


def test_upsert_replaces_entire_row_unless_target_is_newer(frame):
    schema = "id INT, seen INT, note STRING"
    target_df = frame(
        schema, (1, 5, "old"), (2, 5, "old"), (3, 5, "old"), (5, None, "old")
    )
    batch_df = frame(schema, (2, 5, None), (3, 4, "new"), (4, 1, "new"), (5, 0, "new"))
    common_rows = [
        (1, 5, "old", "kept"),
        (2, 5, None, "updated"),
        (4, 1, "new", "inserted"),
        (5, 0, "new", "updated"),
    ]
    assert_rows_equal(
        upsert(target_df, batch_df, ["id"], ["seen"]),
        [*common_rows, (3, 5, "old", "stale")],
    )
    assert_rows_equal(
        upsert(target_df, batch_df, ["id"]), [*common_rows, (3, 4, "new", "updated")]
    )


def test_user_stage_fails_individual_records_with_raised_error_type(frame):
    class LookupPausedError(CircuitOpenError):
        pass

    def halve(record):
        if record["n"] % 2:
            raise ValidationError(f"{record['n']} is odd")
        if record["tags"] is None:
            raise LookupPausedError("try later")
        return {"half": record["n"] // 2, "ignored": True}

    raw_df = frame(
        "n STRING, tags ARRAY<STRING>", ("4", ["a"]), ("3", []), ("2", None), ("x", [])
    )
    result = apply_user_stage(
        validate(raw_df, "n INT"), halve, "half INT", stage="validate"
    )
    assert_rows_equal(
        classify_failures(result.select("half", "_error.message", error_type())).drop(
            "hops"
        ),
        [
            (2, None, None, None),
            (None, "3 is odd", "ValidationError", "permanent"),
            (None, "try later", "LookupPausedError", "transient"),
            (None, "invalid fields: n", "ValidationError", "permanent"),
        ],
    )


def test_unexpected_exception_in_user_stage_fails_job(frame):
    result = apply_user_stage(
        frame("n INT", (1,)), lambda record: {"half": record["typo"]}, "half INT"
    )
    with pytest.raises(PythonException, match="KeyError"):
        result.collect()


@pytest.mark.parametrize("scale", [3, 12])
def test_reconciliation_preserves_decimal_scale(frame, scale):
    unit = Decimal(10) ** -scale
    decimal_type = f"DECIMAL(20,{scale})"
    orders = frame(
        f"total {decimal_type}, lines ARRAY<{decimal_type}>",
        (10 * unit, [5 * unit] * 2),
        (1 + 4 * unit, [1 + unit]),
    )
    reconciled_df = reconcile_totals(orders, "total", "lines").select(
        "difference", "verdict"
    )
    assert_rows_equal(reconciled_df, [(0, "match"), (3 * unit, "mismatch")])
