"""Tests that idempotency keys match a pure-Python reference implementation."""

from datetime import datetime, timezone

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.support import assert_rows_equal, read_rows, sha256
from tidegate import idempotency_key
from tidegate.envelope import error_causes
from tidegate.plans.order_versions import WIDE_KEY, idempotency_keys_typed

VALUES = {
    "BIGINT": st.integers(-(2**63), 2**63 - 1),
    "STRING": st.text(max_size=5),
    "BOOLEAN": st.booleans(),
    "DOUBLE": st.floats(),
    "FLOAT": st.floats(width=32),
    "DECIMAL(18,2)": st.decimals(-(10**15), 10**15, places=2).map(
        lambda number: number + 0
    ),
    "DATE": st.dates(),
    "TIMESTAMP_NTZ": st.datetimes(),
    "TIMESTAMP": st.datetimes(timezones=st.just(timezone.utc)),
}


def expected_key(*values):
    return sha256("|".join(map(str, values)))


@given(
    rows=st.lists(
        st.tuples(*[st.none() | strategy for strategy in VALUES.values()]), min_size=40
    )
)
def test_keys_match_reference_for_all_scalar_types(frame, rows):
    df = frame(", ".join(f"c{i} {dtype}" for i, dtype in enumerate(VALUES)), *rows)
    assert_rows_equal(
        idempotency_key(df, df.columns).select("_key"),
        [(expected_key(*row),) for row in rows],
    )


def test_key_matches_known_digest_regardless_of_type_and_non_key_fields(frame):
    expected_digest = "73475cb40a568e8da8a045ced110137e159f890ac4da883b6b17dc651b3a8049"
    df = frame("number INT, `odd.name` STRING, other INT", (42, "42", 1), (42, "42", 2))
    for key_field in ("number", "odd.name"):
        assert_rows_equal(
            idempotency_key(df, [key_field]).select("_key"), [(expected_digest,)] * 2
        )


def test_key_respects_field_order_and_is_unaffected_by_dst_gap(frame):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 120_000)
    keyed_df = idempotency_key(
        frame("a INT, b TIMESTAMP_NTZ", (1, dst_gap_time)), ["b", "a"]
    )
    assert_rows_equal(
        keyed_df.select("_key"), [(sha256("2025-03-09 02:30:00.120000|1"),)]
    )


def test_strict_mode_flags_ambiguous_values_without_changing_keys(frame):
    rows = [("a|b", "c"), ("a", None), ("a", "b")]
    keyed_df = idempotency_key(
        frame("x STRING, y STRING", *rows), ["x", "y"], strict=True
    )
    assert_rows_equal(
        keyed_df.select("_key", error_causes()),
        zip([expected_key(*row) for row in rows], [["x"], ["y"], []]),
    )


@pytest.mark.parametrize(
    ("key_fields", "error"),
    [(["ID"], KeyError), ([], ValueError), ("id", TypeError), (["tags"], TypeError)],
)
def test_invalid_key_fields_raise(frame, key_fields, error):
    with pytest.raises(error):
        idempotency_key(frame("id INT, tags ARRAY<STRING>"), key_fields)


def test_staged_records_are_keyed_by_specified_fields(spark, data_dir):
    staged_rows = read_rows(data_dir, "load_batches")
    assert_rows_equal(
        idempotency_keys_typed(spark, data_dir),
        [
            (
                row["stage_id"],
                expected_key(row["order_id"]),
                expected_key(*map(row.get, WIDE_KEY)),
            )
            for row in staged_rows
        ],
    )
    with pytest.raises(KeyError, match="warehouse"):
        idempotency_keys_typed(spark, data_dir, ["order_id", "warehouse"])
