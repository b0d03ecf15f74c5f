"""Tests that config-sized tables are fetched and larger ones are rejected before they reach the driver."""

from __future__ import annotations

import pytest

from tidegate.operators.frames import MAX_SMALL_BYTES, fetch_if_small


@pytest.fixture
def fetched_bytes(spark, monkeypatch) -> list[int]:
    """Record the size in bytes of every Arrow table fetched during the test."""
    dataframe_cls, sizes = type(spark.range(0)), []
    original_to_arrow = dataframe_cls.toArrow

    def to_arrow_spy(df):
        table = original_to_arrow(df)
        sizes.append(table.nbytes)
        return table

    monkeypatch.setattr(dataframe_cls, "toArrow", to_arrow_spy)
    return sizes


def test_table_over_byte_limit_is_rejected_without_fetching_rows(spark, fetched_bytes):
    df = spark.range(8).selectExpr(
        "id", f"repeat(CAST(id AS STRING), {MAX_SMALL_BYTES // 6}) AS note"
    )
    assert fetch_if_small(df) is None
    assert sum(fetched_bytes) < 1000


def test_small_rows_require_a_single_fetch(frame, fetched_bytes):
    df = frame("`a.b` STRING, parts ARRAY<INT>", ("x", [1, None]), (None, None))
    assert fetch_if_small(df).to_pydict() == {
        "a.b": ["x", None],
        "parts": [[1, None], None],
    }
    assert len(fetched_bytes) == 1


def test_large_row_in_small_table_is_not_truncated(frame):
    notes = ["short", "n" * 40_000]
    assert (
        fetch_if_small(frame("note STRING", *zip(notes)))["note"].to_pylist() == notes
    )


def test_row_limit_is_inclusive(spark):
    assert fetch_if_small(spark.range(0), max_rows=3).num_rows == 0
    assert fetch_if_small(spark.range(3), max_rows=3).num_rows == 3
    assert fetch_if_small(spark.range(4), max_rows=3) is None
