"""Tests for the relational sinks, using embedded databases."""

import sqlite3
import uuid
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import PythonException

from tests.support import assert_rows_equal
from tidegate import Database, DatabaseTable
from tidegate.errors import LoadError
from tidegate.operators.frames import to_struct_type

SCHEMA = "id BIGINT, seen INT, rank INT, note STRING"


@pytest.fixture
def database(tmp_path):
    return Database(f"sqlite:///{tmp_path}/test.db", max_connections=2, batch_size=3)


@pytest.fixture
def jdbc_url():
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"


def created(database, schema, check_constraints=(), **options):
    table = DatabaseTable(database, "items", to_struct_type(schema), ["id"], **options)
    table.create(check_constraints)
    return table


def test_values_round_trip_exactly(spark, frame, database):
    schema = 'id STRING, total DECIMAL(18,2), at TIMESTAMP_NTZ, day DATE, ok BOOLEAN, `a "b"` BINARY, x DOUBLE'
    rows = [
        (
            "007",
            Decimal("9999999999999999.99"),
            datetime(2025, 3, 9, 2, 30, 0, 1),
            date.min,
            True,
            b"\0",
            0.1,
        ),
        ("'; --", *[None] * 6),
    ]
    table = created(database, schema)
    assert table.load(frame(schema, *rows)).written == 2
    assert_rows_equal(table.read(spark), rows)


def test_rejected_batch_rolls_back_without_affecting_other_batches(
    spark, frame, database
):
    table = created(database, "id BIGINT, n INT", ["n >= 0"])
    input_df = frame(
        "batch INT, id BIGINT, n INT",
        (1, 1, 1),
        (2, 2, 1),
        (2, 3, -1),
        (2, 4, 1),
        (3, 5, 1),
        (4, 6, 1),
    )
    batch_results_df = table.load_batches(input_df, "batch").selectExpr(
        "batch", "written", "refusal LIKE '%CHECK%'"
    )
    assert_rows_equal(
        batch_results_df, [(1, 1, None), (2, 0, True), (3, 1, None), (4, 1, None)]
    )
    assert_rows_equal(table.read(spark).select("id"), [(1,), (5,), (6,)])


def test_every_row_is_either_written_or_reported_as_rejected(spark, database):
    table = created(database, "id BIGINT", ["id <> 7"])
    report = table.load(spark.range(20))
    assert 17 <= report.written == table.read(spark).count() < 20
    assert_rows_equal(
        table.read(spark).union(report.refused.select("id")), spark.range(20)
    )
    with pytest.raises(LoadError, match="CHECK"):
        report.require_whole()


def test_connection_failure_rejects_rows_but_invalid_sql_raises(
    spark, database, tmp_path
):
    schema = to_struct_type("id BIGINT")
    unreachable_table = DatabaseTable(
        Database(f"sqlite:///{tmp_path}/absent/test.db"), "items", schema, ["id"]
    )
    assert unreachable_table.load(spark.range(4)).refused.count() == 4
    with pytest.raises(PythonException, match="no such table"):
        DatabaseTable(database, "never_created", schema, ["id"]).load(spark.range(4))


def test_database_validates_config_and_hides_credentials_in_repr():
    # The URL and password are dummy test values.
    postgres = Database("postgresql+psycopg://loader:made-up@db.example/orders")
    assert "made-up" not in repr(postgres) and postgres.max_connections == 10
    assert (
        "VALUES (%s) ON CONFLICT"
        in DatabaseTable(
            postgres, "t", to_struct_type("id INT"), ["id"]
        ).upsert_statement()
    )
    assert Database("sqlite:///test.db").client is sqlite3
    for invalid_args in (["db.example"], ["sqlite:///test.db", 0]):
        with pytest.raises(ValueError):
            Database(*invalid_args)


def test_decimal_versions_compare_numerically(spark, frame, database):
    schema = "id BIGINT, version DECIMAL(20,2)"
    table = created(database, schema, version=["version"])
    versions = (
        "9.00",
        "10.00",
        "2.00",
        "100000000000000000.02",
        "100000000000000000.01",
    )
    assert [
        table.load(frame(schema, (1, Decimal(version)))).written for version in versions
    ] == [1, 1, 0, 1, 0]
