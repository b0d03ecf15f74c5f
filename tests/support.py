"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tidegate.operators.frames import to_struct_type, create_literal_df
from tidegate.sources.tables import SCHEMAS

MAX_CONCURRENT_JOBS = 6

# Force small inputs to shuffle across multiple partitions, as large inputs would.
LARGE_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def sample_tables(name: str) -> str:
    """Return the sample data directory for a scale factor. Skip the test if ``TEST_DATA_DIR`` is not set."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def write_rows(path: Path, table: str, records: Sequence[Mapping]) -> None:
    """Write one Parquet file using an input table's schema. Missing fields are written as null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(records), to_arrow_schema(to_struct_type(SCHEMAS[table]))
        ),
        path,
    )


def write_tables(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write each input table to ``data_dir``, split round-robin across two files. Omitted tables are empty."""
    for table in SCHEMAS:
        for part in range(2):
            records = tables.get(table, [])[part::2]
            write_rows(
                data_dir / f"{table}.parquet" / f"part-{part}.parquet", table, records
            )
    return str(data_dir)


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            if table_path.stem in sql:
                connection.register(table_path.stem, pq.read_table(table_path))
        return pa.table(connection.sql(sql))


def evaluate_expression(
    spark: SparkSession,
    values: Sequence,
    data_type: str,
    build_expr: Callable[[Column], Column],
) -> list:
    """Evaluate a column expression on each of ``values`` and return the results in input order."""
    input_df = create_literal_df(
        spark, enumerate(values), f"nth INT, value {data_type}"
    ).repartition(2)
    results = collect_dicts(
        input_df.select("nth", build_expr(input_df["value"]).alias("result"))
    )
    return [row["result"] for row in sorted(results, key=lambda row: row["nth"])]


def collect_dicts(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_multiset(rows: DataFrame | Iterable) -> Counter:
    """Convert rows to a multiset of tuples for order-independent comparison."""
    return Counter(
        map(
            _normalize_value,
            collect_dicts(rows) if isinstance(rows, DataFrame) else rows,
        )
    )


def assert_rows_equal(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    actual_counts = to_multiset(actual)
    expected_counts = to_multiset(expected)
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=repr)[:3]};\n"
            f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]}"
        )


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    expected = run_sql(sql, data_dir)
    assert df.columns == expected.column_names
    assert_rows_equal(df, expected.to_pylist())


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows its Spark jobs read from storage."""
    sc = spark.sparkContext
    job_group = f"measured-{os.urandom(8).hex()}"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        jvm_sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in stage_ids
    )


@contextmanager
def settings(spark: SparkSession, overrides: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.set(name, value)


@contextmanager
def running_ahead(jobs: Sequence, run_job: Callable) -> Iterator[Callable]:
    """Yield a function that returns ``run_job(job)``.

    Each call also submits the next few jobs, so they run concurrently as they would in a shared Spark session.
    """
    futures = {}

    def get_result(job):
        for upcoming_job in jobs[jobs.index(job) :][:MAX_CONCURRENT_JOBS]:
            if upcoming_job not in futures:
                futures[upcoming_job] = pool.submit(run_job, upcoming_job)
        return futures[job].result()

    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        yield get_result


def _normalize_value(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return float(f"{value:.12g}") if isinstance(value, float) else value
