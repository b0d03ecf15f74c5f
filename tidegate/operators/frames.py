"""DataFrame helpers that control the query plan without changing its result."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    count,
    grouping,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from tidegate.envelope import field, quoted

# Size limits for treating a table as configuration data that is safe to broadcast.
MAX_SMALL_ROWS = 50_000
MAX_SMALL_BYTES = 32 << 20

# The fields of a raw record: a StructType, a DDL string, or the names of string fields.
RawFields = StructType | str | Iterable[str]


def to_struct_type(schema: StructType | str) -> StructType:
    """Parse a DDL string, or return a ``StructType`` unchanged."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def to_raw_schema(fields: RawFields) -> StructType:
    """Convert any form of ``RawFields`` to a ``StructType``."""
    if isinstance(fields, (str, StructType)):
        return to_struct_type(fields)
    return StructType([StructField(name, StringType()) for name in fields])


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    schema = to_struct_type(schema)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_by_name(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def computed_once(
    rows: DataFrame, columns: Mapping[str, Column], keep: Sequence[str] | None = None
) -> DataFrame:
    """Like ``withColumns``, but downstream filters reuse the values instead of recomputing them.

    Catalyst's predicate pushdown inlines a projection's expressions into the filter, which repeats
    expensive parsing. A filter cannot be pushed below the generator that produces its input.
    ``keep`` limits which existing columns are retained.
    """
    computed_cols = ", ".join(map(quoted, columns))
    passthrough_cols = [
        quoted(name)
        for name in (rows.columns if keep is None else keep)
        if name not in columns
    ]
    return rows.withColumns(dict(columns)).selectExpr(
        *passthrough_cols, f"inline(array(struct({computed_cols})))"
    )


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to keep the plan shallow."""
    if len(conditions) < 2:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def is_within_size_limits(rows: DataFrame, max_rows: int, max_bytes: int) -> bool:
    """Return whether the DataFrame is within the row and byte limits. Only the two totals are collected."""
    row_count, total_bytes = (
        rows.select(_row_size().alias("size")).agg(count("*"), F.sum("size")).first()
    )
    return row_count <= max_rows and (total_bytes or 0) <= max_bytes


def _row_size() -> Column:
    return octet_length(struct("*").cast("string"))


def fetch_if_small(rows: DataFrame, max_rows: int = MAX_SMALL_ROWS) -> pa.Table | None:
    """Collect the DataFrame as an Arrow table, or return ``None`` if it exceeds the size limits.

    Row sizes are computed on the executors. If a row exceeds its share of ``MAX_SMALL_BYTES``, only its size
    is collected at first. The row itself is collected once the total is known to fit.
    """
    max_row_bytes = MAX_SMALL_BYTES // (max_rows + 1)
    row_size = _row_size()
    probe_cols = [
        when(row_size <= max_row_bytes, field(name)).alias(name)
        for name in rows.columns
    ]
    probe = (
        rows.select(row_size.alias("_size"), *probe_cols).limit(max_rows + 1).toArrow()
    )
    sizes = probe.column(0).to_numpy()
    if len(sizes) > max_rows or sizes.sum() > MAX_SMALL_BYTES:
        return None
    return probe.remove_column(0) if (sizes <= max_row_bytes).all() else rows.toArrow()


def collect_metadata_rows(rows: DataFrame) -> list[dict]:
    """Collect rows to the driver as dicts.

    Intended for metadata the job must hold in memory anyway: one row per table, column or directory.
    """
    return rows.toArrow().to_pylist()


def try_broadcast(rows: DataFrame, max_rows: int = MAX_SMALL_ROWS) -> DataFrame | None:
    """Return a collected copy with a broadcast hint, or ``None`` if the row or byte limit is exceeded."""
    table = fetch_if_small(rows, max_rows)
    return (
        None
        if table is None
        else broadcast(rows.sparkSession.createDataFrame(table, rows.schema))
    )


def broadcast_if_small(rows: DataFrame, max_rows: int = MAX_SMALL_ROWS) -> DataFrame:
    """Broadcast the DataFrame if it is within the size limits; otherwise return it unchanged for a shuffle join."""
    return try_broadcast(rows, max_rows) or rows


def rollup_with_total(
    rows: DataFrame, group_cols: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Roll up by non-null ``group_cols``, returning a grand total row even for empty input.

    An all-null placeholder row is added to guarantee the total, so ``agg_exprs`` must ignore nulls.
    """
    placeholder_df = rows.sparkSession.range(1, numPartitions=1).select()
    padded_df = rows.unionByName(placeholder_df, allowMissingColumns=True)
    is_total = (grouping(group_cols[0]) == 1).alias("_is_total")
    rollup_df = padded_df.rollup(*group_cols).agg(is_total, *agg_exprs)
    return rollup_df.where(f"_is_total OR {quoted(group_cols[0])} IS NOT NULL").drop(
        "_is_total"
    )
