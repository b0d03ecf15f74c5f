"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    greatest,
    inline,
    lit,
)

from tidegate.envelope import field
from tidegate.llm.arrays import as_numpy, lengths_to_offsets, run_start_mask
from tidegate.session import ship_package

# Bytes of an Arrow batch to process at a time. Temporary arrays use roughly a dozen times as much memory.
PIECE_BYTES = 2 << 20
ARROW_BATCH_BYTES = 8 << 20
MAX_BROADCAST_IDS = 4_000_000

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

BatchFunction = Callable[..., pa.Array]


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to the Python workers and limit the Arrow batch size, unless it is already configured."""
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, ARROW_BATCH_BYTES)


def slice_by_bytes(
    *columns: pa.Array, piece_bytes: int | None = None
) -> Iterator[list[pa.Array]]:
    """Yield row-aligned slices of text or list columns, about ``piece_bytes`` combined. Values are never split."""
    slice_ids = lengths_to_offsets(sum(map(_value_bytes, columns)))[:-1] // (
        piece_bytes or PIECE_BYTES
    )
    for start, stop in pairwise(
        [0, *np.flatnonzero(run_start_mask(slice_ids))[1:], len(slice_ids)]
    ):
        yield [column[start:stop] for column in columns]


def make_batch_udf(
    spark: SparkSession, batch_fn: BatchFunction, result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``batch_fn`` on slices of its arguments (see ``slice_by_bytes``).

    ``batch_fn`` is broadcast along with any model it is bound to, so each worker deserializes it only once.
    """
    prepare_workers(spark)
    broadcast_fn = spark.sparkContext.broadcast(batch_fn)

    def apply(*columns: pa.Array) -> pa.Array:
        return _apply_in_slices(broadcast_fn.value, *columns)

    apply.__name__ = batch_fn.__name__
    return arrow_udf(apply, result_type)


def make_stateful_udf(
    spark: SparkSession,
    start: Callable[[], AbstractContextManager[BatchFunction]],
    result_type: str,
) -> Callable[[Column], Column]:
    """Like ``make_batch_udf``, but with per-task state: each task enters ``start()`` to get its batch function."""
    prepare_workers(spark)
    broadcast_factory = spark.sparkContext.broadcast(start)

    def per_partition(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with broadcast_factory.value() as batch_fn:
            for column in batches:
                yield _apply_in_slices(batch_fn, column)

    return arrow_udf(per_partition, result_type)


def with_struct_fields(rows: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing any columns with the same names.

    The struct is computed once per row, even if a later filter reads its fields.
    """
    fields = inline(array(struct))
    field_names = {name.lower() for name in rows.select(fields).columns}
    return rows.select(
        *[field(name) for name in rows.columns if name.lower() not in field_names],
        fields,
    )


def pack_columns(
    rows: DataFrame, *extra_columns: Column, blank: str | None = None
) -> DataFrame:
    """Pack all columns into a ``row`` struct to avoid name collisions with ``extra_columns``.

    The column ``blank``, which a result will replace, becomes an empty placeholder so it is not shuffled twice.
    """
    columns = [
        lit("").alias(name) if name == blank else field(name) for name in rows.columns
    ]
    return rows.select(F.struct(*columns).alias("row"), *extra_columns)


def unpack_columns(rows: DataFrame, *result_columns: str) -> DataFrame:
    """Restore the columns packed by ``pack_columns`` and add ``result_columns``, replacing any with the same names."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(columns | {name.lower(): field(name) for name in result_columns}).values()
    )


def text_of(name: str) -> Column:
    """Cast a column to string, which also gives an all-null column a concrete type."""
    return field(name).cast("string")


def select_id_and_text(
    documents: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Select only ``id`` and ``text``, so other input columns cannot collide with an operator's own."""
    return documents.select(
        field(id_column).cast("long").alias("id"), text_of(text_column).alias("text")
    )


def join_skewed_aggregates(
    rows: DataFrame, aggregates: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join per-key aggregates to rows that may be skewed on ``key``.

    Adaptive query execution splits a hot key only if both sides come directly from a shuffle. A no-op expression
    on the join key hides the existing partitioning of ``aggregates`` from the planner, forcing that shuffle.
    """
    return rows.join(aggregates.withColumn(key, greatest(key, key)), key, how)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast join hint if the row count is small. Expects materialized rows of a small, fixed width."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_IDS else df


def _apply_in_slices(batch_fn: BatchFunction, *columns: pa.Array) -> pa.Array:
    result = pa.concat_arrays(
        [batch_fn(*slices) for slices in slice_by_bytes(*columns)]
    )
    # Workers are reused across tasks, and the allocators would otherwise retain their peak memory usage.
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()
    return result


def _value_bytes(column: pa.Array) -> np.ndarray:
    if pa.types.is_list(column.type):
        return column.type.value_type.byte_width * as_numpy(
            column.value_lengths().fill_null(0)
        ).astype(np.int64)
    return as_numpy(pc.binary_length(column).fill_null(0)).astype(np.int64)
