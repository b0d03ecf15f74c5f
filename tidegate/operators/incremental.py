"""Incremental extraction and checkpoint computation.

Checkpoints are stored as strings but compared using the cursor's data type, so ``99`` sorts before ``100``.
A checkpoint table has the columns ``source_name`` and ``saved_value``.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    concat,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

from tidegate.envelope import field, flag_failed_checks
from tidegate.errors import ValidationError
from tidegate.functions.text import DATE, PRECISE_TIMESTAMP, WHOLE_NUMBER, TextFormat
from tidegate.functions.times import to_utc_ntz
from tidegate.operators.frames import any_of, fetch_if_small

CHECKPOINT = "_checkpoint"

# Maximum number of bounds in the pushdown filter. Sources with similar checkpoints share a bound.
MAX_PUSHED_BOUNDS = 64

Lookback = timedelta | int | None


def parse_checkpoint(text: Column, cursor_type: DataType) -> Column:
    """Parse a stored checkpoint into a cursor value, returning null if it is missing or invalid."""
    if isinstance(cursor_type, IntegralType):
        return WHOLE_NUMBER.parse(text)
    if isinstance(cursor_type, DateType):
        return DATE.parse(text)
    if isinstance(cursor_type, TimestampNTZType):
        return PRECISE_TIMESTAMP.parse(text)
    if isinstance(cursor_type, TimestampType):
        return when(
            PRECISE_TIMESTAMP.matches(text),
            concat(text, lit("Z")).try_cast(cursor_type),
        )
    return text.try_cast(cursor_type)


def format_checkpoint(position: Column, cursor_type: DataType) -> Column:
    """Serialize a cursor value to a string that round-trips through ``parse_checkpoint``."""
    return (
        to_utc_ntz(position) if isinstance(cursor_type, TimestampType) else position
    ).cast("string")


def filter_checkpoints_by_format(
    checkpoints: DataFrame, text_format: TextFormat
) -> DataFrame:
    """Return the checkpoints matching ``text_format``, for jobs that accept only one format."""
    return checkpoints.filter(text_format.matches(field("saved_value")))


def incremental_extract(
    records: DataFrame,
    cursor: str,
    checkpoints: DataFrame | str | None,
    lookback: Lookback = None,
) -> DataFrame:
    """Return the records whose ``cursor`` is past the checkpoint, which is added as ``_checkpoint``.

    ``checkpoints`` is a single checkpoint or a checkpoint table joined on ``source_name``. Without a
    valid checkpoint, all records are read. A strict comparison is only safe for a unique, increasing
    cursor; otherwise use ``lookback`` to reread an overlap, which the upsert deduplicates.

    A range filter would silently drop records with a null cursor, so they are kept and flagged with a
    ``ValidationError``.
    """
    cursor_type = records.schema[cursor].dataType
    if isinstance(checkpoints, DataFrame):
        with_checkpoint_df = _join_checkpoints(records, cursor, checkpoints, lookback)
    else:
        with_checkpoint_df = records.withColumn(
            CHECKPOINT, parse_checkpoint(lit(checkpoints).cast("string"), cursor_type)
        )
    cursor_col = field(cursor)
    is_null_cursor = isnull(field(cursor))
    incremental_df = with_checkpoint_df.filter(
        isnull(field(CHECKPOINT))
        | is_null_cursor
        | (cursor_col > _cursor_lower_bound(lookback))
    )
    return flag_failed_checks(
        incremental_df,
        "validate",
        ValidationError,
        "no cursor value",
        {cursor: is_null_cursor},
    )


def next_checkpoint(
    records: DataFrame, cursor: str, previous_checkpoint: str | None = None
) -> str | None:
    """Return the checkpoint to save after loading ``records``, never earlier than ``previous_checkpoint``."""
    cursor_type = records.schema[cursor].dataType
    previous_value = parse_checkpoint(
        lit(previous_checkpoint).cast("string"), cursor_type
    )
    high_watermark = format_checkpoint(
        greatest(F.max(field(cursor)), previous_value), cursor_type
    )
    return records.agg(high_watermark).first()[0] or previous_checkpoint


def compute_next_checkpoints(records: DataFrame, cursor: str) -> DataFrame:
    """Compute the next checkpoint for each source in which ``incremental_extract`` found new rows.

    ``reached`` is the source's maximum cursor value, and ``saved_value`` is its serialized form.
    """
    cursor_col = field(cursor)
    checkpoint = field(CHECKPOINT)
    new_df = records.filter(coalesce(cursor_col > checkpoint, isnotnull(cursor_col)))
    checkpoint_text = format_checkpoint(
        F.max(cursor_col), records.schema[cursor].dataType
    )
    return new_df.groupBy("source_name").agg(
        F.max(cursor_col).alias("reached"), checkpoint_text.alias("saved_value")
    )


def _cursor_lower_bound(lookback: Lookback) -> Column:
    return field(CHECKPOINT) if lookback is None else field(CHECKPOINT) - lit(lookback)


def _join_checkpoints(
    records: DataFrame, cursor: str, checkpoints: DataFrame, lookback: Lookback
) -> DataFrame:
    """Add ``_checkpoint`` to each record. If the checkpoint table is small, also apply a pushdown filter."""
    parsed_checkpoint = parse_checkpoint(
        field("saved_value"), records.schema[cursor].dataType
    ).alias(CHECKPOINT)
    valid_checkpoints = checkpoints.select("source_name", parsed_checkpoint).filter(
        f"{CHECKPOINT} IS NOT NULL"
    )
    checkpoint_type = valid_checkpoints.schema[CHECKPOINT].dataType
    arrow_table = fetch_if_small(
        valid_checkpoints.withColumn(
            "bound", format_checkpoint(_cursor_lower_bound(lookback), checkpoint_type)
        )
    )
    if arrow_table is None:
        return records.join(valid_checkpoints, "source_name", "left")
    if not arrow_table.num_rows:
        return records.withColumn(CHECKPOINT, lit(None).cast(checkpoint_type))

    arrow_table = arrow_table.sort_by(CHECKPOINT)
    names = arrow_table["source_name"].to_pylist()
    bounds = arrow_table["bound"].to_pylist()
    source_col = field("source_name")
    cursor_col = field(cursor)
    group_size = math.ceil(len(names) / MAX_PUSHED_BOUNDS)
    tz_suffix = "Z" if isinstance(checkpoint_type, TimestampType) else ""
    unbounded_filters = [
        isnull(cursor_col),
        isnull(source_col),
        ~source_col.isin(names),
    ]
    range_filters = [
        source_col.isin(names[start : start + group_size])
        & (cursor_col > lit(bounds[start] + tz_suffix).cast(checkpoint_type))
        for start in range(0, len(names), group_size)
    ]
    lookup_df = records.sparkSession.createDataFrame(
        arrow_table.drop_columns("bound"), valid_checkpoints.schema
    )
    return records.filter(any_of(range_filters + unbounded_filters)).join(
        broadcast(lookup_df), "source_name", "left"
    )
