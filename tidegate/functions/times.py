"""Arithmetic on UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_sub,
    expr,
    make_dt_interval,
    timestamp_add,
    unix_micros,
    weekday,
)

EPOCH = datetime(1970, 1, 1)


def moment(value: datetime | Column | None = None) -> Column:
    """Return a UTC ``TIMESTAMP_NTZ`` literal, defaulting to the time of the call. Columns pass through unchanged."""
    if isinstance(value, Column):
        return value
    value = value or datetime.now(timezone.utc)
    if value.tzinfo:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a timezone-aware timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), moment(EPOCH))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact number of seconds from ``start`` to ``end``, including fractional seconds."""
    return (end - start).cast("decimal(18,6)")


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    """Add a possibly fractional number of seconds to a timestamp."""
    return timestamp + make_dt_interval(secs=seconds)


def week_start(timestamp: Column) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    day = timestamp.cast("date")
    return date_sub(day, weekday(day))
