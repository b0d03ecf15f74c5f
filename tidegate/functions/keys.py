"""Record keys: the SHA-256 hash of a record's identifying values.

Values are formatted to match Python's ``str``, so a key generated here equals one generated by a
plain Python service from the same values.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    concat,
    lit,
    rpad,
    sha2,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NullType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tidegate.functions.times import to_utc_ntz

# The delimiter between key values, and the placeholder for null values.
SEPARATOR = "|"
NULL_TEXT = "None"

_DIRECT_CAST_TYPES = (StringType, IntegralType, DecimalType, DateType, NullType)


def format_key_value(value: Column, data_type: DataType) -> Column:
    """Format a key value as a string, preserving nulls. Raise ``TypeError`` for nested and binary types."""
    if isinstance(data_type, _DIRECT_CAST_TYPES):
        return value.cast("string")
    if isinstance(data_type, BooleanType):
        return when(value, "True").when(~value, "False")
    if isinstance(data_type, TimestampNTZType):
        return _format_timestamp(value)
    if isinstance(data_type, TimestampType):
        return concat(_format_timestamp(to_utc_ntz(value)), lit("+00:00"))
    if isinstance(data_type, (DoubleType, FloatType)):
        return _format_float(value)
    raise TypeError(
        f"a {data_type.simpleString()} cannot be part of a key; turn it into text first"
    )


def or_null_text(text: Column) -> Column:
    """Replace null with the ``NULL_TEXT`` placeholder used for hashing."""
    return coalesce(text, lit(NULL_TEXT))


def key_text(key_values: Column) -> Column:
    """Join an array of formatted key values into the hash input. The separator is not escaped."""
    return array_join(key_values, SEPARATOR, NULL_TEXT)


def record_key(key_values: Column) -> Column:
    """Hash an array of formatted key values into a key of 64 lowercase hex digits."""
    return sha2(key_text(key_values), 256)


def _format_timestamp(timestamp: Column) -> Column:
    text = timestamp.cast("string")
    return when(text.contains("."), rpad(text, 26, "0")).otherwise(text)


def _format_float(number: Column) -> Column:
    # Format in Python because Java does not always produce the shortest round-trip representation.
    def format_batch(numbers: pa.Array) -> pa.Array:
        formatted = [
            None if value is None else repr(value) for value in numbers.to_pylist()
        ]
        return pa.array(formatted, pa.string())

    return arrow_udf(format_batch, StringType())(number)
