"""Column expressions for parsing RFC 4180 CSV.

Spark's CSV reader repairs malformed quotes and cannot parse a whole file from a column. These
expressions strictly validate quoting and split correctly quoted text. Every quantifier in the
patterns is possessive, so they run in linear time and constant stack space on input of any size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring,
    transform,
    when,
)

_FIELD_PATTERN = r'(?:(?:"[^"]*+")++|[^",\n]*+)'
_VALID_QUOTING_PATTERN = rf"\A{_FIELD_PATTERN}(?:(?:,|\r?\n){_FIELD_PATTERN})*+\z"
_RECORD_PATTERN = r'(?:[^"\r\n]++|"[^"]*+"|\r(?!\n))++'


def has_valid_quoting(text: Column) -> Column:
    """Check whether every quote opens a field, closes it, or is escaped by doubling inside it."""
    return ~text.contains('"') | text.rlike(_VALID_QUOTING_PATTERN)


def split_records(text: Column) -> Column:
    """Split correctly quoted text into non-empty records. Line breaks inside quotes do not end a record."""
    return regexp_extract_all(text, lit(_RECORD_PATTERN), 0)


def split_fields(record: Column) -> Column:
    """Split a correctly quoted record into unquoted field values."""
    fields = regexp_extract_all(
        concat(record, lit(",")), lit(f"({_FIELD_PATTERN}),"), 1
    )
    unquoted = transform(fields, _unquote)
    return when(record.contains('"'), unquoted).otherwise(split(record, ","))


def _unquote(value: Column) -> Column:
    inner_text = substring(value, 2, length(value) - 2)
    return when(
        value.startswith('"'), replace(inner_text, lit('""'), lit('"'))
    ).otherwise(value)
