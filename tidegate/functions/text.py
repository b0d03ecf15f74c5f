"""Strict parsing and cleansing of text values.

Spark's casts trim spaces, truncate decimals and accept partial dates. The parsers here accept one
exact ASCII format and return null for anything else.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    concat,
    contains,
    isnotnull,
    lit,
    md5,
    nullif,
    regexp_like,
    regexp_replace,
    split,
    substring,
    substring_index,
    trim,
    upper,
    when,
)

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


@dataclass(frozen=True)
class TextFormat:
    """A string format defined by a full-match regex and a target Spark data type."""

    pattern: str
    data_type: str

    def matches(self, text: Column) -> Column:
        """Check whether the entire string matches the pattern."""
        return regexp_like(text, lit(rf"\A(?:{self.pattern})\z"))

    def parse(self, text: Column) -> Column:
        """Cast to the target type, returning null for malformed text or invalid values such as 30 February."""
        return when(self.matches(text), text.try_cast(self.data_type))

    def parse_all(self, values: Column) -> Column:
        """Parse an array of strings, returning null unless every element matches the pattern.

        Elements are joined with newlines and matched as one string, since a lambda would disable codegen.
        """
        lines = array_join(values, "\n", null_replacement="")
        all_match = regexp_like(
            lines, lit(rf"\A(?:{self.pattern})(?:\n(?:{self.pattern}))*+\z")
        )
        has_no_newlines = ~contains(array_join(values, ""), lit("\n"))
        is_valid = (array_size(values) == 0) | (all_match & has_no_newlines)
        return when(is_valid, values.try_cast(f"array<{self.data_type}>"))


IDENTIFIER = TextFormat(r"[0-9]{1,18}", "bigint")
INTEGER = TextFormat(r"-?[0-9]{1,18}", "bigint")
WHOLE_NUMBER = TextFormat(r"-?[0-9]+", "bigint")
MONEY = TextFormat(r"-?[0-9]{1,12}(\.[0-9]{1,2})?", "decimal(18,2)")
BOOLEAN = TextFormat(r"(?i:true|false)", "boolean")
DATE = TextFormat(_DATE_PATTERN, "date")
TIMESTAMP = TextFormat(f"{_DATE_PATTERN} {_TIME_PATTERN}", "timestamp_ntz")
PRECISE_TIMESTAMP = TextFormat(
    rf"{_DATE_PATTERN} {_TIME_PATTERN}(\.[0-9]{{1,6}})?", "timestamp_ntz"
)
UTC_INSTANT = TextFormat(
    rf"{_DATE_PATTERN}T{_TIME_PATTERN}(\.[0-9]{{6}})?Z", "timestamp_ntz"
)

# The type names that a source's configuration may use, narrowest first.
FORMATS_BY_TYPE = {
    "integer": INTEGER,
    "decimal": MONEY,
    "boolean": BOOLEAN,
    "date": DATE,
    "timestamp": TIMESTAMP,
}


def is_valid_for_type(text: Column, type_name: Column) -> Column:
    """Check whether non-null text parses as the configured type. Unknown types accept any value."""
    type_checks = [
        when(type_name == name, isnotnull(text_format.parse(text)))
        for name, text_format in FORMATS_BY_TYPE.items()
    ]
    return coalesce(*type_checks, lit(True))


def clean_code(text: Column) -> Column:
    """Trim and uppercase a code, such as a status."""
    return upper(trim(text))


def collapse_whitespace(text: Column) -> Column:
    """Collapse runs of spaces, tabs and line breaks into single spaces and trim the result."""
    return trim(regexp_replace(text, r"[ \t\r\n]+", " "))


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def split_lines(text: Column) -> Column:
    """Split text on LF and CRLF only, keeping empty lines."""
    return split(text, r"\r?\n")


def message_pattern(message: Column) -> Column:
    """Return a message's first line, replacing quoted values with ``?`` and numbers with ``#``."""
    first_line = substring_index(coalesce(message, lit("")), "\n", 1)
    return regexp_replace(regexp_replace(first_line, "'[^']*'", "?"), "[0-9]+", "#")


def folder_name(text: Column) -> Column:
    """Build a filesystem-safe folder name that is unique to the input.

    Simple lowercase names are unchanged. Others are sanitized, truncated and suffixed with a hash.
    """
    sanitized = substring(regexp_replace(text, "[^A-Za-z0-9_-]", "_"), 1, 40)
    name_with_hash = concat(lit("x"), sanitized, lit("."), md5(text))
    return when(text.rlike(r"\A[a-z0-9][a-z0-9_-]{0,79}\z"), text).otherwise(
        name_with_hash
    )
