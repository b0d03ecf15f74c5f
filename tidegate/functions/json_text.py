"""Strict JSON parsing on top of ``from_json``.

On its own, ``from_json`` ignores content after the first value and normalizes numbers, so ``1.500``
would be accepted as a monetary amount. Here the input is parsed between two sentinels containing its
hash. They only appear at the expected positions if the input was exactly one value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    schema_of_variant,
    size,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}
_SENTINEL_FIELD = "_seal"

# Group 1 captures everything before the next numeric value outside a string; group 2 captures the number.
_NEXT_NUMBER_PATTERN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*+[,\]}])"
)


def quote_numbers(text: Column) -> Column:
    """Convert every number in JSON text to a string, preserving its original formatting."""
    return regexp_replace(text, _NEXT_NUMBER_PATTERN, '$1"$2"')


def parse_with_sentinel(text: Column, sentinel: Column, schema: StructType) -> Column:
    """Parse ``text`` between two copies of the digit string ``sentinel``, for ``is_valid_object`` and ``unwrap_parsed``."""
    sentinel_json = concat(lit(f'{{"{_SENTINEL_FIELD}":"'), sentinel, lit('"}'))
    wrapped_json = concat(
        lit('{"items":['),
        sentinel_json,
        lit(","),
        text,
        lit(","),
        sentinel_json,
        lit("]}"),
    )
    item_schema = StructType(
        [*schema.fields, StructField(_SENTINEL_FIELD, StringType())]
    )
    wrapper_schema = (
        StructType().add("items", ArrayType(item_schema)).add("unread", StringType())
    )
    return from_json(wrapped_json, wrapper_schema, _STRICT_JSON_OPTIONS)


def is_valid_object(parsed: Column, sentinel: Column) -> Column:
    """Check whether the input was exactly one JSON object whose structure matches the schema."""
    sentinels = parsed["items"][_SENTINEL_FIELD]
    sentinels_match = (
        (size(sentinels) == 3)
        & (get(sentinels, 0) == sentinel)
        & (get(sentinels, 2) == sentinel)
    )
    is_valid = (
        isnull(parsed["unread"]) & sentinels_match & isnotnull(unwrap_parsed(parsed))
    )
    return coalesce(is_valid, lit(False))


def unwrap_parsed(parsed: Column) -> Column:
    """Extract the payload struct from the result of ``parse_with_sentinel``."""
    return get(parsed["items"], 1)


def if_string(variant: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(variant) == "STRING", variant.try_cast("string"))


def integer_or_null(variant: Column, max_digits: int) -> Column:
    """Return a variant's value if it is a JSON integer of at most ``max_digits`` digits, otherwise null."""
    max_value = 10**max_digits - 1
    value = variant.try_cast("bigint")
    is_integer = schema_of_variant(variant) == "BIGINT"
    return when(is_integer & value.between(-max_value, max_value), value)
