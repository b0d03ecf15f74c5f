"""Schema and type validation for raw records."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    regexp_count,
    regexp_replace,
    struct,
    to_json,
    try_to_timestamp,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    MapType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tidegate.envelope import (
    ERROR,
    build_error_from_causes,
    field,
    coalesce_error,
    with_error_column,
)
from tidegate.errors import ValidationError
from tidegate.operators.frames import to_struct_type, computed_once

Parser = Callable[[Column], Column]


def validate(
    records: DataFrame,
    schema: StructType | str,
    formats: Mapping[str, Parser | str] | None = None,
) -> DataFrame:
    """Cast fields to their declared types and flag records that do not conform to ``schema``.

    A field is invalid if it is declared ``NOT NULL`` but is null or absent, or if its value cannot
    be parsed as the declared type. The record gets a ``ValidationError`` listing all invalid fields
    in schema order, and those fields are set to null. No records are dropped, and columns outside
    the schema pass through.

    By default, values are cast and strings are parsed as JSON for nested types. ``formats`` overrides
    this per field with a datetime pattern or a parser that returns null for invalid input, such as
    ``functions.text.MONEY.parse``.
    """
    fields = to_struct_type(schema).fields
    if not fields:
        return with_error_column(records)
    formats = formats or {}
    unknown_fields = sorted(set(formats) - {expected.name for expected in fields})
    if unknown_fields:
        raise KeyError(
            f"formats are given for fields outside the schema: {unknown_fields}"
        )

    source_types = {column.name: column.dataType for column in records.schema}
    temp_cols, typed_cols, violations = {}, {}, {}
    for index, expected in enumerate(fields):
        name = expected.name
        temp_name = f"_parsed_{index}"
        raw = field(name) if name in source_types else lit(None)
        temp_cols[temp_name] = _parse(
            raw, source_types.get(name), expected.dataType, formats.get(name)
        )
        typed_cols[name] = field(temp_name)
        violations[name] = isnull(typed_cols[name])
        if expected.nullable:
            temp_cols[f"_given_{index}"] = isnotnull(raw)
            violations[name] &= field(f"_given_{index}")

    error = coalesce_error(
        records,
        build_error_from_causes(
            "validate", ValidationError, "invalid fields", violations
        ),
    )
    return computed_once(
        records.withColumns(temp_cols),
        {**typed_cols, ERROR: error},
        keep=records.columns,
    )


def _parse(
    raw: Column,
    source_type: DataType | None,
    target_type: DataType,
    field_format: Parser | str | None,
) -> Column:
    if source_type is None:
        return raw.cast(target_type)
    if callable(field_format):
        return field_format(raw)
    if field_format is not None:
        return _parse_time(raw, target_type, field_format)
    is_nested = isinstance(target_type, (ArrayType, MapType, StructType))
    if is_nested and isinstance(source_type, StringType):
        return _parse_json_value(
            concat(lit('{"value":'), raw, lit("}")), target_type, {}
        )
    if is_nested and source_type.simpleString() != target_type.simpleString():
        return _try_cast_nested(raw, target_type)
    return raw.try_cast(target_type)


def _parse_time(text: Column, target_type: DataType, pattern: str) -> Column:
    if isinstance(target_type, TimestampNTZType):
        # Avoid try_to_timestamp: it uses the session time zone, where some local times fall in DST gaps.
        document = to_json(struct(text.alias("value")))
        return _parse_json_value(document, target_type, {"timestampNTZFormat": pattern})
    return try_to_timestamp(text, lit(pattern)).cast(target_type)


def _parse_json_value(
    document: Column, target_type: DataType, options: Mapping[str, str]
) -> Column:
    """Parse the ``value`` field of a JSON object, returning null on a type mismatch at any nesting level."""
    schema = StructType().add("value", target_type).add("unread", StringType())
    parsed = from_json(
        document, schema, {**options, "columnNameOfCorruptRecord": "unread"}
    )
    valid_results = F.filter(array(parsed), lambda result: isnull(result["unread"]))
    return get(valid_results, 0)["value"]


def _try_cast_nested(value: Column, target_type: DataType) -> Column:
    """Cast a nested value, returning null if the cast introduces any nulls."""

    def count_nulls(column: Column) -> Column:
        document = to_json(column, {"ignoreNullFields": "false"})
        without_strings = regexp_replace(document, r'"(?:[^"\\]++|\\.)*+"', "")
        return regexp_count(without_strings, lit("null"))

    cast_value = value.try_cast(target_type)
    return when(count_nulls(cast_value) == count_nulls(value), cast_value)
