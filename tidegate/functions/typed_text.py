"""Helpers for reading JSON payloads with all leaf values as strings and casting them back to their types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    exists,
    isnotnull,
    isnull,
    lit,
    map_entries,
    map_from_entries,
    struct,
    transform,
    try_to_binary,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)


def to_string_schema(data_type: DataType) -> DataType:
    """Replace every leaf type with ``StringType``, preserving the nested structure."""
    if isinstance(data_type, StructType):
        return StructType(
            [
                StructField(field.name, to_string_schema(field.dataType))
                for field in data_type
            ]
        )
    if isinstance(data_type, ArrayType):
        return ArrayType(to_string_schema(data_type.elementType))
    if isinstance(data_type, MapType):
        return MapType(StringType(), to_string_schema(data_type.valueType))
    return StringType()


def try_cast_nested(value: Column, data_type: DataType) -> Column:
    """Cast a value read with ``to_string_schema`` to ``data_type``. Leaves that fail to cast become null."""
    if isinstance(data_type, StructType):
        cast_fields = [
            try_cast_nested(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(isnotnull(value), struct(*cast_fields))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: try_cast_nested(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        entries = try_cast_nested(map_entries(value), _map_entries_type(data_type))
        return map_from_entries(
            F.filter(entries, lambda entry: isnotnull(entry["key"]))
        )
    if isinstance(data_type, BinaryType):
        return try_to_binary(value, lit("base64"))
    return value.try_cast(data_type)


def has_cast_failure(value: Column, data_type: DataType) -> Column:
    """Check whether ``try_cast_nested`` would fail to cast any non-null leaf."""
    if isinstance(data_type, StructType):
        return array_contains(
            array(
                *[
                    has_cast_failure(value[field.name], field.dataType)
                    for field in data_type
                ]
            ),
            True,
        )
    if isinstance(data_type, ArrayType):
        return exists(
            value, lambda element: has_cast_failure(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return has_cast_failure(map_entries(value), _map_entries_type(data_type))
    return isnotnull(value) & isnull(try_cast_nested(value, data_type))


def _map_entries_type(data_type: MapType) -> ArrayType:
    return ArrayType(
        StructType().add("key", data_type.keyType).add("value", data_type.valueType)
    )
