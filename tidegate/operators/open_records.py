"""Operators for dynamic-schema records, whose schema and key fields come from configuration tables.

Each record has a ``source_name`` and ``entries``, an array of ``field_name`` and ``field_value`` pairs.
A field listed with a null value is present; an unlisted field is absent. For duplicate names the
last value takes precedence, and null names are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    expr,
    get,
    isnotnull,
    isnull,
    transform,
    when,
)

from tidegate.envelope import field
from tidegate.functions.text import is_valid_for_type
from tidegate.operators.frames import broadcast_if_small, computed_once

# Entry names and values are stored in reverse order so that a lookup finds a name's last occurrence.
FIELD_NAMES = "field_names"
VALUES = "field_values"


def with_field_arrays(records: DataFrame) -> DataFrame:
    """Replace ``entries`` with the name and value arrays used by the other functions in this module."""
    array_cols = {
        FIELD_NAMES: expr("reverse(coalesce(entries.field_name, array()))"),
        VALUES: expr("reverse(coalesce(entries.field_value, array()))"),
    }
    return computed_once(
        records,
        array_cols,
        keep=[name for name in records.columns if name != "entries"],
    )


def value_of(name: Column | str) -> Column:
    """Return the value of the named field, or null if it is absent."""
    return get(field(VALUES), (_field_position(name) - 1).cast("int"))


def explode_fields(records: DataFrame) -> DataFrame:
    """Explode each record into one ``field_name`` and ``field_value`` row per field."""
    return (
        records.selectExpr(
            "*",
            f"size(array_distinct({FIELD_NAMES})) = size({FIELD_NAMES}) AS _no_repeats",
        )
        .selectExpr("*", f"posexplode_outer({FIELD_NAMES}) AS (_nth, field_name)")
        .filter(
            f"field_name IS NOT NULL AND (_no_repeats OR array_position({FIELD_NAMES}, field_name) = _nth + 1)"
        )
        .selectExpr(
            f"* EXCEPT ({FIELD_NAMES}, {VALUES}, _no_repeats, _nth)",
            f"{VALUES}[_nth] AS field_value",
        )
    )


def find_field_violations(records: DataFrame, field_specs: DataFrame) -> DataFrame:
    """Validate each record against its source's ``field_specs`` and return one row per violation.

    Adds ``field_name``, ``field_value`` and ``problem``, which is ``absent`` or ``null`` (required
    fields only) or ``wrong_type`` (any field).
    """
    name = field("field_name")
    joined_df = records.join(broadcast_if_small(field_specs), "source_name")
    values_df = joined_df.withColumn("field_value", value_of(name))
    violation = _classify_violation(
        name, field("field_value"), field("field_type"), field("is_required")
    )
    return computed_once(values_df, {"problem": violation}).filter(
        "problem IS NOT NULL"
    )


def with_invalid_fields(records: DataFrame, field_specs: DataFrame) -> DataFrame:
    """Add ``invalid_fields``, the field names that ``find_field_violations`` would report for the record."""
    specs_by_source = field_specs.groupBy("source_name").agg(
        expr(
            "sort_array(collect_set(struct(field_name, field_type, is_required))) AS _specs"
        )
    )

    def is_violated(spec: Column) -> Column:
        name = spec["field_name"]
        return isnotnull(
            _classify_violation(
                name, value_of(name), spec["field_type"], spec["is_required"]
            )
        )

    violated_specs = F.filter(expr("coalesce(_specs, array())"), is_violated)
    joined_df = records.join(broadcast_if_small(specs_by_source), "source_name", "left")
    return computed_once(
        joined_df, {"invalid_fields": violated_specs["field_name"]}
    ).drop("_specs")


def with_key_values(records: DataFrame, feed_sources: DataFrame) -> DataFrame:
    """Look up each record's key values, dropping records whose source has no ``key_fields``.

    Adds ``key_values`` in the configured order. If a key field is absent, the key cannot be built:
    ``key_values`` is null and ``missing_field`` names the first absent field.
    """
    sources = feed_sources.selectExpr(
        "source_name", "array_compact(key_fields) AS _key_fields"
    )
    key_values = when(expr("missing_field IS NULL"), transform("_key_fields", value_of))
    return (
        records.join(
            broadcast_if_small(sources.filter("size(_key_fields) > 0")), "source_name"
        )
        .withColumn(
            "missing_field", expr(f"get(array_except(_key_fields, {FIELD_NAMES}), 0)")
        )
        .withColumn("key_values", key_values)
        .drop("_key_fields")
    )


def _field_position(name: Column | str) -> Column:
    return array_position(field(FIELD_NAMES), name)


def _classify_violation(
    name: Column, value: Column, type_name: Column, is_required: Column
) -> Column:
    missing_reason = when(_field_position(name) > 0, "null").otherwise("absent")
    is_wrong_type = ~is_valid_for_type(value, type_name)
    return when(isnull(value), when(is_required, missing_reason)).when(
        is_wrong_type, "wrong_type"
    )
