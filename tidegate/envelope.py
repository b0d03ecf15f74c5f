"""Metadata columns stored alongside a record's data fields.

An exception would fail a whole Spark task, so record-level errors are stored in a column instead:
``_error`` is null while the record is valid. Later stages never overwrite the first error.

All of these columns are optional. A source adds the ones it can populate, and a job captures the raw
fields of records that arrive without them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    concat,
    concat_ws,
    expr,
    isnotnull,
    lit,
    named_struct,
    struct,
    when,
)

from tidegate.errors import PipelineError

SOURCE = "_source"  # name of the source
SOURCE_REF = "_source_ref"  # path of the record's source file
ORIGIN = "_origin"  # requested path or table, if different from the source file
POSITION = "_position"  # position of the record, or of its file, in the source
LINE = "_line"  # record number within its file; 0 refers to the whole file
RAW_FIELDS = "_raw_fields"  # struct of the fields as extracted
RAW_TEXT = "_raw_text"  # original record text as received
RAW_BYTES = "_raw_bytes"  # content that could not be parsed into records
KEY = "_key"
ERROR = "_error"

ENVELOPE_COLUMNS = (
    SOURCE,
    SOURCE_REF,
    ORIGIN,
    POSITION,
    LINE,
    RAW_FIELDS,
    RAW_TEXT,
    RAW_BYTES,
    KEY,
    ERROR,
)

ERROR_STRUCT = "struct<stage:string,type:string,message:string,causes:array<string>>"


def quoted(name: str) -> str:
    """Quote a field name so that dots and spaces are not parsed as SQL syntax."""
    return "`" + name.replace("`", "``") + "`"


def field(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return expr(quoted(name))


def failure(
    stage: str | Column,
    error: type[PipelineError] | Column,
    message: str | Column,
    causes: Column | None = None,
) -> Column:
    """Build an ``_error`` struct. ``causes`` lists the fields or rules that failed."""
    error_fields = {
        "stage": stage,
        "type": error if isinstance(error, Column) else error.__name__,
        "message": message,
        "causes": expr("CAST(array() AS ARRAY<STRING>)") if causes is None else causes,
    }
    return named_struct(*[lit(item) for pair in error_fields.items() for item in pair])


def coalesce_error(df: DataFrame, error: Column) -> Column:
    """Return the record's existing error if it has one, otherwise ``error``."""
    return (
        coalesce(field(ERROR), error)
        if ERROR in df.columns
        else error.cast(ERROR_STRUCT)
    )


def flag_errors(df: DataFrame, error: Column) -> DataFrame:
    """Set ``_error`` to ``error`` on records that have not already failed."""
    return df.withColumn(ERROR, coalesce_error(df, error))


def build_error_from_causes(
    stage: str,
    error_class: type[PipelineError],
    summary: str,
    causes: Mapping[str, Column],
) -> Column:
    """Build an error listing all ``causes`` whose condition is true, or null if there are none."""
    names = [when(condition, name) for name, condition in causes.items()]
    message = concat(lit(f"{summary}: "), concat_ws(", ", *names))
    matched_causes = array_except(array(*names), expr("array(NULL)"))
    return when(
        isnotnull(coalesce(*names)),
        failure(stage, error_class, message, matched_causes),
    )


def flag_failed_checks(
    df: DataFrame,
    stage: str,
    error_class: type[PipelineError],
    summary: str,
    causes: Mapping[str, Column],
) -> DataFrame:
    """Flag records that match any condition in ``causes``, listing every match in the error."""
    return (
        flag_errors(df, build_error_from_causes(stage, error_class, summary, causes))
        if causes
        else with_error_column(df)
    )


def with_error_column(df: DataFrame) -> DataFrame:
    """Add a null ``_error`` column if it is missing."""
    if ERROR in df.columns:
        return df
    return df.withColumn(ERROR, expr(f"CAST(NULL AS {ERROR_STRUCT})"))


def keep_raw_fields(df: DataFrame) -> DataFrame:
    """Capture the current data fields for the dead-letter queue, unless raw fields or raw text already exist."""
    data_columns = [field(name) for name in df.columns if name not in ENVELOPE_COLUMNS]
    if RAW_FIELDS in df.columns or RAW_TEXT in df.columns or not data_columns:
        return df
    is_decoded = expr(f"coalesce({ERROR}.stage, '') NOT IN ('extract', 'decode')")
    return with_error_column(df).withColumn(
        RAW_FIELDS, when(is_decoded, struct(*data_columns))
    )


def is_valid_record() -> Column:
    """Return a predicate that is true for records with no error."""
    return expr(f"{ERROR} IS NULL")


def healthy(df: DataFrame) -> DataFrame:
    """Return the records with no error."""
    return with_error_column(df).filter(is_valid_record())


def failed(df: DataFrame) -> DataFrame:
    """Return the records that failed at any stage."""
    return with_error_column(df).filter(f"{ERROR} IS NOT NULL")


def error_type() -> Column:
    """Return the error's type name as ``error_type``, or null for a valid record."""
    return expr(f"{ERROR}.type AS error_type")


def error_causes() -> Column:
    """Return the fields or rules that caused the error, or an empty array for a valid record."""
    return expr(f"coalesce({ERROR}.causes, array())")
