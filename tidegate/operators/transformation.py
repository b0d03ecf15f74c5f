"""Column transformations and business rule checks for valid records."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnull, lit, when

from tidegate.envelope import (
    field,
    flag_failed_checks,
    is_valid_record,
    with_error_column,
)
from tidegate.errors import PipelineError, TransformError


def transform(
    records: DataFrame, columns: Mapping[str, Column], required: Sequence[str] = ()
) -> DataFrame:
    """Compute ``columns`` for every valid record, preserving the row count.

    A null in a ``required`` output is flagged as a ``TransformError``; the record's other outputs are kept.
    Records that already failed get nulls, and built-in expressions are not evaluated for them.
    """
    is_valid = is_valid_record()
    output_cols = {name: when(is_valid, value) for name, value in columns.items()}
    transformed_df = with_error_column(records).withColumns(output_cols)
    null_checks = {name: isnull(field(name)) for name in required}
    return flag_failed_checks(
        transformed_df,
        "transform",
        TransformError,
        "required fields are empty",
        null_checks,
    )


def check_rules(
    records: DataFrame,
    rules: Mapping[str, Column],
    error_type: type[PipelineError] = TransformError,
    stage: str = "transform",
) -> DataFrame:
    """Flag valid records that violate any rule, listing all violated rules by name.

    A rule that evaluates to null counts as a violation.
    """
    violations = {name: ~coalesce(rules[name], lit(False)) for name in sorted(rules)}
    return flag_failed_checks(records, stage, error_type, "broken rules", violations)
