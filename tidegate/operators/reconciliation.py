"""Reconciliation of record totals against the sum of their line items."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_size,
    coalesce,
    concat,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    when,
    zeroifnull,
)
from pyspark.sql.types import IntegralType

from tidegate.envelope import ERROR, failure, field, coalesce_error
from tidegate.errors import TransformError
from tidegate.operators.frames import computed_once

DEFAULT_FLOAT_SCALE = 6


def reconcile_totals(
    records: DataFrame,
    total_col: str,
    lines: str | DataFrame,
    amount: str | None = None,
    on: Sequence[str] | None = None,
    tolerance: Column | Decimal | float = 0,
    keep_orphans: bool = False,
    scale: int | None = None,
) -> DataFrame:
    """Compare each record's ``total_col`` with the sum of its line items, as decimals with the given ``scale``.

    ``scale`` defaults to the larger scale of the two columns to avoid rounding; floating-point and string
    columns use ``DEFAULT_FLOAT_SCALE``.

    ``lines`` is either the name of an array column or a child table with the join keys given in ``on``.
    ``amount`` names the amount field of a line item; omit it for an array of plain numbers.

    Adds ``line_count``, ``line_sum`` (null if there are no lines or any amount is null),
    ``difference`` and ``verdict``: ``match`` if within ``tolerance``, otherwise ``no_lines`` or
    ``mismatch``. With ``keep_orphans``, child lines without a parent record produce a ``no_order`` row.
    Any verdict other than ``match`` is flagged as a ``TransformError``.
    """
    if not isinstance(lines, str) and not (amount and on):
        raise ValueError("a child table needs both `amount` and `on`")
    if scale is None:
        amounts_df = (
            records.select(_amounts(lines, amount)[0])
            if isinstance(lines, str)
            else lines.select(field(amount))
        )
        scale = max(
            _get_decimal_scale(records.select(field(total_col))),
            _get_decimal_scale(amounts_df),
        )
    # Spark reduces the scale (to a minimum of 6) when a result's precision could exceed 38 digits.
    decimal_type = f"decimal({38 if scale <= 6 else 37},{scale})"
    if isinstance(lines, str):
        totals_df = _sum_nested(records, _amounts(lines, amount), decimal_type)
        is_orphan = lit(False)
    else:
        line_sums_df = _sum_children(lines, on, amount, decimal_type)
        parents_df = records.withColumn("_is_parent", lit(True))
        totals_df = parents_df.join(
            line_sums_df, list(on), "full" if keep_orphans else "left"
        )
        totals_df = totals_df.withColumn("line_count", zeroifnull(field("line_count")))
        is_orphan = isnull(field("_is_parent"))

    difference = field(total_col).cast(decimal_type) - field("line_sum")
    is_mismatch = coalesce(F.abs(difference) > lit(tolerance), lit(True))
    failure_reason = (
        when(is_orphan, "no_order")
        .when(expr("line_count = 0"), "no_lines")
        .when(is_mismatch, "mismatch")
    )
    message = concat(lit("total does not reconcile with its lines: "), failure_reason)
    error = coalesce_error(
        records,
        when(isnotnull(failure_reason), failure("transform", TransformError, message)),
    )
    result_cols = {
        "difference": difference,
        "verdict": coalesce(failure_reason, lit("match")),
        ERROR: error,
    }
    return computed_once(
        totals_df,
        result_cols,
        keep=[name for name in totals_df.columns if name != "_is_parent"],
    )


def _amounts(lines: str, amount: str | None) -> Column:
    return field(lines) if amount is None else field(lines)[amount]


def _get_decimal_scale(single_column_df: DataFrame) -> int:
    data_type = single_column_df.schema[0].dataType
    return (
        0
        if isinstance(data_type, IntegralType)
        else getattr(data_type, "scale", DEFAULT_FLOAT_SCALE)
    )


def _sum_nested(records: DataFrame, amounts: Column, decimal_type: str) -> DataFrame:
    line_count = zeroifnull(array_size(amounts))
    line_sum = aggregate(
        amounts,
        lit(0).cast(decimal_type),
        lambda acc, x: (acc + x.cast(decimal_type)).cast(decimal_type),
    )
    return records.withColumns(
        {"line_count": line_count, "line_sum": when(line_count > 0, line_sum)}
    )


def _sum_children(
    lines: DataFrame, join_keys: Sequence[str], amount: str, decimal_type: str
) -> DataFrame:
    line_count = count(lit(1))
    line_sum = when(
        count(field(amount)) == line_count,
        F.sum(field(amount).cast(decimal_type)).cast(decimal_type),
    )
    return lines.groupBy(*join_keys).agg(
        line_count.alias("line_count"), line_sum.alias("line_sum")
    )
