"""Range filters built from a batch's values to enable data skipping in Parquet scans."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, lit, shiftright
from pyspark.sql.types import IntegralType

from tidegate.envelope import field
from tidegate.operators.frames import any_of

MAX_RANGES = 64
NUM_BUCKETS = 4096


def range_filter_from_values(col_name: str, values: pa.ChunkedArray) -> Column:
    """Build a range filter on ``col_name`` that matches all ``values``. False positives are possible."""
    if not any(
        is_type(values.type)
        for is_type in (pa.types.is_integer, pa.types.is_string, pa.types.is_date)
    ):
        return lit(True)
    distinct = values.drop_null().unique().sort().to_pylist()
    return _build_range_filter(
        col_name, list(zip(distinct, distinct)), or_null=values.null_count > 0
    )


def range_filter_from_df(col_name: str, df: DataFrame) -> Column:
    """Build a filter like ``range_filter_from_values`` from an integer column of any size.

    Only each bucket's min and max are collected to the driver.
    """
    if not isinstance(df.schema[col_name].dataType, IntegralType):
        return lit(True)
    min_max_aggs = F.min(field(col_name)), F.max(field(col_name))
    low, high = df.agg(*min_max_aggs).first()
    bucket = shiftright(
        field(col_name).cast("long"),
        (((high or 0) - (low or 0)) // NUM_BUCKETS).bit_length(),
    )
    ranges = [
        (low, high) for _, low, high in df.groupBy(bucket).agg(*min_max_aggs).collect()
    ]
    return _build_range_filter(
        col_name,
        sorted(bounds for bounds in ranges if bounds[0] is not None),
        or_null=(None, None) in ranges,
    )


def _build_range_filter(
    col_name: str, ranges: Sequence[tuple[Any, Any]], or_null: bool
) -> Column:
    """Build a filter from sorted ranges, merging them if there are more than ``MAX_RANGES``.

    Integer ranges stay split at the widest gaps; other types are merged into evenly sized groups.
    """
    splits = range(1, len(ranges))
    if len(ranges) > MAX_RANGES and isinstance(ranges[0][0], int):
        splits = sorted(
            sorted(splits, key=lambda i: ranges[i - 1][1] - ranges[i][0])[
                : MAX_RANGES - 1
            ]
        )
    elif len(ranges) > MAX_RANGES:
        splits = [len(ranges) * i // MAX_RANGES for i in range(1, MAX_RANGES)]
    column = field(col_name)
    groups = pairwise([0, *splits, len(ranges)]) if ranges else ()
    range_filters = [
        column.between(ranges[start][0], ranges[stop - 1][1]) for start, stop in groups
    ]
    return any_of(range_filters + [isnull(column)] * or_null)
