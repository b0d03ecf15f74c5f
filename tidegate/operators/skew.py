"""Skew-resistant per-group operators that distribute large groups across many tasks.

A window partitioned by key sends all rows for a key to one task. These operators produce the same
results without that bottleneck when a hot key accounts for a large share of the table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    count_if,
    equal_null,
    explode_outer,
    greatest,
    lag,
    lit,
    max_by,
    min_by,
    pmod,
    spark_partition_id,
    struct,
    xxhash64,
)

from tidegate.envelope import field, quoted
from tidegate.session import get_shuffle_partitions
from tidegate.storage import materialize

_SALT = "_salt"
_SLICE = "_slice"

RUN_NO = "run_no"
STARTS_RUN = "starts_run"


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column], spread_by: str
) -> DataFrame:
    """Add each group's ``aggregates`` to every row in the group.

    Groups are partially aggregated before the shuffle and joined back using a salt derived from
    ``spread_by``, a column that varies within a group. Aggregates are replicated only for the salts
    a group uses, so small groups add no overhead.
    """
    salted_df = _add_salt(df, spread_by)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    aggregated_df = salted_df.groupBy(*keys).agg(
        collect_set(_SALT).alias(_SALT), *agg_exprs
    )
    return _join_on_salted_keys(salted_df, aggregated_df, keys)


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], spread_by: str
) -> DataFrame:
    """Left-join a ``lookup_df`` of any size with one row per key, salting as in ``with_group_aggregates``."""
    salted_df = _add_salt(df, spread_by)
    salts_by_key = salted_df.groupBy(*keys).agg(collect_set(_SALT).alias(_SALT))
    return _join_on_salted_keys(
        salted_df, salts_by_key.join(lookup_df, list(keys), "left"), keys
    )


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the maximum ``value_col`` over the group's preceding rows, or null if there are none."""
    sliced_df = _slice(df, keys, order_by)
    carryover_df = (
        sliced_df.groupBy(*keys, _SLICE)
        .agg(F.max(value_col).alias("_carried"))
        .withColumn(
            "_carried", F.max("_carried").over(_preceding_rows_window(keys, [_SLICE]))
        )
        .filter("_carried IS NOT NULL")
    )
    local_max = F.max(value_col).over(_preceding_rows_window([*keys, _SLICE], order_by))
    joined_df = _join_carryover(_repartition_by_slice(sliced_df), carryover_df, keys)
    return joined_df.withColumn(
        output_col, greatest(local_max, field("_carried"))
    ).drop(_SLICE, "_carried")


def number_runs(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], state: Sequence[str]
) -> DataFrame:
    """Number each group's runs of consecutive rows with equal ``state`` values (gaps and islands).

    Adds ``run_no`` (1-based) and ``starts_run``. Comparisons are null-safe.
    """
    state_struct = struct(*state)
    sort_key = struct(*order_by)
    slice_window = Window.partitionBy(*keys, _SLICE).orderBy(*order_by)
    local_runs_df = (
        _repartition_by_slice(_slice(df, keys, order_by))
        .withColumn(
            "_opens", ~equal_null(state_struct, lag(state_struct).over(slice_window))
        )
        .withColumn("_local_no", count_if("_opens").over(slice_window))
    )

    # If a slice's first state equals the previous slice's last state, the run continues across the boundary.
    group_window = Window.partitionBy(*keys).orderBy(_SLICE)
    boundary_states = (
        min_by(state_struct, sort_key).alias("_first"),
        max_by(state_struct, sort_key).alias("_last"),
    )
    run_offset = F.sum("_runs").over(_preceding_rows_window(keys, [_SLICE])) - count_if(
        "_continues"
    ).over(group_window)
    carryover_df = (
        local_runs_df.groupBy(*keys, _SLICE)
        .agg(*boundary_states, F.expr("max(_local_no) AS _runs"))
        .withColumn("_continues", field("_first") == lag("_last").over(group_window))
        .select(*keys, _SLICE, "_continues", run_offset.alias("_runs_before"))
        .filter("_continues IS NOT NULL")
    )
    return _join_carryover(local_runs_df, carryover_df, keys).selectExpr(
        *map(quoted, df.columns),
        f"zeroifnull(_runs_before) + _local_no AS {RUN_NO}",
        f"_opens AND NOT (_local_no = 1 AND _continues <=> true) AS {STARTS_RUN}",
    )


def _add_salt(df: DataFrame, spread_by: str) -> DataFrame:
    num_salts = 4 * get_shuffle_partitions(df.sparkSession)
    return df.withColumn(_SALT, pmod(xxhash64(spread_by), lit(num_salts)))


def _join_on_salted_keys(
    salted_df: DataFrame, groups_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    exploded_df = groups_df.withColumn(_SALT, explode_outer(_SALT))
    return _null_safe_left_join(salted_df, exploded_df, [*keys, _SALT]).drop(_SALT)


def _slice(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Range-partition the rows into slices of roughly equal size.

    Range boundaries are sampled, so the result is materialized to keep them stable across reads and retries.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by)
    return materialize(partitioned_df.withColumn(_SLICE, spark_partition_id()))


def _repartition_by_slice(sliced_df: DataFrame) -> DataFrame:
    return sliced_df.repartitionById(
        get_shuffle_partitions(sliced_df.sparkSession), field(_SLICE)
    )


def _preceding_rows_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _join_carryover(
    sliced_df: DataFrame, carryover_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Broadcast-join the values carried over from preceding slices.

    Only one group can span a slice boundary, so ``carryover_df`` has at most one row per slice.
    """
    return _null_safe_left_join(sliced_df, broadcast(carryover_df), [*keys, _SLICE])


def _null_safe_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join using null-safe equality on the join keys."""
    aliases = {key: f"_lookup_{index}" for index, key in enumerate(keys)}
    join_conditions = [
        equal_null(field(key), field(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_conditions, "left").drop(
        *aliases.values()
    )
