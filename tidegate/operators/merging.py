"""Upsert logic implemented as pure DataFrame transformations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tidegate.envelope import KEY, quoted

ACTION = "_action"
INSERTED = "inserted"  # Key exists only in the batch
UPDATED = "updated"  # Batch row replaces the target row
STALE = "stale"  # Batch row is older than the target row and is ignored
KEPT = "kept"  # Key exists only in the target


def upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str] = (KEY,),
    version_cols: Sequence[str] = (),
) -> DataFrame:
    """Return the result of merging ``batch`` into ``target``, with the ``_action`` taken for each key.

    Both inputs must have the same columns and one row per non-null key, so the join cannot be skewed.
    A batch row replaces the entire target row unless the target's ``version_cols`` are greater.
    """
    value_cols = [name for name in target.columns if name not in keys]
    packed_target = _pack_rows(target, keys, value_cols, version_cols, "_stored")
    packed_batch = _pack_rows(batch, keys, value_cols, version_cols, "_offered")
    action_sql = (
        f"CASE WHEN _stored IS NULL THEN '{INSERTED}' WHEN _offered IS NULL THEN '{KEPT}' "
        f"WHEN _stored_version > _offered_version THEN '{STALE}' ELSE '{UPDATED}' END"
    )
    merged_row_sql = f"IF({ACTION} IN ('{INSERTED}', '{UPDATED}'), _offered, _stored)"
    output_cols = [
        quoted(name) if name in keys else f"_winner.{quoted(name)}"
        for name in target.columns
    ]
    return (
        packed_target.join(packed_batch, list(keys), "full")
        .withColumn(ACTION, expr(action_sql))
        .withColumn("_winner", expr(merged_row_sql))
        .selectExpr(*output_cols, ACTION)
    )


def plan_upsert(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str] = (KEY,),
    version_cols: Sequence[str] = (),
    also: Sequence[str] = (),
) -> DataFrame:
    """Return ``batch`` with the ``_action`` that ``upsert`` would take for each row.

    Reads only the key and version columns of ``target``, plus any columns listed in ``also``.
    """
    target_versions = target.selectExpr(
        *map(quoted, [*keys, *also]), f"{_struct_sql(version_cols)} AS _stored_version"
    )
    action_sql = (
        f"CASE WHEN _stored_version IS NULL THEN '{INSERTED}' "
        f"WHEN _stored_version > {_struct_sql(version_cols)} THEN '{STALE}' ELSE '{UPDATED}' END"
    )
    joined_df = batch.join(target_versions, list(keys), "left")
    return joined_df.selectExpr(
        *map(quoted, [*batch.columns, *also]), f"{action_sql} AS {ACTION}"
    )


def _pack_rows(
    df: DataFrame,
    keys: Sequence[str],
    value_cols: Sequence[str],
    version_cols: Sequence[str],
    alias: str,
) -> DataFrame:
    return df.selectExpr(
        *map(quoted, keys),
        f"{_struct_sql(value_cols)} AS {alias}",
        f"{_struct_sql(version_cols)} AS {alias}_version",
    )


def _struct_sql(columns: Sequence[str]) -> str:
    """Build a SQL struct expression. With no columns, the struct is constant so all rows compare equal."""
    return f"struct({', '.join(map(quoted, columns)) or '0'})"
