"""A destination for partial updates, where records may omit some columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from tidegate.envelope import field
from tidegate.sinks.interfaces import LoadReport
from tidegate.sinks.keyed import KeyedTable


class PartialUpdateDestination:
    """Upserts into ``table``, preserving existing values for columns that a record omits.

    ``presence_flags`` maps each column to the batch's flag column indicating whether a row provides it. If the
    flag is false, the existing value is kept; an explicitly provided null still overwrites it.
    """

    def __init__(self, table: KeyedTable, presence_flags: Mapping[str, str]) -> None:
        self.keys = table.keys
        self._table = table
        self._carried = presence_flags

    def load(self, batch: DataFrame, label: str | None = None) -> LoadReport:
        """Upsert a batch with unique keys."""
        existing_values = struct(*map(field, self._carried)).alias("_stored")
        joined_df = batch.join(
            self._table.read_around(batch).select(
                *map(field, self.keys), existing_values
            ),
            self.keys,
            "left",
        )
        merged_cols = {
            name: when(field(flag), field(name)).otherwise(col("_stored")[name])
            for name, flag in self._carried.items()
        }
        return self._table.load(joined_df.withColumns(merged_cols), label)
