"""A keyed Parquet destination that is partitioned, for example by day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from tidegate.envelope import field, quoted
from tidegate.functions.text import folder_name
from tidegate.operators.frames import collect_metadata_rows
from tidegate.operators.merging import ACTION, STALE, UPDATED, plan_upsert
from tidegate.sinks.interfaces import LoadReport
from tidegate.sinks.parquet import ParquetTable
from tidegate.storage import materialize


class PartitionedTable:
    """A table with one row per key and one folder per value of ``partition_expr``.

    An upsert rewrites only the partitions that gain or lose a row; all other files are left
    unchanged. A row whose partition value changes is removed from its old partition, and empty partitions
    are dropped. ``name`` is the partition column name used in folders and reports.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        name: str,
        partition_expr: Column,
        version: Sequence[str] = (),
    ) -> None:
        self.files = ParquetTable(spark, path)
        self.keys = list(keys)
        self.version = list(version)
        self._name = name
        self._partition = partition_expr

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self.files.read()

    def initialize(self, rows: DataFrame) -> None:
        """Create the table from ``rows``, one per key, if it does not exist."""
        base = self.files.snapshot()
        if not base.version:
            self.files.publish(base, self._stage(rows), rows.schema)

    def merge(self, batch: DataFrame) -> DataFrame:
        """Upsert a batch with unique keys and return the number of rows added and removed per partition."""
        self.initialize(batch.limit(0))
        base = self.files.snapshot()
        columns = [quoted(name) for name in base.schema.names]
        existing_df = self.files.read_folders(base, base.folders).withColumn(
            "_leaves", self._partition
        )
        plan_df = plan_upsert(
            existing_df,
            batch.selectExpr(*columns),
            self.keys,
            self.version,
            also=["_leaves"],
        )
        changes_df = materialize(plan_df.filter(f"{ACTION} <> '{STALE}'"))
        partition_counts_df = self._count_moves(changes_df)
        folders_df = partition_counts_df.select(
            _partition_dir_name(field(self._name)).alias("folder")
        )
        affected_partitions = {
            row["folder"] for row in collect_metadata_rows(folders_df)
        }
        if affected_partitions:
            affected_folders = [
                name
                for name in base.folders
                if name.rpartition("=")[2] in affected_partitions
            ]
            unchanged_df = self.files.read_folders(base, affected_folders).join(
                changes_df, self.keys, "left_anti"
            )
            rewritten_folders = self._stage(
                changes_df.selectExpr(*columns).unionByName(unchanged_df)
            )
            unchanged_folders = sorted(set(base.folders) - set(affected_folders))
            self.files.publish(
                base, [*unchanged_folders, *rewritten_folders], base.schema
            )
        return partition_counts_df

    def load(self, batch: DataFrame, label: str | None = None) -> LoadReport:
        """Implement ``Destination.load`` using ``merge``. Replaying a load rewrites the same values."""
        added, removed = (
            self.merge(batch).groupBy().sum("rows_added", "rows_removed").first()
        )
        return LoadReport(written=added or 0, inserted=(added or 0) - (removed or 0))

    def _count_moves(self, changes_df: DataFrame) -> DataFrame:
        is_update_expr = f"int({ACTION} = '{UPDATED}')"
        return (
            changes_df.withColumn("_enters", self._partition)
            .selectExpr(
                f"stack(2, _enters, 0, 1, _leaves, {is_update_expr}, 0) AS ({quoted(self._name)}, _out, _in)"
            )
            .filter("_out + _in > 0")
            .groupBy(self._name)
            .agg(expr("sum(_out) AS rows_removed"), expr("sum(_in) AS rows_added"))
        )

    def _stage(self, rows: DataFrame) -> list[str]:
        staged_folder = self.files.stage_in_parts(
            rows, {self._name: _partition_dir_name(self._partition)}, self.keys
        )
        return [
            f"{staged_folder}/{partition_dir}"
            for partition_dir in self.files.folder.subfolders(staged_folder)
        ]


def _partition_dir_name(partition_expr: Column) -> Column:
    return coalesce(folder_name(partition_expr.cast("string")), lit("no.value"))
