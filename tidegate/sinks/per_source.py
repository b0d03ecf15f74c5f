"""A destination that writes each source to a separate table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tidegate.envelope import field
from tidegate.errors import LoadError
from tidegate.functions.text import folder_name
from tidegate.operators.frames import union_by_name, create_literal_df
from tidegate.session import run_concurrently
from tidegate.sinks.interfaces import LoadReport
from tidegate.sinks.keyed import KeyedTable
from tidegate.storage import Folder, materialize, scratch_folder


class TablePerSource:
    """Routes rows by ``source_name`` to one ``KeyedTable`` per source under ``root``.

    Each batch is partitioned by source in a single pass to avoid rescanning the input for every table.
    ``reshape`` can apply a source-specific transformation, so the tables may have different schemas.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        sources: Sequence[str],
        keys: Sequence[str],
        version: Sequence[str] = (),
        reshape: Callable[[DataFrame, str], DataFrame] = lambda df, source: df,
    ) -> None:
        self.keys = ["source_name", *keys]
        self._spark = spark
        self._reshape = reshape
        sources_df = create_literal_df(
            spark, [(source,) for source in sources], "source_name STRING"
        )
        self._folders = dict(
            sources_df.select(
                "source_name", folder_name(field("source_name"))
            ).collect()
        )
        self.tables = {
            source: KeyedTable(spark, f"{root}/{folder}", keys, version)
            for source, folder in self._folders.items()
        }

    def read(self, common_schema: StructType) -> DataFrame:
        """Union all tables, selecting only the ``common_schema`` columns, which every table must have."""
        existing_tables = [
            table for table in self.tables.values() if table.files.exists()
        ]
        table_dfs = [
            table.read().select(*common_schema.names) for table in existing_tables
        ]
        return union_by_name(
            [create_literal_df(self._spark, [], common_schema), *table_dfs]
        )

    def load(self, batch_df: DataFrame, label: str | None = None) -> LoadReport:
        """Load each source's rows into its table and return a report with per-source results in ``parts``.

        A ``LoadError`` in one table does not block the others.
        """
        with scratch_folder(batch_df.sparkSession, "by-source") as staging_dir:
            return self._load_through(staging_dir, batch_df, label)

    def _load_through(
        self, staging_dir: Folder, batch_df: DataFrame, label: str | None
    ) -> LoadReport:
        spark = batch_df.sparkSession
        staging_df = batch_df.withColumn("folder", folder_name(field("source_name")))
        staging_df.write.parquet(staging_dir.path, partitionBy="folder")
        source_by_partition = {
            f"folder={folder}": source for source, folder in self._folders.items()
        }
        partitions = staging_dir.subfolders()
        unknown_partitions = [
            partition
            for partition in partitions
            if partition not in source_by_partition
        ]
        if unknown_partitions:
            raise KeyError(
                f"the batch has rows of sources without a table: {unknown_partitions}"
            )

        def load_partition(partition: str) -> LoadReport:
            df = spark.read.schema(batch_df.schema).parquet(
                staging_dir.path_of(partition)
            )
            try:
                return self.tables[source_by_partition[partition]].load(
                    self._reshape(df, source_by_partition[partition]), label
                )
            except LoadError as error:
                return LoadReport(
                    0, 0, df.select(*self.keys, lit(str(error)).alias("refusal"))
                )

        reports = run_concurrently(
            spark, *[partial(load_partition, partition) for partition in partitions]
        )
        rejected_dfs = [
            report.refused for report in reports if report.refused is not None
        ]
        return LoadReport(
            written=sum(report.written for report in reports),
            inserted=sum(report.inserted for report in reports),
            refused=materialize(union_by_name(rejected_dfs)) if rejected_dfs else None,
            parts={
                source_by_partition[partition]: report
                for partition, report in zip(partitions, reports)
            },
        )
