"""Destination for table formats with native ``MERGE`` support, such as Delta Lake or Iceberg."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from tidegate.envelope import quoted
from tidegate.errors import LoadError
from tidegate.operators.merging import ACTION, INSERTED, STALE, plan_upsert
from tidegate.session import jvm_errors_as
from tidegate.sinks.interfaces import LoadReport
from tidegate.storage import materialize


@dataclass(frozen=True)
class CatalogTable:
    """An existing table in the session catalog. Target rows with a higher ``version`` are never overwritten."""

    name: str
    keys: Sequence[str]
    version: Sequence[str] = ()

    def load(self, batch_df: DataFrame, label: str | None = None) -> LoadReport:
        """Upsert a batch with one row per key. Counts are computed before the merge and ignore concurrent writers."""
        spark = batch_df.sparkSession
        upsert_plan_df = plan_upsert(
            spark.table(self.name), batch_df, self.keys, self.version
        )
        changes_df = materialize(upsert_plan_df.filter(f"{ACTION} <> '{STALE}'"))
        written_count, inserted_count = changes_df.agg(
            count("*"), expr(f"count_if({ACTION} = '{INSERTED}')")
        ).first()
        if written_count:
            with jvm_errors_as(
                LoadError,
                "java.io.IOException",
                "java.util.ConcurrentModificationException",
            ):
                spark.sql(self.merge_statement(), changes=changes_df.drop(ACTION))
        return LoadReport(written_count, inserted_count)

    def merge_statement(self) -> str:
        """Build the ``MERGE`` statement for ``{changes}``, which rechecks versions inside the table's transaction."""

        def build_version_struct(alias: str) -> str:
            return f"struct({', '.join(f'{alias}.{quoted(name)}' for name in self.version)})"

        merge_condition = " AND ".join(
            f"stored.{key} = offered.{key}" for key in map(quoted, self.keys)
        )
        version_condition = (
            f" AND {build_version_struct('offered')} >= {build_version_struct('stored')}"
            if self.version
            else ""
        )
        return (
            f"MERGE INTO {self.name} AS stored USING {{changes}} AS offered ON {merge_condition}"
            f" WHEN MATCHED{version_condition} THEN UPDATE SET * WHEN NOT MATCHED THEN INSERT *"
        )
