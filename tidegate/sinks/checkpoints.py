"""Checkpoint storage for resuming incremental loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidegate.envelope import field
from tidegate.functions.times import moment
from tidegate.operators.frames import create_literal_df
from tidegate.sinks.keyed import KeyedTable

CHECKPOINT_SCHEMA = "source_name STRING, saved_value STRING, updated_at TIMESTAMP_NTZ"


class CheckpointStore:
    """Stores one string checkpoint per source in a regular table that reports can query."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self.table = KeyedTable(spark, path, ["source_name"], schema=CHECKPOINT_SCHEMA)

    def read(self) -> DataFrame:
        """Return the checkpoints for all sources."""
        return self.table.read()

    def save(self, checkpoints_df: DataFrame) -> None:
        """Upsert ``source_name`` and ``saved_value`` rows in a single write. Other sources are unaffected."""
        self.table.put(checkpoints_df.withColumn("updated_at", moment()))

    def get(self, source: str) -> str | None:
        """Return the checkpoint for ``source``, or ``None`` if it has none."""
        checkpoint_row = self.read().filter(field("source_name") == source).first()
        return checkpoint_row["saved_value"] if checkpoint_row else None

    def set(self, source: str, value: str) -> None:
        """Save the checkpoint for ``source``."""
        schema = "source_name STRING, saved_value STRING"
        self.save(create_literal_df(self._spark, [(source, value)], schema))
