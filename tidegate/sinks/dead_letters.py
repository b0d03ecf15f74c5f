"""A file-backed dead-letter queue for failed records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, struct

from tidegate.envelope import field
from tidegate.errors import ExtractionError
from tidegate.functions.text import folder_name
from tidegate.functions.times import moment
from tidegate.operators.deduplication import latest_per_key
from tidegate.operators.failures import ENTRY_SCHEMA
from tidegate.sinks.keyed import KeyedTable
from tidegate.sinks.parquet import ParquetTable

# Partition expression that separates open and resolved entries during compaction.
AREA = "IF(resolved_at IS NULL, 'open', 'archive')"


class DeadLetterQueue:
    """A dead-letter queue stored as Parquet under ``path``, with one entry per ``entry_id``.

    Sends and updates write only the affected entries, never the rest of the queue. Entries are sorted by
    source position, so a send reads only the position ranges near the new entries.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.table = KeyedTable(
            spark,
            path,
            ["entry_id"],
            schema=ENTRY_SCHEMA,
            sort_by=["position", "entry_id"],
        )

    def read(self) -> DataFrame:
        """Return the current state of every entry, including resolved ones."""
        return self.table.read()

    def send(self, entries: DataFrame) -> int:
        """Insert entries that are not already queued and return the number inserted.

        A resent entry keeps its existing attempt count and resolution status.
        """
        return self.table.insert_new(entries, order_by=["attempts"])

    def update(self, entries: DataFrame) -> None:
        """Overwrite queued entries with their new state, such as after a replay or a correction."""
        self.table.put(entries)

    def resolve_reached(self, extracted_df: DataFrame) -> None:
        """Resolve open entries that only report an unreachable file or path, if it has since been read.

        ``extracted_df`` holds the ``source_name``, ``source_ref`` and ``position`` of each successful read.
        """
        pending_filter = f"error_type = '{ExtractionError.__name__}' AND payload IS NULL AND resolved_at IS NULL"
        candidates_df = self.table.files.read().filter(pending_filter)
        if candidates_df.isEmpty():
            return
        join_key = struct("source_name", "source_ref", "position").alias("place")
        pending_df = (
            self.table.read_around(candidates_df)
            .filter(pending_filter)
            .select("*", join_key)
        )
        resolved_df = pending_df.join(
            extracted_df.select(join_key).distinct(), "place", "left_semi"
        )
        self.update(resolved_df.withColumn("resolved_at", moment()))


def compact_dead_letters(
    entries: DataFrame, id_column: str, target: ParquetTable
) -> None:
    """Overwrite ``target`` with deduplicated entries, partitioned by resolution status and source.

    ``entries`` may be read from ``target`` itself, which stays readable until the new version is committed.
    """
    base = target.snapshot()
    partition_exprs = {"area": expr(AREA), "source": folder_name(field("source_name"))}
    staged_folder = target.stage_in_parts(
        latest_per_key(entries, [id_column], ["resolved_at"]),
        partition_exprs,
        [id_column],
    )
    target.publish(base, [staged_folder], entries.schema)
