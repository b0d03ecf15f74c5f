"""A Parquet destination with one row per key."""

from __future__ import annotations

import random
import threading
import time
from collections.abc import Callable, Mapping, Sequence
from functools import cache
from typing import TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.types import StructType

from tidegate.envelope import field, quoted
from tidegate.errors import LoadError
from tidegate.logs import log_event
from tidegate.operators.deduplication import content_hash, latest_per_key
from tidegate.operators.frames import is_within_size_limits
from tidegate.operators.merging import ACTION, INSERTED, UPDATED, plan_upsert, upsert
from tidegate.operators.ranges import range_filter_from_df, range_filter_from_values
from tidegate.policies import RetryPolicy
from tidegate.session import cached, jvm_errors_as
from tidegate.sinks.interfaces import LoadReport
from tidegate.sinks.parquet import ParquetTable, Snapshot

Result = TypeVar("Result")

CONFLICT_RETRY_POLICY = RetryPolicy(max_attempts=8, base_delay_s=0.05)
MAX_FOLDERS = 16

# Below this size, a full scan is faster than inspecting a batch's keys for pruning.
LARGE_TABLE_BYTES = 8 << 20
MAX_BROADCAST_KEYS = 400_000
# A broadcast hash table takes several times as much memory as its keys.
MAX_BROADCAST_BYTES = 6 << 20
# Broadcasting only avoids shuffling the table's keys, so above this size it pays off only for a much larger table.
CHEAP_BROADCAST_BYTES = 256 << 10
TABLE_TO_BROADCAST_RATIO = 100

_IS_WRITTEN = f"{ACTION} IN ('{INSERTED}', '{UPDATED}')"


class KeyedTable:
    """A table with one row per value of ``keys``, which must not be null.

    An existing row is replaced unless its ``version`` columns are higher than the incoming row's.

    By default a load writes only changed rows, which readers merge with older data (merge-on-read), so
    a small batch never rewrites a large table. Changes are compacted as they accumulate. With ``rewrite``,
    every load writes the merged table instead (copy-on-write), which suits batches as large as the table.

    Files are sorted by ``sort_by``, by default the keys, and a load uses page statistics to skip data far from
    the batch's values. Non-key ``sort_by`` columns must never change for a key. Choose columns on which a batch
    is clustered: a hashed key spreads any sizeable batch over all pages.

    Separate writers use optimistic concurrency. On a commit conflict, a writer gets a ``LoadError`` and
    retries against the latest snapshot, as often as ``retry`` allows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        version: Sequence[str] = (),
        schema: StructType | str | None = None,
        rewrite: bool = False,
        retry: RetryPolicy = CONFLICT_RETRY_POLICY,
        sort_by: Sequence[str] | None = None,
    ) -> None:
        self.files = ParquetTable(spark, path, schema)
        self.keys = list(keys)
        self.version = list(version)
        self._rewrite = rewrite
        self._retry = retry
        self._sort_by = list(sort_by or keys)
        self._size_of = cache(self.files.folder.size)
        self._turn = threading.Lock()

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        snapshot = self.files.snapshot()
        base_df = self.files.read_folders(snapshot, snapshot.folders[:1])
        delta_folders = snapshot.folders[1:]
        if not delta_folders:
            return base_df
        unchanged_df = base_df.join(
            self.files.read_folders(snapshot, delta_folders), self.keys, "left_anti"
        )
        return self._newest(snapshot, delta_folders).unionByName(unchanged_df)

    def read_around(self, lookup_df: DataFrame) -> DataFrame:
        """Return a superset of the current rows matching ``lookup_df``, which may hold only some key columns.

        Other rows are pruned only where that saves work, so the caller still has to join.
        """
        snapshot = self.files.snapshot()
        return self._newest(snapshot, snapshot.folders, around=lookup_df)

    def initialize(self, rows: DataFrame) -> None:
        """Create the table from ``rows``, one per key, if it does not exist."""

        def attempt(base: Snapshot) -> None:
            if not base.version:
                self._add_folder(base, rows)

        self._until_published(attempt)

    def upsert(
        self, batch: DataFrame, order_by: Sequence[str] | None = None
    ) -> LoadReport:
        """Deduplicate and load a batch, keeping each key's highest row by ``order_by`` (default: ``version``)."""
        ordering = [
            *(self.version if order_by is None else order_by),
            content_hash(batch.columns),
        ]
        return self.load(latest_per_key(batch, self.keys, ordering))

    def load(self, batch: DataFrame, label: str | None = None) -> LoadReport:
        """Upsert a batch with unique keys. Columns not in the table schema are ignored.

        Replaying a load with the same ``label`` is a no-op. Replaying a writer's latest load returns its original report.
        """

        def attempt(base: Snapshot) -> Mapping[str, int]:
            if (counts := base.counts_of(label)) is not None:
                return {"written": 0, **counts}
            incoming_df = _conform_to_schema(batch, base)
            if not base.folders:
                plan_df = incoming_df.withColumn(ACTION, lit(INSERTED))
            elif self._rewrite:
                plan_df = upsert(
                    self._newest(base, base.folders),
                    incoming_df,
                    self.keys,
                    self.version,
                )
            else:
                plan_df = plan_upsert(
                    self._newest(base, base.folders, around=incoming_df),
                    incoming_df,
                    self.keys,
                    self.version,
                )
            return self._write(base, plan_df, whole_table=self._rewrite, label=label)

        return LoadReport(**self._until_published(attempt))

    def insert_new(self, rows: DataFrame, order_by: Sequence[str] = ()) -> int:
        """Insert rows whose key is not already in the table and return the number inserted.

        Duplicate keys are allowed only if ``order_by`` names table columns; the highest row by those is kept.
        """

        def insert_missing(base: Snapshot, incoming_df: DataFrame) -> Mapping[str, int]:
            new_df = (
                latest_per_key(incoming_df, self.keys, order_by)
                if order_by
                else incoming_df
            )
            if base.folders:
                existing_df = self._narrowed(
                    self.files.read_folders(base, base.folders), base, incoming_df
                )
                new_df = new_df.join(existing_df, self.keys, "left_anti")
            return self._write(
                base, _conform_to_schema(new_df, base).withColumn(ACTION, lit(INSERTED))
            )

        def attempt(base: Snapshot) -> Mapping[str, int]:
            if not base.folders or self._bytes(base) < LARGE_TABLE_BYTES:
                return insert_missing(base, rows)
            # Pruning a large table reads the input keys first, so spool the rows to avoid computing them twice.
            with self.files.spooled(_conform_to_schema(rows, base)) as spooled_df:
                return insert_missing(base, spooled_df)

        return self._until_published(attempt)["inserted"]

    def put(self, rows: DataFrame) -> None:
        """Write rows, one per key, regardless of version and without reading the existing rows."""
        self._until_published(
            lambda base: self._write(
                base, _conform_to_schema(rows, base).withColumn(ACTION, lit(UPDATED))
            )
        )

    def accumulate(
        self,
        rows: DataFrame,
        measures: Mapping[str, Callable[[str], Column]],
        label: str,
    ) -> None:
        """Merge partial aggregates into the stored ones, once per ``label``.

        ``measures`` maps each column to its aggregate function, such as ``sum`` or ``max``.
        """

        def attempt(base: Snapshot) -> None:
            if base.counts_of(label) is not None:
                return
            totals_df = rows
            if base.folders:
                existing_df = self._newest(base, base.folders, around=rows).join(
                    rows, self.keys, "left_semi"
                )
                agg_exprs = [
                    agg_func(name).alias(name) for name, agg_func in measures.items()
                ]
                totals_df = (
                    rows.unionByName(existing_df).groupBy(*self.keys).agg(*agg_exprs)
                )
            self._add_folder(base, totals_df, label)

        self._until_published(attempt)

    def compact(self) -> None:
        """Compact the base data and all changes into a single plain Parquet folder."""
        self._until_published(lambda base: self._fold(base, folders_kept=0))

    def _newest(
        self,
        snapshot: Snapshot,
        folders: Sequence[str],
        around: DataFrame | None = None,
    ) -> DataFrame:
        """Return each key's row from the last of ``folders`` that contains it. Keys not in ``around`` may be pruned."""
        df = self.files.read_folders(snapshot, folders)
        if len(folders) < 2:
            return self._narrowed(df, snapshot, around)
        folder_literals = ", ".join(
            f"'{folder.rpartition('/')[2]}'" for folder in folders
        )
        folder_expr = (
            "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
        )
        indexed_df = df.selectExpr(
            "*",
            f"array_position(array({folder_literals}), {folder_expr}) AS _folder_no",
        )
        return latest_per_key(
            self._narrowed(indexed_df, snapshot, around), self.keys, ["_folder_no"]
        ).drop("_folder_no")

    def _narrowed(
        self, df: DataFrame, snapshot: Snapshot, lookup_df: DataFrame | None
    ) -> DataFrame:
        """Prune a large table with range filters from ``lookup_df``, plus a broadcast semi join for small key sets."""
        if (
            lookup_df is None
            or (table_bytes := self._bytes(snapshot)) < LARGE_TABLE_BYTES
        ):
            return df
        broadcast_limit = min(
            MAX_BROADCAST_BYTES,
            max(CHEAP_BROADCAST_BYTES, table_bytes // TABLE_TO_BROADCAST_RATIO),
        )
        join_keys, sort_cols = (
            [name for name in names if name in lookup_df.columns]
            for names in (self.keys, self._sort_by)
        )
        with cached(
            lookup_df.select(*map(field, dict.fromkeys(join_keys + sort_cols)))
        ) as lookup_df:
            arrow_keys = (
                lookup_df.toArrow()
                if is_within_size_limits(lookup_df, MAX_BROADCAST_KEYS, broadcast_limit)
                else None
            )
            for name in sort_cols:
                df = df.filter(
                    range_filter_from_df(name, lookup_df)
                    if arrow_keys is None
                    else range_filter_from_values(name, arrow_keys[name])
                )
        if arrow_keys is None:
            return df
        return df.join(
            broadcast(
                lookup_df.sparkSession.createDataFrame(arrow_keys, lookup_df.schema)
            ),
            join_keys,
            "left_semi",
        )

    def _bytes(self, snapshot: Snapshot) -> int:
        return sum(map(self._size_of, snapshot.folders))

    def _sorted(self, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(*map(field, self._sort_by))

    def _add_folder(
        self, base: Snapshot, rows: DataFrame, label: str | None = None
    ) -> None:
        rows = _conform_to_schema(rows, base)
        self.files.publish(
            base,
            [*base.folders, self.files.stage(self._sorted(rows))],
            rows.schema,
            label,
        )

    def _write(
        self,
        base: Snapshot,
        plan_df: DataFrame,
        whole_table: bool = False,
        label: str | None = None,
    ) -> Mapping[str, int]:
        # Collect metrics in the write stage, where Spark counts a retried task only once.
        observation = Observation()
        observed_df = plan_df.observe(
            observation,
            expr(f"count_if({_IS_WRITTEN}) AS written"),
            expr(f"count_if({ACTION} = '{INSERTED}') AS inserted"),
            expr(
                f"count_if({' OR '.join(f'{quoted(key)} IS NULL' for key in self.keys)}) AS keyless"
            ),
        )
        output_df = (
            observed_df if whole_table else observed_df.filter(_IS_WRITTEN)
        ).drop(ACTION)
        staged_folder = self.files.stage(self._sorted(output_df))
        counts = {"written": 0, "inserted": 0, **observation.get}
        if counts.pop("keyless", 0):
            raise ValueError(
                f"rows with a null in {self.keys} could never be matched again; validate them first"
            )
        if counts["written"]:
            folders = [staged_folder] if whole_table else [*base.folders, staged_folder]
            self.files.publish(base, folders, output_df.schema, label, counts)
            return counts
        self.files.folder.discard(staged_folder)
        if label or not base.version:
            self.files.publish(base, base.folders, output_df.schema, label, counts)
        return counts

    def _fold(self, base: Snapshot, folders_kept: int) -> None:
        retained_folders = base.folders[:folders_kept]
        folders_to_compact = base.folders[folders_kept:]
        if len(folders_to_compact) > 1:
            compacted_df = self._newest(base, folders_to_compact).repartitionByRange(
                *map(field, self._sort_by)
            )
            self.files.publish(
                base,
                [*retained_folders, self.files.stage(self._sorted(compacted_df))],
                base.schema,
            )

    def _tidy_snapshot(self) -> Snapshot:
        """Return the latest snapshot, compacting it first if it has too many folders.

        The oldest folder is rewritten only once the changes reach a quarter of its size.
        """
        base = self.files.snapshot()
        if len(base.folders) < MAX_FOLDERS:
            return base
        base_size, *delta_sizes = map(self._size_of, base.folders)
        self._fold(base, folders_kept=0 if 4 * sum(delta_sizes) >= base_size else 1)
        return self.files.snapshot()

    def _until_published(self, attempt: Callable[[Snapshot], Result]) -> Result:
        """Retry on commit conflicts. Storage failures raise ``LoadError`` immediately, as Spark already retried them."""
        with self._turn, jvm_errors_as(LoadError, "java.io.IOException"):
            for attempt_number in range(1, self._retry.max_attempts):
                try:
                    return attempt(self._tidy_snapshot())
                except LoadError as conflict:
                    log_event(
                        "retry_planned", attempt=attempt_number, reason=str(conflict)
                    )
                    time.sleep(
                        self._retry.base_delay_s
                        * 2 ** (attempt_number - 1)
                        * random.uniform(0.5, 1)
                    )
            return attempt(self._tidy_snapshot())


def _conform_to_schema(rows: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Select the table's columns in schema order. A type mismatch indicates a bug and raises ``TypeError``."""
    if snapshot.schema is None:
        return rows
    if rows.columns != snapshot.schema.names:
        rows = rows.selectExpr(*map(quoted, snapshot.schema.names))
    expected = snapshot.schema.simpleString()
    actual = rows.schema.simpleString()
    if actual != expected:
        raise TypeError(f"the table holds {expected}, but the rows are {actual}")
    return rows
