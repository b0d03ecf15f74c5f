"""A versioned Parquet table with atomic commits.

Overwriting a Parquet folder deletes it before the new data is committed. Here every write goes to its
own folder, and becomes visible when a small versioned manifest that lists the current
folders is published::

    <table>/data/write=<id>/...parquet
    <table>/versions/000000000007/manifest.json

Nothing published is ever overwritten or deleted. Publishing is a folder rename, which is atomic on HDFS
and on POSIX file systems. On an object store without atomic rename, use a single writer per table.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tidegate.errors import LoadError
from tidegate.operators.frames import to_struct_type, create_literal_df
from tidegate.session import get_parquet_codec, get_shuffle_partitions
from tidegate.storage import Folder, escape_glob_path

MAX_APPENDED_FOLDERS = 256

_NUMBERED_LABEL = re.compile(r"(.*/)(0|[1-9][0-9]*)")
_EARLIER = "earlier"


@dataclass(frozen=True)
class Snapshot:
    """One version of a table. ``receipts`` permanently tracks every labelled write for idempotency.

    Consecutive labels (``writer/0``, ``writer/1``, ...) share the latest one's receipt, so a stream adds
    only one receipt however long it runs.
    """

    version: int = 0
    schema: StructType | None = None
    folders: Sequence[str] = ()
    receipts: Mapping[str, Mapping[str, int]] = field(default_factory=dict)

    def counts_of(self, label: str | None) -> Mapping[str, int] | None:
        """Return the counts for ``label``: empty if no longer retained, or ``None`` if it was never committed."""
        if label in self.receipts:
            return {
                name: count
                for name, count in self.receipts[label].items()
                if name != _EARLIER
            }
        if requested := _NUMBERED_LABEL.fullmatch(label or ""):
            for committed in filter(
                None, map(_NUMBERED_LABEL.fullmatch, self.receipts)
            ):
                if committed[1] == requested[1] and 0 < int(committed[2]) - int(
                    requested[2]
                ) <= self.receipts[committed[0]].get(_EARLIER, 0):
                    return {}
        return None

    def receipts_with(
        self, label: str, counts: Mapping[str, int]
    ) -> Mapping[str, Mapping[str, int]]:
        """Return a copy of ``receipts`` with the given write recorded."""
        receipts = dict(self.receipts)
        label_match = _NUMBERED_LABEL.fullmatch(label)
        previous = (
            receipts.pop(f"{label_match[1]}{int(label_match[2]) - 1}", None)
            if label_match
            else None
        )
        receipts[label] = (
            dict(counts)
            if previous is None
            else {**counts, _EARLIER: previous.get(_EARLIER, 0) + 1}
        )
        return receipts


class ParquetTable:
    """A versioned Parquet table. If ``schema`` is given, reads before the first write return an empty DataFrame."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        self._latest = Snapshot(schema=to_struct_type(schema) if schema else None)

    def snapshot(self) -> Snapshot:
        """Return the latest published snapshot. Versions are contiguous, so no directory listing is needed."""
        cached_snapshot = self._latest
        version, step = cached_snapshot.version, 1
        while step:
            if self.folder.exists(_manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version == cached_snapshot.version:
            return cached_snapshot
        manifest = json.loads(self.folder.read(_manifest_path(version)))
        schema = StructType.fromJson(manifest["schema"])
        self._latest = latest_snapshot = Snapshot(
            version, schema, manifest["folders"], manifest["receipts"]
        )
        return latest_snapshot

    def exists(self) -> bool:
        """Return whether any version has been published."""
        return self.snapshot().version > 0

    def read(self) -> DataFrame:
        """Read the latest snapshot. Later writes do not affect the returned DataFrame."""
        snapshot = self.snapshot()
        return self.read_folders(snapshot, snapshot.folders)

    def read_folders(self, snapshot: Snapshot, folders: Sequence[str]) -> DataFrame:
        """Read the given folders using the snapshot's schema."""
        if snapshot.schema is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        if not folders:
            return create_literal_df(self.spark, [], snapshot.schema)
        reader = self.spark.read.schema(snapshot.schema).option(
            "recursiveFileLookup", "true"
        )
        return reader.parquet(
            *[escape_glob_path(self.folder.path_of(name)) for name in folders]
        )

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append rows. Replaying a write with the same ``label`` is a no-op.

        When too many folders have accumulated, the smaller half of them is compacted into one.
        """
        base = self.snapshot()
        if base.counts_of(label) is not None:
            return
        folders = list(base.folders)
        if len(folders) >= MAX_APPENDED_FOLDERS:
            folders.sort(key=self.folder.size)
            midpoint = len(folders) // 2
            folders[:midpoint] = [
                self.stage(self.read_folders(base, folders[:midpoint]))
            ]
        self.publish(base, [*folders, self.stage(rows)], rows.schema, label)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from its current contents."""
        self.publish(self.snapshot(), [self.stage(rows)], rows.schema)

    def stage(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write rows to a new folder that is not yet visible to readers, and return its name."""
        staged_folder = self.folder.new_name("data/write=")
        codec = get_parquet_codec(self.spark)
        rows.write.parquet(
            self.folder.path_of(staged_folder),
            partitionBy=list(partition_by) or None,
            compression=codec,
        )
        return staged_folder

    @contextmanager
    def spooled(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Yield ``rows`` materialized in a staging folder, which is deleted on exit."""
        staged_folder = self.stage(rows)
        try:
            yield self.read_folders(Snapshot(schema=rows.schema), [staged_folder])
        finally:
            self.folder.discard(staged_folder)

    def stage_in_parts(
        self, rows: DataFrame, parts: Mapping[str, Column], sort_by: Sequence[str]
    ) -> str:
        """Stage rows like ``stage``, partitioned into subfolders by the ``parts`` expressions.

        Rows are repartitioned by range, so a large partition is written by many tasks and a small one by one.
        """
        sort_cols = [*parts, *sort_by]
        partitioned_df = rows.withColumns(dict(parts)).repartitionByRange(
            get_shuffle_partitions(self.spark), *sort_cols
        )
        return self.stage(partitioned_df.sortWithinPartitions(*sort_cols), list(parts))

    def publish(
        self,
        base: Snapshot,
        folders: Sequence[str],
        schema: StructType,
        label: str | None = None,
        counts: Mapping[str, int] | None = None,
    ) -> None:
        """Commit ``folders`` as the version after ``base``, or raise ``LoadError`` if that version already exists."""
        manifest = {
            "writer": uuid.uuid4().hex,
            "schema": schema.toNullable().jsonValue(),
            "folders": list(folders),
            "receipts": (
                base.receipts_with(label, counts or {}) if label else base.receipts
            ),
        }
        content = json.dumps(manifest).encode()
        draft_dir = f"versions/draft-{manifest['writer']}"
        version = base.version + 1
        self.folder.write(f"{draft_dir}/manifest.json", content)
        self.folder.rename(draft_dir, _version_dir(version))
        if self.folder.read(_manifest_path(version)) != content:
            raise LoadError(
                f"another writer published version {version} of {self.folder.path}"
            )

    def unused_folders(self) -> list[str]:
        """Return data paths not referenced by the latest snapshot, for a retention job to delete.

        The list includes in-progress writes and data that readers of older snapshots may still be using.
        """
        referenced = {name.split("/")[1] for name in self.snapshot().folders}
        data_folders = (
            self.folder.subfolders("data") if self.folder.exists("data") else []
        )
        return [
            self.folder.path_of(f"data/{name}")
            for name in data_folders
            if name not in referenced
        ]


def _version_dir(version: int) -> str:
    return f"versions/{version:012d}"


def _manifest_path(version: int) -> str:
    return f"{_version_dir(version)}/manifest.json"
