"""Small-file I/O and scratch directories on the cluster's shared storage."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system, with entries addressed by relative name.

    An empty name refers to the directory itself.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._new_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._own: set[str] = set()

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def uri_of(self, name: str = "") -> str:
        """Return the fully qualified URI of an entry, including the file system scheme."""
        return self._files.makeQualified(self._locate(name)).toString()

    def exists(self, name: str = "") -> bool:
        """Return whether an entry exists."""
        return self._files.exists(self._locate(name))

    def subfolders(self, name: str = "") -> list[str]:
        """Return the sorted names of an entry's immediate subdirectories."""
        entries = self._files.listStatus(self._locate(name))
        return sorted(
            entry.getPath().getName() for entry in entries if entry.isDirectory()
        )

    def size(self, name: str = "") -> int:
        """Return the total size of an entry in bytes, including everything under it."""
        return self._files.getContentSummary(self._locate(name)).getLength()

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        stream = self._files.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write(self, name: str, content: bytes) -> None:
        """Create a small file, failing if it already exists."""
        stream = self._files.create(self._locate(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry. If ``new_name`` is an existing directory, the entry is moved into it."""
        self._files.rename(self._locate(name), self._locate(new_name))

    def new_name(self, prefix: str) -> str:
        """Generate a unique entry name and track it so that ``discard`` can delete the entry."""
        name = f"{prefix}{uuid.uuid4().hex}"
        self._own.add(name)
        return name

    def discard(self, name: str) -> None:
        """Delete an entry named by this instance's ``new_name``. Any other name raises ``KeyError``."""
        self._own.remove(name)
        self._files.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._new_path(self.path_of(name))


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def get_shared_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a single-machine session that names none falls back to a temporary folder.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tidegate-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def generate_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique path under the shared root."""
    return f"{get_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, prefix: str) -> Iterator[Folder]:
    """Yield a temporary directory under the shared root and delete it on exit."""
    root = Folder(spark, get_shared_root(spark))
    name = root.new_name(f"{prefix}-")
    try:
        yield Folder(spark, root.path_of(name))
    finally:
        root.discard(name)


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage, so it is computed once and survives executor loss."""
    get_shared_root(df.sparkSession)
    return df.checkpoint()
