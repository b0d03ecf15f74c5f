"""SparkSession creation and session utilities for jobs."""

from __future__ import annotations

import io
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import Any

from py4j.java_gateway import is_instance_of
from py4j.protocol import Py4JJavaError
from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tidegate.errors import PipelineError
from tidegate.storage import Folder, generate_scratch_path

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
MAX_CONCURRENT_ACTIONS = 8
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. Omit ``master`` when using ``spark-submit``."""
    builder = SparkSession.builder.appName("tidegate")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers that do not have it installed."""
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids:
            return
        package_dir = Path(__file__).parent
        if package_dir.is_dir():
            zip_buffer = io.BytesIO()
            with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
                for module_path in package_dir.rglob("*.py"):
                    zip_file.writestr(
                        str(module_path.relative_to(package_dir.parent)),
                        module_path.read_bytes(),
                    )
            scratch_dir = Folder(spark, generate_scratch_path(spark, "package"))
            zip_name = f"tidegate-{Path(scratch_dir.path).name}.zip"
            scratch_dir.write(zip_name, zip_buffer.getvalue())
            sc.addPyFile(scratch_dir.uri_of(zip_name))
        _shipped_app_ids.add(sc.applicationId)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Waits for all actions to finish before raising the first exception, if any.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


@contextmanager
def jvm_errors_as(
    error_type: type[PipelineError], *java_classes: str
) -> Iterator[None]:
    """Re-raise JVM exceptions caused by one of ``java_classes`` as ``error_type``. Others propagate as bugs."""
    try:
        yield
    except Py4JJavaError as error:
        cause = error.java_exception
        while cause is not None:
            if any(
                is_instance_of(SparkContext._gateway, cause, name)
                for name in java_classes
            ):
                raise error_type(cause.toString()) from error
            cause = cause.getCause()
        raise


def read_with_defaults(
    spark: SparkSession,
    defaults: Mapping[str, str],
    read_fn: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Read files with ``read_fn``, using ``defaults`` for file listing and split settings not set on ``spark``.

    A file stream reads these settings from the session that created it for as long as it runs. The DataFrame is
    therefore created in a copy of the session and shared through a global temp view, leaving the configuration
    of ``spark`` unchanged.
    """
    reader_session = spark.newSession()
    view_name = f"opened_{uuid.uuid4().hex}"
    inherited_conf = reader_session.conf.getAll
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if inherited_conf.get(key) != value:
            reader_session.conf.set(key, value)
    read_fn(reader_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def session_with_shuffle_cleanup(spark: SparkSession) -> SparkSession:
    """Clone the session with shuffle file cleanup after checkpoints and collects, unless ``spark`` disables it.

    Without cleanup, shuffle files remain until garbage collection, so a multi-step job needs disk space for all
    its steps at once. Shuffle files from file writes are still retained. The clone inherits the session's
    configuration, views and functions.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    cloned_session.conf.set(
        SHUFFLE_CLEANUP, spark.conf.getAll.get(SHUFFLE_CLEANUP, "true")
    )
    return cloned_session


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured Parquet codec or zstd, which, unlike Spark's default, halves the size of text hashes."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
