"""Line extraction from landed files, with retries for unreachable files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, when, zeroifnull

from tidegate.envelope import (
    ERROR,
    LINE,
    POSITION,
    SOURCE,
    SOURCE_REF,
    failure,
    flag_errors,
    healthy,
)
from tidegate.errors import ExtractionError
from tidegate.logs import RunLog
from tidegate.operators.deduplication import latest_per_key
from tidegate.operators.frames import broadcast_if_small
from tidegate.operators.retries import ENTRY, apply_retry_results
from tidegate.operators.skew import salted_left_join
from tidegate.plans.outputs import Outputs
from tidegate.plans.replay import filter_retryable
from tidegate.policies import RetryPolicy
from tidegate.session import run_concurrently
from tidegate.sinks.keyed import KeyedTable
from tidegate.sources.landed import read_lines
from tidegate.storage import materialize

RAW_SCHEMA = "file_id BIGINT, line_no BIGINT, source_name STRING, file_path STRING, line_text STRING"
FETCH_SCHEMA = "file_id BIGINT, read_file_id BIGINT, line_count BIGINT"

_PATH_KEY = ["source_name", "file_path"]


class FileRecovery:
    """Loads each file's lines into ``raw`` exactly once and dead-letters the files that cannot be read.

    ``extract`` and ``retry`` take a file listing as in ``sources.landed``, including ``modified_at``.
    A null ``file_bytes`` marks a file as unreachable.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str | None = None,
        policy: RetryPolicy = RetryPolicy(),
    ) -> None:
        self.outputs = Outputs(spark, output)
        self.raw = KeyedTable(
            spark, self.outputs.path("raw"), ["file_id", "line_no"], schema=RAW_SCHEMA
        )
        self._fetches = KeyedTable(
            spark, self.outputs.path("fetches"), ["file_id"], schema=FETCH_SCHEMA
        )
        self._policy = policy

    def extract(self, files: DataFrame) -> None:
        """Store the lines of readable files. Dead-letter the rest as ``ExtractionError`` or ``DecodingError``."""
        with RunLog(extractor="lines").running():
            lines = materialize(read_lines(files))
            run_concurrently(
                files.sparkSession,
                lambda: self._store(lines),
                lambda: self.outputs.queue_failures(lines),
            )

    def retry(self, files: DataFrame) -> bool:
        """Retry each unreachable file that has attempts left, and return whether any were retried.

        Only dead-lettered paths are read from ``files``. If an entry's file is still unreachable, fall back to
        the latest readable file at its path, unless that is older. Lines are stored before entries are resolved.
        """
        entries = materialize(
            filter_retryable(self.outputs.dead_letters.read(), self._policy)
        )
        if entries.isEmpty():
            return False
        with RunLog(extractor="recovery").running():
            pending = entries.selectExpr(
                f"struct(*) AS {ENTRY}",
                "position AS file_id",
                "source_name",
                "source_ref AS file_path",
            )
            matched = files.join(
                broadcast_if_small(pending.select(*_PATH_KEY).distinct()),
                _PATH_KEY,
                "left_semi",
            )
            fetched = materialize(matched)
            selected = materialize(_with_read_file_id(pending, fetched))
            to_read = fetched.join(
                selected.selectExpr("read_file_id AS file_id").distinct(),
                "file_id",
                "left_semi",
            )
            lines = materialize(read_lines(to_read))
            read_results = lines.groupBy(col(POSITION).alias("read_file_id")).agg(
                count("text").alias("line_count"), F.max(ERROR).alias(ERROR)
            )
            unreachable_error = failure(
                "extract", ExtractionError, "the content could not be reached"
            )
            joined = salted_left_join(
                selected, read_results, ["read_file_id"], spread_by="file_id"
            )
            retry_results = materialize(
                flag_errors(joined, when(isnull("read_file_id"), unreachable_error))
            )
            run_concurrently(
                files.sparkSession,
                lambda: self._store(lines),
                lambda: self._fetches.put(retry_results),
            )
            self.outputs.dead_letters.update(apply_retry_results(retry_results))
        return True

    def report(self) -> DataFrame:
        """Return the state of each file that was ever unreachable.

        ``state`` is ``recovered``, ``permanent``, ``exhausted`` or ``waiting``.
        """
        unreachable = f"error_type = '{ExtractionError.__name__}'"
        state = f"""CASE WHEN resolved_at IS NOT NULL THEN 'recovered' WHEN NOT {unreachable} THEN 'permanent'
                         WHEN attempts >= {self._policy.max_attempts} THEN 'exhausted' ELSE 'waiting' END"""
        return (
            self.outputs.dead_letters.read()
            .withColumnsRenamed({"position": "file_id", "source_ref": "file_path"})
            .join(self._fetches.read(), "file_id", "left")
            .filter(f"{unreachable} OR read_file_id IS NOT NULL")
            .withColumns({"state": expr(state), "line_count": zeroifnull("line_count")})
            .select(
                "file_id",
                *_PATH_KEY,
                "state",
                "attempts",
                "error_type",
                "read_file_id",
                "line_count",
            )
        )

    def _store(self, lines: DataFrame) -> None:
        valid_lines = healthy(lines).select(POSITION, LINE, SOURCE, SOURCE_REF, "text")
        self.raw.insert_new(
            valid_lines.toDF("file_id", "line_no", *_PATH_KEY, "line_text")
        )


def _with_read_file_id(pending: DataFrame, fetched: DataFrame) -> DataFrame:
    """Add ``read_file_id``: the id of the original file if readable, otherwise of its replacement, or null."""
    listing = fetched.selectExpr(
        "file_id", *_PATH_KEY, "modified_at", "file_bytes IS NOT NULL AS is_readable"
    )
    latest_readable = latest_per_key(
        listing.filter("is_readable"), _PATH_KEY, ["modified_at", "file_id"]
    )
    replacements = latest_readable.selectExpr(
        *_PATH_KEY, "file_id AS latest_id", "modified_at AS latest_at"
    )
    originals = pending.join(listing.drop(*_PATH_KEY), "file_id", "left")
    read_file_id = """CASE WHEN is_readable THEN file_id
                     WHEN modified_at IS NULL OR latest_at >= modified_at THEN latest_id END"""
    matched = salted_left_join(originals, replacements, _PATH_KEY, spread_by="file_id")
    return matched.selectExpr(ENTRY, "file_id", f"{read_file_id} AS read_file_id")
