"""Streaming ingestion of JSON Lines files as they land."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery

from tidegate.envelope import ERROR, LINE, POSITION, SOURCE
from tidegate.operators.failures import dead_letter
from tidegate.operators.frames import union_by_name
from tidegate.plans.file_extracts import validate_json_lines, to_raw_lines
from tidegate.plans.outputs import Outputs
from tidegate.session import cached, run_concurrently
from tidegate.sinks.keyed import KeyedTable
from tidegate.sinks.parquet import ParquetTable
from tidegate.streaming.runner import start_stream

RAW_SCHEMA = "file_id BIGINT, line_no BIGINT, source_name STRING, file_path STRING, raw_line STRING"
LEDGER_SCHEMA = "file_id BIGINT, source_name STRING, records BIGINT, corrupt_lines BIGINT, error_type STRING"


class RawFileIngestion:
    """Appends each new file's valid lines to ``raw`` and sends corrupt lines and files to the dead-letter queue.

    A file is recorded in the ``ledger`` only after its lines are written. Files in the ledger are never
    reprocessed, even if they are listed again.
    """

    def __init__(self, spark: SparkSession, output: str | None = None) -> None:
        self.outputs = Outputs(spark, output)
        self.raw = ParquetTable(spark, self.outputs.path("raw"), RAW_SCHEMA)
        self.ledger = KeyedTable(
            spark, self.outputs.path("ledger"), ["file_id"], schema=LEDGER_SCHEMA
        )

    def start(
        self, files_df: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start or resume the job on a stream of file listings. Files that are not JSON Lines are skipped."""
        jsonl_files_df = files_df.filter("file_format = 'jsonl'")
        return [
            start_stream(
                jsonl_files_df, self._take, self.outputs.path("progress"), every
            )
        ]

    def _take(self, files_df: DataFrame, label: str) -> None:
        new_files_df = files_df.dropDuplicates(["file_id"]).join(
            self.ledger.files.read(), "file_id", "left_anti"
        )
        with cached(validate_json_lines(new_files_df)) as lines_df:
            lines_df.count()
            run_concurrently(
                files_df.sparkSession,
                lambda: self.raw.append(to_raw_lines(lines_df), label),
                lambda: self.outputs.dead_letters.send(dead_letter(lines_df, label)),
            )
            self.ledger.insert_new(_build_ledger_rows(files_df, lines_df))


def _build_ledger_rows(files_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Count valid and corrupt lines per file. The listing is unioned in so that empty files also get a row."""
    line_results_df = lines_df.selectExpr(
        f"{POSITION} AS file_id", f"{SOURCE} AS source_name", LINE, ERROR
    )
    return (
        union_by_name([files_df.select("file_id", "source_name"), line_results_df])
        .groupBy("file_id", "source_name")
        .agg(
            expr(f"count_if({LINE} > 0 AND {ERROR} IS NULL) AS records"),
            expr(f"count_if({LINE} > 0 AND {ERROR} IS NOT NULL) AS corrupt_lines"),
            expr(f"max(IF({LINE} = 0, {ERROR}.type, NULL)) AS error_type"),
        )
    )
