"""Historical backfills in checkpointed batches, so an interruption loses at most one batch of work."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, raise_error

from tidegate.envelope import field
from tidegate.logs import RunLog
from tidegate.operators.failures import dead_letter, drop_valid_payloads
from tidegate.operators.frames import create_literal_df
from tidegate.plans.spec import IngestSpec
from tidegate.plans.summary import RunSummary, count_outcomes_by
from tidegate.session import run_concurrently
from tidegate.sinks.interfaces import LoadReport
from tidegate.sinks.parquet import ParquetTable

LEDGER_SCHEMA = (
    "batch_start DATE, extracted BIGINT, dead_lettered BIGINT, inserted BIGINT, updated BIGINT, "
    "superseded BIGINT, inserted_so_far BIGINT"
)

_BATCH = "_batch_start"


class Backfill:
    """A resumable backfill, identified by ``name``, that stores its batches and ``ledger`` in ``folder``.

    Historical data is read and processed once, then stored partitioned by batch, so each batch scans
    only its own records and a restart sees identical batches. Each batch is written to the destination,
    the dead-letter queue and the ledger, and then checkpointed. All three writes are idempotent, so
    rerunning an interrupted batch gives the same result as an uninterrupted run. A ``LoadError`` stops
    the backfill, and the next run resumes at the failed batch.
    """

    def __init__(
        self, spark: SparkSession, name: str, folder: str, spec: IngestSpec
    ) -> None:
        if spec.checkpoints is None:
            raise ValueError("a backfill needs a checkpoint store")
        self._spark = spark
        self._name = name
        self._spec = spec
        self._batches = ParquetTable(spark, f"{folder}/batches")
        self.ledger = ParquetTable(spark, f"{folder}/ledger", LEDGER_SCHEMA)

    def prepare(self, records: DataFrame, batch_start: Column) -> list[date]:
        """Process raw records and store them partitioned by batch, unless already prepared.

        ``batch_start`` assigns each record its batch date and must not be null. Returns the batch dates.
        """
        snapshot = self._batches.snapshot()
        if not snapshot.version:
            null_date_error = raise_error("a record's batch_start is null")
            batched_df = records.withColumn(
                _BATCH, coalesce(batch_start.cast("date"), null_date_error)
            )
            processed_df = drop_valid_payloads(self._spec.judge(batched_df))
            output_df = processed_df.withColumn("batch_start", field(_BATCH))
            staged_path = self._batches.stage(output_df, ["batch_start"])
            partition_paths = [
                f"{staged_path}/{partition}"
                for partition in self._batches.folder.subfolders(staged_path)
            ]
            self._batches.publish(snapshot, partition_paths, processed_df.schema)
        return list(self._folders())

    def run(self) -> None:
        """Load the prepared batches that come after the checkpoint, oldest first."""
        if not self._batches.exists():
            raise ValueError(f"the backfill {self._name!r} has not been prepared")
        with RunLog(source=self._name, extractor="backfill").running() as logger:
            last_completed, total_inserted = self._progress()
            pending = {
                start: path
                for start, path in self._folders().items()
                if not last_completed or start > last_completed
            }
            outcome_counts = count_outcomes_by(self._records(*pending.values()), _BATCH)
            for start, folder in pending.items():
                label = f"{self._name}/{start}"
                summary = RunSummary.of(
                    outcome_counts[start],
                    self._write(self._records(folder), label, logger),
                )
                summary.log_to(logger)
                total_inserted += summary.inserted or 0
                self.ledger.append(
                    self._ledger_line(start, summary, total_inserted), label
                )
                self._save_checkpoint(start, logger)

    def _records(self, *folders: str) -> DataFrame:
        return self._batches.read_folders(self._batches.snapshot(), folders)

    def _folders(self) -> dict[date, str]:
        folders = sorted(self._batches.snapshot().folders)
        return {
            date.fromisoformat(folder.rpartition("=")[2]): folder for folder in folders
        }

    def _progress(self) -> tuple[date | None, int]:
        """Return the last completed batch date and the cumulative number of rows inserted through that batch."""
        checkpoint = (
            self._spec.checkpoints.read()
            .filter(field("source_name") == self._name)
            .first()
        )
        if checkpoint is None:
            return None, 0
        last_completed = date.fromisoformat(checkpoint["saved_value"])
        ledger_row = (
            self.ledger.read().filter(field("batch_start") == last_completed).first()
        )
        return last_completed, ledger_row["inserted_so_far"]

    def _write(self, records: DataFrame, label: str, logger: RunLog) -> LoadReport:
        report, _ = run_concurrently(
            self._spark,
            lambda: self._spec.destination.load(self._spec.winners(records), label),
            lambda: self._spec.dead_letters.send(dead_letter(records, logger.run_id)),
        )
        return report.require_whole()

    def _ledger_line(
        self, start: date, summary: RunSummary, total_inserted: int
    ) -> DataFrame:
        inserted = summary.inserted or 0
        counts = (
            summary.extracted,
            summary.dead_lettered,
            inserted,
            summary.loaded - inserted,
            summary.superseded,
        )
        return create_literal_df(
            self._spark, [(start, *counts, total_inserted)], LEDGER_SCHEMA
        )

    def _save_checkpoint(self, start: date, logger: RunLog) -> None:
        checkpoint_rows = [(self._name, start.isoformat())]
        schema = "source_name STRING, saved_value STRING"
        self._spec.checkpoints.save(
            create_literal_df(self._spark, checkpoint_rows, schema)
        )
        logger.event("checkpoint_saved", checkpoint=start.isoformat())
