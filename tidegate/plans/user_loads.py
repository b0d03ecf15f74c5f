"""Load numbered batches with a user-defined Python loader."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema

from tidegate.envelope import (
    ERROR,
    SOURCE,
    SOURCE_REF,
    failure,
    field,
    flag_errors,
    healthy,
)
from tidegate.errors import PipelineError, TransientError
from tidegate.functions.arrow_values import python_values
from tidegate.logs import RunLog
from tidegate.operators.failures import PERMANENT, TRANSIENT, dead_letter
from tidegate.operators.frames import (
    to_struct_type,
    broadcast_if_small,
    create_literal_df,
)
from tidegate.operators.incremental import CHECKPOINT, incremental_extract
from tidegate.policies import RetryPolicy
from tidegate.session import ship_package
from tidegate.sinks.interfaces import CheckpointStore, DeadLetterSink
from tidegate.sources.extractors import as_raw_records
from tidegate.storage import materialize

# Writes the typed records of one batch and returns the number written.
Loader = Callable[[list[dict[str, Any]]], int]

RECEIPT_SCHEMA = (
    "batch_id BIGINT, received BIGINT, attempts INT, written BIGINT, error_type STRING, failure_class STRING, "
    "error_message STRING"
)
_RECEIPT_BATCH_SIZE = 1000


def load_through(
    rows: DataFrame,
    loader: Loader,
    dead_letters: DeadLetterSink,
    checkpoints: CheckpointStore,
    *,
    source: str,
    batch_column: str,
    position_column: str,
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Pass each batch after the checkpoint of ``source`` to ``loader`` in one call and return a receipt per batch.

    The loader runs on executors, processing batches in parallel. A batch may be redelivered if an executor is
    lost, so the loader should upsert. ``TransientError`` and its subclasses are retried according to ``policy``;
    other ``PipelineError`` types are not. Rows of a batch that ultimately fails go to ``dead_letters``. Any other
    exception is treated as a bug: it aborts the run and nothing is dead-lettered. The highest batch ID is saved
    as the checkpoint in the final step.
    """
    spark = rows.sparkSession
    ship_package(spark)
    checkpoint_row = checkpoints.read().where(field("source_name") == source).first()
    pending_df = incremental_extract(
        rows, batch_column, checkpoint_row and checkpoint_row["saved_value"]
    ).drop(CHECKPOINT)
    batches_df = (
        healthy(pending_df)
        .drop(ERROR)
        .repartition(batch_column)
        .sortWithinPartitions(batch_column, position_column)
    )
    task = _LoadingTask(
        loader, policy, batch_column, to_arrow_schema(to_struct_type(RECEIPT_SCHEMA))
    )

    with RunLog(source=source).running() as run:
        receipts_df = materialize(batches_df.mapInArrow(task.run, RECEIPT_SCHEMA))
        written_count, max_batch_id = receipts_df.selectExpr(
            "zeroifnull(sum(written))", "string(max(batch_id))"
        ).first()
        run.event("batch_loaded", written=written_count)

        failed_batches_df = receipts_df.where("error_type IS NOT NULL").select(
            col("batch_id").alias(batch_column),
            failure("load", field("error_type"), field("error_message")).alias(
                "_refusal"
            ),
        )
        lineage_columns = {
            SOURCE: lit(source),
            SOURCE_REF: field(batch_column).cast("string"),
        }
        records_df = as_raw_records(
            pending_df, position_column, rows.columns
        ).withColumns(lineage_columns)
        flagged_df = flag_errors(
            records_df.join(
                broadcast_if_small(failed_batches_df), batch_column, "left"
            ),
            field("_refusal"),
        )
        run.event(
            "records_rejected",
            rejected=dead_letters.send(dead_letter(flagged_df, run.run_id)),
        )

        if max_batch_id is not None:
            checkpoints.save(
                create_literal_df(
                    spark,
                    [(source, max_batch_id)],
                    "source_name STRING, saved_value STRING",
                )
            )
            run.event("checkpoint_saved", checkpoint=max_batch_id)
    return receipts_df


@dataclass(frozen=True)
class _LoadingTask:
    loader: Loader
    policy: RetryPolicy
    batch_column: str
    receipt_schema: pa.Schema

    def run(self, arrow_batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            dict(zip(arrow_batch.column_names, values))
            for arrow_batch in arrow_batches
            for values in zip(*map(python_values, arrow_batch.columns))
        )
        receipts = (
            self._load(batch_id, list(group))
            for batch_id, group in groupby(records, itemgetter(self.batch_column))
        )
        while receipt_batch := list(islice(receipts, _RECEIPT_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(receipt_batch, self.receipt_schema)

    def _load(self, batch_id: int, records: list[dict[str, Any]]) -> dict[str, Any]:
        receipt = {
            "batch_id": batch_id,
            "received": len(records),
            "attempts": 0,
            "written": 0,
        }
        while True:
            receipt["attempts"] += 1
            try:
                return {
                    **receipt,
                    "written": self.loader([dict(record) for record in records]),
                }
            except PipelineError as error:
                failure_class = (
                    TRANSIENT if isinstance(error, TransientError) else PERMANENT
                )
                if (
                    failure_class == PERMANENT
                    or receipt["attempts"] >= self.policy.max_attempts
                ):
                    error_details = {
                        "error_type": type(error).__name__,
                        "error_message": str(error),
                    }
                    return {**receipt, **error_details, "failure_class": failure_class}
            time.sleep(self.policy.base_delay_s * 2 ** (receipt["attempts"] - 1))
