"""Ingestion job specification and its validation, deduplication and load steps."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnotnull, when

from tidegate.envelope import (
    POSITION,
    failure,
    field,
    flag_errors,
    healthy,
    keep_raw_fields,
    quoted,
    with_error_column,
)
from tidegate.errors import LoadError
from tidegate.operators.deduplication import content_hash, latest_per_key
from tidegate.operators.frames import broadcast_if_small
from tidegate.operators.keying import idempotency_key
from tidegate.sinks.interfaces import (
    CheckpointStore,
    DeadLetterSink,
    Destination,
    LoadReport,
)

RECORD_KEY = "record_key"

Stages = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class IngestSpec:
    """Processing rules and sinks for one record type, shared by batch loads, streams and replays.

    ``stages`` validates and transforms raw records. ``columns`` are SQL expressions over its result that define
    the output row, to which ``record_key`` (the hash of ``key_fields``) is added. Deduplication keeps the record
    with the highest ``order_by`` values per destination key. A replayed record has only its raw fields and its
    envelope, so a replayable spec must not reference any other columns.

    Exact duplicates (same content and same source position) are loaded, dead-lettered and counted only once.
    If ``account_by_source`` is set, the run summary also includes per-source counts.
    """

    stages: Stages
    columns: Sequence[str]
    key_fields: Sequence[str]
    order_by: Sequence[str]
    destination: Destination
    dead_letters: DeadLetterSink
    checkpoints: CheckpointStore | None = None
    account_by_source: bool = False

    def judge(self, records_df: DataFrame) -> DataFrame:
        """Apply the stages, then select the output, ranking and envelope columns."""
        staged_df = with_error_column(self.stages(keep_raw_fields(records_df)))
        rank_exprs = [
            f"{expr} AS {alias}" for expr, alias in zip(self.order_by, self._ranks)
        ]
        metadata_columns = [name for name in staged_df.columns if name.startswith("_")]
        processed_df = staged_df.selectExpr(
            *self.columns, *rank_exprs, *metadata_columns
        )
        return (
            self._with_key(processed_df)
            if RECORD_KEY in self.destination.keys
            else processed_df
        )

    def winners(self, processed_df: DataFrame) -> DataFrame:
        """Return the deduplicated batch to load: the highest-ranked valid record per destination key."""
        output_columns = [
            name for name in processed_df.columns if not name.startswith("_")
        ]
        tiebreakers: list[Column] = (
            [] if POSITION in self.order_by else [content_hash(output_columns)]
        )
        latest_df = latest_per_key(
            healthy(processed_df), self.destination.keys, [*self._ranks, *tiebreakers]
        )
        return self._with_key(latest_df.selectExpr(*map(quoted, output_columns)))

    def try_load(self, processed_df: DataFrame) -> tuple[LoadReport, Stages | None]:
        """Load the deduplicated batch. If any rows are rejected, also return a stage that flags their records."""
        try:
            report = self.destination.load(self.winners(processed_df))
        except LoadError as error:
            load_failure = failure("load", type(error), str(error))
            return LoadReport(0), lambda records_df: flag_errors(
                records_df, load_failure
            )
        if report.refused is None:
            return report, None

        rejected_df = broadcast_if_small(
            report.refused.withColumnRenamed("refusal", "_refusal")
        )
        reason = field("_refusal")

        def flag_rejected(records_df: DataFrame) -> DataFrame:
            joined_df = records_df.join(
                rejected_df, list(self.destination.keys), "left"
            )
            return flag_errors(
                joined_df, when(isnotnull(reason), failure("load", LoadError, reason))
            ).drop("_refusal")

        return report, flag_rejected

    @property
    def _ranks(self) -> list[str]:
        return [f"_rank_{index}" for index in range(len(self.order_by))]

    def _with_key(self, df: DataFrame) -> DataFrame:
        return (
            df
            if RECORD_KEY in df.columns
            else idempotency_key(df, self.key_fields, name=RECORD_KEY)
        )
