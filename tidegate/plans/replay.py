"""Replay dead-letter entries through their ingestion job."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame

from tidegate.envelope import RAW_TEXT, field
from tidegate.logs import RunLog
from tidegate.operators.failures import ErrorTypes
from tidegate.operators.frames import RawFields
from tidegate.operators.retries import (
    ENTRY,
    next_retry_at,
    entries_to_records,
    apply_retry_results,
    transient,
    filter_unresolved,
)
from tidegate.plans.spec import IngestSpec
from tidegate.policies import RetryPolicy
from tidegate.storage import materialize


def replay(
    entries: DataFrame,
    spec: IngestSpec,
    fields: RawFields,
    payload: str = "payload",
    tried_at: datetime | Column | None = None,
) -> DataFrame:
    """Retry each of the given queue ``entries`` once, and return the processed records with any errors.

    The raw ``fields`` are parsed from the SQL expression ``payload`` and pass through the same stages
    as in the initial load, so they get the same keys. Valid records are loaded before their entries are
    marked resolved. Failed entries stay queued with their new error and an incremented attempt count.

    For automatic replays, select entries with ``operators.retries.due_entries``. Permanent failures
    are replayed only if the caller explicitly includes them.
    """
    with RunLog(extractor="replay").running() as run:
        records = materialize(
            spec.judge(entries_to_records(entries, fields, payload)).drop(RAW_TEXT)
        )
        report, flag_load_failures = spec.try_load(records)
        run.event("batch_loaded", written=report.written)
        if flag_load_failures:
            records = flag_load_failures(records)
        spec.dead_letters.update(apply_retry_results(records, tried_at))
    return records


def filter_retryable(
    entries: DataFrame, policy: RetryPolicy, error_types: ErrorTypes = None
) -> DataFrame:
    """Return unresolved transient entries with at least one attempt made and one remaining, due or not."""
    has_attempts_left = field("attempts").between(1, policy.max_attempts - 1)
    return transient(filter_unresolved(entries).filter(has_attempts_left), error_types)


def drain(
    entries: DataFrame, spec: IngestSpec, fields: RawFields, policy: RetryPolicy
) -> int:
    """Replay entries from ``filter_retryable`` until each is resolved, permanent or out of attempts.

    Uses logical time: each attempt is timestamped at the end of its backoff delay, without sleeping.
    The queue is saved after every round, and the next round takes only entries that are still retryable.
    Returns the number of rounds, which is bounded by the attempt limit.
    """
    entry = field(ENTRY)
    tried_at = next_retry_at(entry["failed_at"], entry["attempts"], policy)
    num_rounds = 0
    while num_rounds < policy.max_attempts - 1 and not entries.isEmpty():
        records = replay(entries, spec, fields, tried_at=tried_at)
        entries = filter_retryable(apply_retry_results(records, tried_at), policy)
        num_rounds += 1
    return num_rounds
