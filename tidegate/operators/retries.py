"""Retry scheduling and result tracking for dead-letter queue entries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, when

from tidegate import envelope
from tidegate.envelope import ERROR, failure, field, flag_errors, flag_failed_checks
from tidegate.errors import ExtractionError, TransientError, ValidationError
from tidegate.functions.times import moment, add_seconds
from tidegate.functions.typed_text import (
    try_cast_nested,
    has_cast_failure,
    to_string_schema,
)
from tidegate.operators.decoding import quarantine_corrupt
from tidegate.operators.failures import ErrorTypes, filter_by_error_family
from tidegate.operators.frames import RawFields, to_raw_schema
from tidegate.policies import RetryPolicy

ENTRY = "_entry"

_LINEAGE = {
    "source_name": envelope.SOURCE,
    "source_ref": envelope.SOURCE_REF,
    "position": envelope.POSITION,
    "line_no": envelope.LINE,
}


def filter_unresolved(entries: DataFrame) -> DataFrame:
    """Return the entries that have not been resolved."""
    return entries.filter("resolved_at IS NULL")


def transient(entries: DataFrame, error_types: ErrorTypes = None) -> DataFrame:
    """Return the entries with a transient error type, which are eligible for automatic retry."""
    return filter_by_error_family(entries, TransientError.__name__, error_types)


def next_retry_at(failed_at: Column, attempts: Column, policy: RetryPolicy) -> Column:
    """Compute the next retry time with exponential backoff, doubling the delay after each failed attempt."""
    return add_seconds(failed_at, F.pow(lit(2), attempts - 1) * policy.base_delay_s)


def schedule_retries(
    entries: DataFrame,
    as_of: datetime | Column | None = None,
    policy: RetryPolicy = RetryPolicy(),
    error_types: ErrorTypes = None,
) -> DataFrame:
    """Return unresolved transient entries with ``attempts_left``, ``due_at`` and ``state`` added.

    ``state`` is evaluated at ``as_of`` and is ``due``, ``waiting`` or ``exhausted`` (no attempts left).
    """
    attempts = field("attempts")
    due_at = field("due_at")
    can_retry = attempts < policy.max_attempts
    scheduled_df = transient(filter_unresolved(entries), error_types).withColumns(
        {
            "attempts_left": when(can_retry, policy.max_attempts - attempts).otherwise(
                0
            ),
            "due_at": when(
                can_retry, next_retry_at(field("failed_at"), attempts, policy)
            ),
        }
    )
    state = when(~can_retry, "exhausted").when(due_at <= moment(as_of), "due")
    return scheduled_df.withColumn("state", state.otherwise("waiting"))


def due_entries(
    entries: DataFrame,
    as_of: datetime | Column | None = None,
    policy: RetryPolicy = RetryPolicy(),
    error_types: ErrorTypes = None,
) -> DataFrame:
    """Return the entries due for automatic replay at ``as_of``."""
    scheduled_df = schedule_retries(entries, as_of, policy, error_types)
    return scheduled_df.filter("state = 'due'").drop("attempts_left", "due_at", "state")


def entries_to_records(
    entries: DataFrame, fields: RawFields, payload: str = "payload"
) -> DataFrame:
    """Parse queue entries back into raw records, keeping each full entry in ``_entry``.

    Fields are cast to their declared types, and cast failures are flagged as ``ValidationError``.
    An entry with neither payload nor bytes fails again as ``ExtractionError``, since no data was extracted.
    """
    lineage_cols = [
        f"{name} AS {column}"
        for name, column in _LINEAGE.items()
        if name in entries.columns
    ]
    records = entries.selectExpr(
        f"struct(*) AS {ENTRY}", *lineage_cols, f"{payload} AS _payload"
    )
    no_payload_error = failure(
        "extract", ExtractionError, "the entry holds no record to replay"
    )
    no_bytes_sql = (
        f"{ENTRY}.payload_bytes IS NULL"
        if "payload_bytes" in entries.columns
        else "true"
    )
    flagged_df = flag_errors(
        records, when(expr(f"_payload IS NULL AND {no_bytes_sql}"), no_payload_error)
    )

    schema = to_raw_schema(fields).toNullable()
    parsed_df = quarantine_corrupt(
        flagged_df, "_payload", "json", to_string_schema(schema)
    )
    target_types = {
        column.name: column.dataType
        for column in schema
        if column.dataType != to_string_schema(column.dataType)
    }
    cast_failures = {
        name: has_cast_failure(field(name), data_type)
        for name, data_type in target_types.items()
    }
    validated_df = flag_failed_checks(
        parsed_df,
        "validate",
        ValidationError,
        "not of the declared type",
        cast_failures,
    )
    return validated_df.withColumns(
        {
            name: try_cast_nested(field(name), data_type)
            for name, data_type in target_types.items()
        }
    )


def apply_retry_results(
    records: DataFrame, attempted_at: datetime | Column | None = None
) -> DataFrame:
    """Return the queue entries of replayed ``records``, updated with the retry results.

    A valid record resolves its entry. A failed record increments ``attempts`` and stores the new error.
    """
    entry, now = field(ENTRY), moment(attempted_at)
    failed_entry = (
        entry.withField("stage", expr(f"{ERROR}.stage"))
        .withField("error_type", expr(f"{ERROR}.type"))
        .withField("error_message", expr(f"{ERROR}.message"))
        .withField("attempts", expr(f"{ENTRY}.attempts + 1"))
        .withField("failed_at", now)
    )
    resolved_entry = entry.withField("resolved_at", now)
    updated_entry = when(envelope.is_valid_record(), resolved_entry).otherwise(
        failed_entry
    )
    return records.select(updated_entry.alias(ENTRY)).select(f"{ENTRY}.*")
