"""Filling the order queue, and replaying what is in it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, regexp_replace, replace, transform

from tidegate.envelope import ERROR, POSITION, field
from tidegate.errors import DecodingError, LoadError, ValidationError
from tidegate.operators.deduplication import latest_per_key
from tidegate.operators.failures import (
    PERMANENT,
    classify_failures,
    filter_by_error_family,
)
from tidegate.operators.retries import ENTRY, due_entries, filter_unresolved
from tidegate.operators.transformation import check_rules
from tidegate.plans.orders import (
    FEED_FIELDS,
    ORDER_KEY,
    STORED_FIELDS,
    to_feed_records,
    judge_orders,
    build_order_spec,
    validate_fields,
    with_order_key,
)
from tidegate.plans.outputs import Outputs
from tidegate.plans.queue_reports import latest_failure_time
from tidegate.plans.replay import drain, replay, filter_retryable
from tidegate.plans.spec import RECORD_KEY, IngestSpec
from tidegate.policies import RetryPolicy
from tidegate.sinks.keyed import KeyedTable
from tidegate.sources.tables import RAW_ORDER_SCHEMA, read_table

_DLQ_ID = f"{POSITION} AS dlq_id"


def dead_letter_routing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Queue every feed record that fails, with all a replay needs, and return the queue.

    Routing the same feed into the same folder again adds nothing.
    """
    outputs = Outputs(spark, output)
    outputs.queue_failures(
        judge_orders(
            to_feed_records(read_table(spark, data_dir, "order_feed", spread=True))
        )
    )
    described = (
        "source_name",
        "stage",
        "error_type",
        "error_message",
        "payload",
        "attempts",
    )
    return outputs.dead_letters.read().selectExpr(
        "position AS record_id", "entry_id", *described
    )


def to_queue_entries(dead_letters: DataFrame) -> DataFrame:
    """Rows of the ``dead_letters`` table as queue entries, with ``dlq_id`` as their position."""
    return dead_letters.withColumnRenamed("dlq_id", "position").selectExpr(
        "*",
        "string(position) AS entry_id",
        "CAST(NULL AS STRING) AS source_ref",
        "CAST(NULL AS BIGINT) AS line_no",
        "CAST(NULL AS BINARY) AS payload_bytes",
    )


def read_current_entries(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> DataFrame:
    """The ``dead_letters`` table, copies included, with the changes that replays have stored laid over it.

    The table is read where it lies. The queue in ``outputs`` holds only the entries that were tried since.
    """
    stored = to_queue_entries(read_table(spark, data_dir, "dead_letters"))
    changed = outputs.dead_letters.read()
    return changed.unionByName(stored.join(changed, "entry_id", "left_anti"))


def replay_dead_letters(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Retry the transient failures that are due, and return each one's outcome.

    An entry is ``loaded``, ``superseded`` by a newer version, or fails again under its new error
    type. Permanent failures are left alone.
    """
    outputs = Outputs(spark, output)
    queued = read_current_entries(spark, data_dir, outputs)
    orders = _open_orders_table(spark, data_dir, outputs)
    error_types = read_table(spark, data_dir, "error_types")
    due = _deduplicate_entries(
        due_entries(queued, latest_failure_time(queued), policy, error_types)
    )
    tried = replay(
        due,
        build_order_spec(orders, outputs, [*STORED_FIELDS, _DLQ_ID]),
        RAW_ORDER_SCHEMA,
    )

    written = (
        orders.read_around(tried)
        .filter("dlq_id IS NOT NULL")
        .selectExpr("dlq_id", "true AS is_stored")
    )
    return with_order_key(tried.join(written, "dlq_id", "left")).selectExpr(
        "dlq_id",
        f"coalesce({ERROR}.type, IF(is_stored, 'loaded', 'superseded')) AS outcome",
        f"{ENTRY}.attempts + int({ERROR} IS NOT NULL) AS attempts",
        f"IF({ERROR} IS NULL, {RECORD_KEY}, NULL) AS {RECORD_KEY}",
    )


def replay_corrected_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the open entries that a person has corrected, whatever their type; return the orders.

    A correction is judged like a first delivery. One that still fails stays queued under its new error
    type, and an edit that is not a JSON object is no correction and leaves its entry as it is.
    """

    def judge_corrections(records: DataFrame) -> DataFrame:
        return judge_orders(
            records.filter(f"NOT {ERROR}.type <=> '{DecodingError.__name__}'")
        )

    outputs = Outputs(spark, output)
    queued = read_current_entries(spark, data_dir, outputs)
    orders = _open_orders_table(spark, data_dir, outputs)
    corrected = _deduplicate_entries(
        filter_unresolved(queued).filter("corrected_payload IS NOT NULL")
    )
    spec = build_order_spec(
        orders, outputs, [*STORED_FIELDS, _DLQ_ID], stages=judge_corrections
    )
    replay(corrected, spec, RAW_ORDER_SCHEMA, payload="corrected_payload")
    return orders.read().select("order_id", "status", "total", "last_seen", "dlq_id")


def judge_orders_leniently(records: DataFrame) -> DataFrame:
    """``judge_orders`` after mending two habits of senders: an ``ORD-`` prefix and decimal commas."""

    def with_point(money: Column) -> Column:
        return replace(money, lit(","), lit("."))

    mended = {
        "order_id": regexp_replace("order_id", r"\AORD-", ""),
        "total": with_point(field("total")),
        "line_items": transform(
            "line_items",
            lambda item: item.withField("amount", with_point(item["amount"])),
        ),
    }
    return judge_orders(records.withColumns(mended))


def replay_after_rule_change(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    error_family: str = ValidationError.__name__,
) -> DataFrame:
    """Put the open failures of one ``error_family`` through the mended rules; return each outcome.

    Every entry that now passes is written to the table ``recovered`` and resolved.
    """
    outputs = Outputs(spark, output)
    queued = filter_unresolved(read_current_entries(spark, data_dir, outputs))
    chosen = _deduplicate_entries(
        filter_by_error_family(
            queued, error_family, read_table(spark, data_dir, "error_types")
        )
    )
    recovered = KeyedTable(spark, outputs.path("recovered"), ["dlq_id"])
    spec = build_order_spec(
        recovered, outputs, [_DLQ_ID, *STORED_FIELDS], stages=judge_orders_leniently
    )
    # Read as empty text, a lost payload stays a permanent failure instead of turning transient.
    return replay(
        chosen, spec, RAW_ORDER_SCHEMA, payload="coalesce(payload, '')"
    ).selectExpr(
        "dlq_id",
        f"coalesce({ERROR}.type, 'recovered') AS outcome",
        f"IF({ERROR} IS NULL, order_id, NULL) AS order_id",
        f"IF({ERROR} IS NULL, total, NULL) AS total",
    )


def replay_until_settled(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policy: RetryPolicy = RetryPolicy(),
) -> DataFrame:
    """Retry transient failures with growing delays until none can be retried; return how each ended.

    Records go to the table ``recovered``, which needs only a readable total and refuses a negative
    one. An entry ends ``recovered``, found to be ``permanent``, or ``exhausted``.
    """

    def judge(records: DataFrame) -> DataFrame:
        accepted = {"total_not_negative": expr("total >= 0")}
        return check_rules(
            validate_fields(records, ["total"]), accepted, LoadError, stage="load"
        )

    outputs = Outputs(spark, output)
    spec = IngestSpec(
        stages=judge,
        columns=[_DLQ_ID, *FEED_FIELDS],
        key_fields=["dlq_id"],
        order_by=[POSITION],
        destination=KeyedTable(spark, outputs.path("recovered"), ["dlq_id"]),
        dead_letters=outputs.dead_letters,
    )
    error_types = read_table(spark, data_dir, "error_types")
    taken = _deduplicate_entries(
        filter_retryable(
            read_current_entries(spark, data_dir, outputs), policy, error_types
        )
    )
    drain(taken, spec, FEED_FIELDS, policy)

    state = f"""CASE WHEN resolved_at IS NOT NULL THEN 'recovered'
                     WHEN failure_class = '{PERMANENT}' THEN 'permanent'
                     ELSE 'exhausted' END AS state"""
    tries = "attempts - attempts_before + int(resolved_at IS NOT NULL) AS tries"
    before = taken.selectExpr("entry_id", "attempts AS attempts_before")
    ended = classify_failures(outputs.dead_letters.read().join(before, "entry_id"))
    return ended.selectExpr(
        "position AS dlq_id", state, tries, "attempts", "error_type", "failed_at"
    )


def _deduplicate_entries(entries: DataFrame) -> DataFrame:
    return latest_per_key(entries, ["entry_id"], ["attempts"])


def _open_orders_table(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> KeyedTable:
    orders = KeyedTable(spark, outputs.destination, ORDER_KEY, ["last_seen"])
    stored = read_table(spark, data_dir, "order_store")
    orders.initialize(
        with_order_key(stored.selectExpr("*", "CAST(NULL AS BIGINT) AS dlq_id"))
    )
    return orders
