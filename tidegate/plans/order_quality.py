"""Data quality jobs that validate and clean orders without loading them."""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, expr, sort_array

from tidegate.envelope import ERROR, error_causes, error_type, field, healthy
from tidegate.errors import TransformError, TransientError, ValidationError
from tidegate.functions.text import clean_code, collapse_whitespace, empty_to_null
from tidegate.operators.failures import classify_failures, drop_valid_payloads
from tidegate.operators.failures import drop_valid_payloads
from tidegate.operators.frames import rollup_with_total
from tidegate.operators.reconciliation import reconcile_totals
from tidegate.operators.transformation import check_rules, transform
from tidegate.operators.user_stages import RecordFunction, apply_user_stage
from tidegate.plans.orders import (
    VALID_ORDER,
    get_latest_lines,
    to_feed_records,
    read_feed_with_amounts,
    judge_orders,
    validate_fields,
)
from tidegate.plans.outputs import Outputs
from tidegate.sources.extractors import as_raw_records
from tidegate.sources.tables import read_table
from tidegate.storage import materialize

KNOWN_STATUSES = ("NEW", "PAID", "PACKED", "SHIPPED", "DELIVERED", "CANCELLED")
MAX_WEIGHT_KG = 1000


class RateLookupError(TransientError):
    """Raised when a shipping rate cannot be looked up because the order has no shipping date yet."""


def validate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each feed record's types and list its failing fields, without dropping invalid records."""
    validated_df = validate_fields(
        read_feed_with_amounts(spark, data_dir), VALID_ORDER.names
    )
    failing_fields = error_causes().alias("failing_fields")
    return validated_df.select(
        "record_id", "order_id", "total", "last_seen", failing_fields, error_type()
    ).distinct()


def transform_orders(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Normalize the status and note of valid orders, and derive total cents, date seen and sorted distinct SKUs.

    Orders with no status after normalization are marked ``TransformError``. Records that fail
    validation are dead-lettered.
    """
    raw_df = to_feed_records(read_table(spark, data_dir, "order_feed", spread=True))
    validated_df = materialize(drop_valid_payloads(validate_fields(raw_df)))
    Outputs(spark, output).queue_failures(validated_df)

    normalized_skus = F.transform(expr("coalesce(line_items.sku, array())"), clean_code)
    columns = {
        "status": empty_to_null(clean_code(field("status"))),
        "total_cents": expr("bigint(total * 100)"),
        "seen_on": expr("date(last_seen)"),
        "note": empty_to_null(collapse_whitespace(field("note"))),
        "skus": sort_array(array_except(normalized_skus, expr("array('', NULL)"))),
    }
    cleaned_df = transform(healthy(validated_df), columns, required=["status"])
    return cleaned_df.select("record_id", "order_id", *columns, error_type()).distinct()


def bill_by_weight(record: Mapping[str, Any]) -> dict[str, int]:
    """Return a shipment record's billable weight, rounded up to a whole kilogram."""
    weight = record["weight_kg"]
    if weight is None or not 0 < weight <= MAX_WEIGHT_KG:
        raise TransformError(f"a weight of {weight} kg cannot be billed")
    if record["ship_date"] is None:
        raise RateLookupError("the order has no shipping date yet")
    return {"billed_kg": math.ceil(weight)}


def transform_with_user_stage(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    transformer: RecordFunction = bill_by_weight,
) -> DataFrame:
    """Compute ``billed_kg`` for each staged record with a user-defined Python transformer.

    Expected errors raised by the transformer are dead-lettered and classified by type. Any other
    exception fails the job.
    """
    staged_df = read_table(spark, data_dir, "load_batches", spread=True)
    raw_df = as_raw_records(staged_df, "stage_id", staged_df.columns)
    billed_df = drop_valid_payloads(
        apply_user_stage(raw_df, transformer, "billed_kg INT")
    )
    billed_df = materialize(
        billed_df.drop(*set(staged_df.columns) - {"stage_id", "order_id"})
    )
    Outputs(spark, output).queue_failures(billed_df)
    outcomes_df = billed_df.select("stage_id", "order_id", "billed_kg", error_type())
    return classify_failures(outcomes_df).drop("hops")


def check_business_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the business rule violations for each staged record."""
    rules = {
        "has_customer": expr("trim(customer_ref) <> ''"),
        "known_status": field("status").isin(*KNOWN_STATUSES),
        "positive_total": expr("total > 0"),
    }
    checked_df = check_rules(read_table(spark, data_dir, "load_batches"), rules)
    return checked_df.select(
        "stage_id", "order_id", error_causes().alias("broken_rules"), error_type()
    )


def reconcile_nested_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each feed record's total against its nested line items and report the difference."""
    feed_df = read_feed_with_amounts(spark, data_dir)
    counted_df = feed_df.withColumn(
        "lines_sent", expr("zeroifnull(array_size(line_items.amount))")
    )
    reconciled_df = reconcile_totals(
        validate_fields(counted_df, ["total", "line_items"]), "total", "line_items"
    )
    verdict_expr = f"IF({ERROR}.type = '{ValidationError.__name__}', 'unreadable', verdict) AS verdict"
    metric_columns = ("total", "lines_sent AS line_count", "line_sum", "difference")
    return reconciled_df.selectExpr(
        "record_id", *metric_columns, verdict_expr
    ).distinct()


def reconcile_child_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile stored totals against ``order_lines``, flagging orphaned lines and orders without lines."""
    orders_df = read_table(spark, data_dir, "order_store")
    lines_df = get_latest_lines(read_table(spark, data_dir, "order_lines"))
    reconciled_df = reconcile_totals(
        orders_df, "total", lines_df, "amount", ["order_id"], keep_orphans=True
    )
    return reconciled_df.select(
        "order_id", "total", "line_count", "line_sum", "difference", "verdict"
    )


def feed_quality_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the feed and count accepted and rejected records per source and day, with subtotals."""
    validated_df = judge_orders(read_feed_with_amounts(spark, data_dir)).selectExpr(
        "record_id",
        "source_name",
        "date(extracted_at) AS extracted_on",
        f"{ERROR}.type AS error_type",
        f"IF({ERROR} IS NULL, order_id, NULL) AS accepted_order",
    )
    report_df = rollup_with_total(
        validated_df.distinct(),
        ["source_name", "extracted_on"],
        expr("count(record_id) AS extracted"),
        expr(
            f"count_if(error_type = '{ValidationError.__name__}') AS validation_errors"
        ),
        expr(f"count_if(error_type = '{TransformError.__name__}') AS transform_errors"),
        expr("count(accepted_order) AS accepted"),
        expr("count(DISTINCT accepted_order) AS distinct_orders"),
    )
    return report_df.withColumn(
        "reject_rate", expr("try_divide(extracted - accepted, extracted)")
    )
