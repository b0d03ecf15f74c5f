"""Idempotency keys, deduplication, conflict detection and change history for re-extracted orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, explode, expr, struct

from tidegate.envelope import ERROR, KEY, field, healthy
from tidegate.functions.text import clean_code
from tidegate.operators.deduplication import deduplicate, latest_per_key
from tidegate.operators.keying import idempotency_key
from tidegate.operators.skew import (
    RUN_NO,
    STARTS_RUN,
    number_runs,
    with_group_aggregates,
)
from tidegate.plans.orders import (
    LINE_KEY,
    LINE_VERSION,
    ORDER_KEY,
    VERSION_FIELDS,
    read_feed_with_amounts,
    judge_orders,
    read_valid_orders,
    validate_fields,
    with_order_key,
)
from tidegate.sources.tables import read_table
from tidegate.storage import materialize

WIDE_KEY = (
    "order_id",
    "customer_ref",
    "ship_date",
    "gift",
    "total",
    "last_seen",
    "weight_kg",
)
CONTENT_FIELDS = ("customer_ref", "status", "total")


def idempotency_keys_typed(
    spark: SparkSession, data_dir: str, key_fields: Sequence[str] = WIDE_KEY
) -> DataFrame:
    """Compute two idempotency keys per staged record: from ``order_id``, and from ``key_fields`` of any scalar type."""
    staged_df = read_table(spark, data_dir, "load_batches")
    keyed_df = idempotency_key(staged_df, ORDER_KEY, name="order_key")
    keyed_df = idempotency_key(keyed_df, key_fields, name="wide_key")
    return keyed_df.select("stage_id", "order_key", "wide_key")


def deduplicate_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each feed record with its deduplication outcome: ``kept``, ``duplicate`` or ``rejected``."""
    records_df = (
        validate_fields(read_table(spark, data_dir, "order_feed"))
        .selectExpr(
            "record_id", f"IF({ERROR} IS NULL, order_id, NULL) AS order_id", "last_seen"
        )
        .distinct()
    )
    latest_id_agg = {"winner": expr("max_by(record_id, struct(last_seen, record_id))")}
    ranked_df = with_order_key(
        with_group_aggregates(
            records_df, ORDER_KEY, latest_id_agg, spread_by="record_id"
        )
    )
    outcome_expr = """CASE WHEN order_id IS NULL THEN 'rejected'
                      WHEN record_id = winner THEN 'kept'
                      ELSE 'duplicate' END AS outcome"""
    return ranked_df.selectExpr(
        "record_id",
        "IF(order_id IS NULL, NULL, record_key) AS record_key",
        outcome_expr,
        "IF(order_id IS NULL, NULL, winner) AS kept_record_id",
    )


def deduplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order line, along with the lines that fail key validation."""
    keyed_df = idempotency_key(
        read_table(spark, data_dir, "order_lines"), LINE_KEY, strict=True
    )
    return deduplicate(keyed_df, LINE_VERSION).selectExpr(
        "line_id",
        *LINE_KEY,
        f"IF({ERROR} IS NULL, {KEY}, NULL) AS record_key",
        "amount",
        f"{ERROR}.type AS error_type",
    )


def redelivery_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order versions redelivered with conflicting values, where deduplication depends on the tie-breaker."""
    valid_df = materialize(
        read_valid_orders(spark, data_dir)
        .withColumn("status", clean_code(field("status")))
        .select("record_id", "source_name", *VERSION_FIELDS, *CONTENT_FIELDS)
        .distinct()
    )
    # A struct is never null, so these comparisons are null-safe and treat null as a distinct value.
    content = struct(*CONTENT_FIELDS)
    conflict_agg = {"is_contested": F.min(content) != F.max(content)}
    conflicts_df = with_group_aggregates(
        valid_df, VERSION_FIELDS, conflict_agg, "record_id"
    ).filter("is_contested")
    diff_exprs = ", ".join(
        f"IF(min(struct({name})) = max(struct({name})), NULL, '{name}')"
        for name in CONTENT_FIELDS
    )
    return conflicts_df.groupBy(*VERSION_FIELDS).agg(
        count_distinct(content).alias("variants"),
        expr("count(*) AS records"),
        expr("count(DISTINCT source_name) AS sources"),
        expr(f"array_compact(array({diff_exprs})) AS differing_fields"),
    )


def order_change_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each order's SCD Type 2 history, with one row per period of unchanged status and total."""
    valid_df = read_valid_orders(spark, data_dir).select(
        *VERSION_FIELDS, "record_id", "status", "total"
    )
    snapshots_df = (
        latest_per_key(valid_df, VERSION_FIELDS, ["record_id"])
        .withColumn("status", clean_code(field("status")))
        .drop("record_id")
    )
    runs_df = number_runs(
        snapshots_df, ORDER_KEY, ["last_seen"], state=["status", "total"]
    )

    # A version's first snapshot also provides the previous version's valid_to, so assign it to both.
    versions_expr = f"IF({STARTS_RUN} AND {RUN_NO} > 1, array({RUN_NO}, {RUN_NO} - 1), array({RUN_NO}))"
    in_version = f"version_no = {RUN_NO}"
    return (
        runs_df.withColumn("version_no", explode(expr(versions_expr)))
        .groupBy("order_id", "version_no")
        .agg(
            expr(f"max(status) FILTER (WHERE {in_version}) AS status"),
            expr(f"max(total) FILTER (WHERE {in_version}) AS total"),
            expr("min(last_seen) AS valid_from"),
            expr(f"max(last_seen) FILTER (WHERE NOT {in_version}) AS valid_to"),
            expr(f"count_if({in_version}) AS sightings"),
        )
    )


def destination_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare stored orders with the latest valid feed record for each order, without modifying either."""
    valid_df = healthy(judge_orders(read_feed_with_amounts(spark, data_dir)))
    latest_df = latest_per_key(
        valid_df, ORDER_KEY, ["last_seen", "record_id"]
    ).selectExpr(
        "order_id",
        "last_seen AS feed_seen",
        "total AS feed_total",
        "status AS feed_status",
    )
    stored_df = (
        read_table(spark, data_dir, "order_store")
        .withColumn("status", clean_code(field("status")))
        .withColumnRenamed("last_seen", "store_seen")
    )
    verdict_expr = """CASE WHEN store_seen IS NULL THEN 'missing'
                      WHEN feed_seen IS NULL THEN 'unfed'
                      WHEN store_seen < feed_seen THEN 'stale'
                      WHEN store_seen > feed_seen THEN 'ahead'
                      WHEN total = feed_total AND status <=> feed_status THEN 'in_sync'
                      ELSE 'differs' END AS verdict"""
    return latest_df.join(stored_df, "order_id", "full").selectExpr(
        "order_id", "feed_seen", "store_seen", verdict_expr
    )
