"""Validation rules and extractors shared by all order jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    LongType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tidegate.envelope import ERROR, POSITION, field, healthy
from tidegate.functions.text import IDENTIFIER, MONEY, TIMESTAMP, clean_code
from tidegate.operators.deduplication import latest_per_key
from tidegate.operators.keying import idempotency_key
from tidegate.operators.reconciliation import reconcile_totals
from tidegate.operators.retries import ENTRY, entries_to_records
from tidegate.operators.transformation import transform
from tidegate.operators.validation import validate
from tidegate.plans.outputs import Outputs
from tidegate.plans.spec import RECORD_KEY, IngestSpec, Stages
from tidegate.sinks.interfaces import Destination
from tidegate.sources.extractors import FeedExtractor, FileExtractor, as_raw_records
from tidegate.sources.landed import read_csv, read_fixed_width, read_json_lines
from tidegate.sources.tables import RAW_ORDER_SCHEMA, read_table

ORDER_KEY = ("order_id",)
LINE_KEY = ("order_id", "line_no")

# Ordering columns used to select the latest version of a staged order and of an order line.
STAGED_VERSION = ("last_seen", "stage_id")
LINE_VERSION = ("extracted_at", "line_id")

VERSION_FIELDS = ("order_id", "last_seen")
HEADER_FIELDS = ("order_id", "total", "last_seen")
STORED_FIELDS = ("order_id", "customer_ref", "status", "total", "last_seen")
FEED_FIELDS = (*STORED_FIELDS, "line_items", "note")
CSV_FIELDS = (*STORED_FIELDS, "note")
FIXED_WIDTHS = {"order_id": 18, "status": 12, "total": 15, "last_seen": 19}

ORDER_FEED = FeedExtractor("order_feed", "record_id", RAW_ORDER_SCHEMA, IDENTIFIER)
CSV_FILES = FileExtractor(read_csv, CSV_FIELDS)
JSON_LINES_FILES = FileExtractor(read_json_lines, RAW_ORDER_SCHEMA)
FIXED_WIDTH_FILES = FileExtractor(read_fixed_width, FIXED_WIDTHS)

NO_PAYLOAD = "no payload"
VALID_PAYLOAD = "sound payload"

# Schema of the validated order fields. Validation reduces line items to their amounts.
VALID_ORDER = StructType(
    [
        StructField("order_id", LongType(), nullable=False),
        StructField("total", DecimalType(18, 2), nullable=False),
        StructField("last_seen", TimestampNTZType(), nullable=False),
        StructField("line_items", ArrayType(DecimalType(18, 2))),
    ]
)
_FIELD_PARSERS = {
    "order_id": IDENTIFIER.parse,
    "total": MONEY.parse,
    "last_seen": TIMESTAMP.parse,
    "line_items": lambda items: MONEY.parse_all(items["amount"]),
}


def validate_fields(
    records: DataFrame, field_names: Sequence[str] = HEADER_FIELDS
) -> DataFrame:
    """Strictly validate the given order fields, without trimming, rounding or repairing values."""
    schema = StructType([VALID_ORDER[name] for name in field_names])
    return validate(
        records, schema, {name: _FIELD_PARSERS[name] for name in field_names}
    )


def judge_orders(records: DataFrame) -> DataFrame:
    """Validate raw orders and normalize their status.

    If the input has a ``line_items`` column, each order must have at least one line item and the
    amounts must sum to its total.
    """
    has_line_items = "line_items" in records.columns
    validated_df = validate_fields(
        records, VALID_ORDER.names if has_line_items else HEADER_FIELDS
    )
    cleaned_df = transform(validated_df, {"status": clean_code(field("status"))})
    return (
        reconcile_totals(cleaned_df, "total", "line_items", scale=2)
        if has_line_items
        else cleaned_df
    )


def to_feed_records(feed_df: DataFrame) -> DataFrame:
    """Convert order feed rows to raw records."""
    return as_raw_records(feed_df, ORDER_FEED.cursor, FEED_FIELDS)


def read_feed_with_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the feed with line items pruned to ``amount``, the only item field the validation rules use."""
    feed_df = read_table(spark, data_dir, "order_feed", spread=True)
    return feed_df.withColumn("line_items", expr("arrays_zip(line_items.amount)"))


def read_valid_orders(
    spark: SparkSession, data_dir: str, field_names: Sequence[str] = HEADER_FIELDS
) -> DataFrame:
    """Read the feed, parse the given fields to their types and return the rows that pass validation."""
    return healthy(
        validate_fields(read_table(spark, data_dir, "order_feed"), field_names)
    )


def with_order_key(orders_df: DataFrame) -> DataFrame:
    """Add the ``record_key`` idempotency key to typed orders."""
    return idempotency_key(orders_df, ORDER_KEY, name=RECORD_KEY)


def with_payload_shape(entries_df: DataFrame) -> DataFrame:
    """Revalidate each dead-letter payload against the current rules and summarize the result in ``payload_shape``."""
    shape_expr = f"""CASE WHEN {ERROR}.stage = 'extract' THEN '{NO_PAYLOAD}'
                     WHEN {ERROR}.stage = 'decode' THEN 'corrupt payload'
                     WHEN {ERROR} IS NOT NULL THEN {ERROR}.message
                     WHEN total < 0 THEN 'negative total'
                     ELSE '{VALID_PAYLOAD}' END AS payload_shape"""
    return judge_orders(entries_to_records(entries_df, RAW_ORDER_SCHEMA)).selectExpr(
        f"{ENTRY}.*", shape_expr
    )


def get_latest_lines(lines_df: DataFrame) -> DataFrame:
    """Return the latest version of each order line, excluding rows with a null key column."""
    return latest_per_key(
        lines_df.filter("order_id IS NOT NULL AND line_no IS NOT NULL"),
        LINE_KEY,
        LINE_VERSION,
    )


def build_order_spec(
    destination: Destination,
    outputs: Outputs,
    columns: Sequence[str] = STORED_FIELDS,
    tie_break: Sequence[str] = (POSITION,),
    stages: Stages = judge_orders,
) -> IngestSpec:
    """Build an ingest spec that keeps the latest record per order, by ``last_seen`` and then ``tie_break``."""
    return IngestSpec(
        stages=stages,
        columns=columns,
        key_fields=ORDER_KEY,
        order_by=("last_seen", *tie_break),
        destination=destination,
        dead_letters=outputs.dead_letters,
        checkpoints=outputs.checkpoints,
    )
