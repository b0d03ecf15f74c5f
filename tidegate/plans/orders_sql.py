"""Shared SQL fragments for the order jobs' DuckDB reference queries.

The ``*_sql`` modules define each job's expected output in straightforward SQL that is not tuned for scale.
They are used only by the tests, which compare each job's output with its reference query.
"""

from __future__ import annotations


def parse_id_sql(expr: str) -> str:
    """Return SQL that parses a string expression as an identifier, or null if invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '[0-9]{{1,18}}') THEN TRY_CAST({expr} AS BIGINT) END"


def parse_money_sql(expr: str) -> str:
    """Return SQL that parses a string expression as a monetary amount, or null if invalid."""
    pattern = r"-?[0-9]{1,12}(\.[0-9]{1,2})?"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN TRY_CAST({expr} AS DECIMAL(18,2)) END"


def parse_timestamp_sql(expr: str) -> str:
    """Return SQL that parses a string expression as a timestamp, or null if invalid."""
    pattern = "[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    is_valid_format = f"regexp_full_match({expr}, '{pattern}') AND {expr} >= '0001'"
    return f"CASE WHEN {is_valid_format} THEN TRY_CAST({expr} AS TIMESTAMP) END"


def parse_json_object_sql(expr: str) -> str:
    """Return SQL that evaluates to ``expr`` if it is a valid JSON object, or null otherwise."""
    return f"CASE WHEN json_valid({expr}) AND regexp_matches({expr}, '^\\s*\\{{') THEN {expr} END"


def validate_orders_sql(orders_query: str) -> str:
    """Build a query that parses raw orders and adds ``failure``. Line items must be provided as ``amounts``."""
    return f"""
    SELECT *, CASE WHEN order_id IS NULL OR total IS NULL OR last_seen IS NULL
                        OR list_count(amounts) < len(amounts) THEN 'ValidationError'
                   WHEN coalesce(len(amounts), 0) = 0 OR list_sum(amounts) <> total THEN 'TransformError'
              END AS failure
    FROM (SELECT * REPLACE ({parse_id_sql("order_id")} AS order_id,
                            {parse_money_sql("total")} AS total,
                            {parse_timestamp_sql("last_seen")} AS last_seen,
                            upper(trim(status, ' ')) AS status,
                            [{parse_money_sql("amount")} FOR amount IN amounts] AS amounts)
          FROM ({orders_query}))"""


def payload_orders_sql(entries_query: str, column: str = "payload") -> str:
    """Build a query that adds the JSON ``object`` in ``column`` and its raw order fields to dead-letter entries."""
    field_names = ("order_id", "customer_ref", "status", "total", "last_seen")
    field_exprs = ", ".join(f"object ->> '{name}' AS {name}" for name in field_names)
    return f"""
    SELECT *, {field_exprs},
           [json_extract_string(item, 'amount') FOR item IN json_extract(object, '$.line_items[*]')] AS amounts
    FROM (SELECT *, {parse_json_object_sql(column)} AS object FROM ({entries_query}))"""


def latest(relation: str, keys: str, order_by: str) -> str:
    """Build a query that returns the first row per key, ordered by ``order_by``."""
    return f"SELECT * FROM {relation} QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY {order_by}) = 1"


def family(ancestor: str) -> str:
    """Build a recursive query for the error type ``ancestor`` and its descendants, with their depth as ``hops``."""
    return f"""
    WITH RECURSIVE below AS (
        SELECT '{ancestor}' AS error_type, 0 AS hops
        UNION ALL
        SELECT child.error_type, hops + 1 FROM error_types child JOIN below ON parent_type = below.error_type
        WHERE child.error_type <> '{ancestor}')
    SELECT * FROM below"""


ORDER_KEY = "sha256(CAST(order_id AS VARCHAR))"

VALIDATED_FEED = validate_orders_sql(
    "SELECT DISTINCT *, [item.amount FOR item IN line_items] AS amounts FROM order_feed"
)
PARSEABLE_FEED = f"""
SELECT * FROM ({VALIDATED_FEED}) WHERE order_id IS NOT NULL AND total IS NOT NULL AND last_seen IS NOT NULL"""
LATEST_FEED_ORDERS = latest(
    f"({VALIDATED_FEED}) WHERE failure IS NULL",
    "order_id",
    "last_seen DESC, record_id DESC",
)
RESUMED_FEED = f"""
SELECT feed.* FROM ({VALIDATED_FEED}) feed LEFT JOIN saved_checkpoints USING (source_name)
WHERE coalesce(record_id > {parse_id_sql("saved_value")}, true)"""

LATEST_LINES = latest(
    "order_lines WHERE order_id IS NOT NULL AND line_no IS NOT NULL",
    "order_id, line_no",
    "extracted_at DESC, line_id DESC",
)
LINE_SUMS = f"""
SELECT order_id, count(*) AS lines, CASE WHEN count(amount) = count(*) THEN sum(amount) END AS line_sum
FROM ({LATEST_LINES}) GROUP BY order_id"""

CLASSIFIED_ENTRIES = f"""
SELECT entry.*, coalesce(passing.hops, lasting.hops) AS hops,
       CASE WHEN passing.hops IS NOT NULL THEN 'transient'
            WHEN lasting.hops IS NOT NULL THEN 'permanent' ELSE 'unclassified' END AS failure_class
FROM (SELECT DISTINCT * FROM dead_letters) entry
LEFT JOIN ({family("TransientError")}) passing USING (error_type)
LEFT JOIN ({family("PermanentError")}) lasting USING (error_type)"""
OPEN_ENTRIES = f"SELECT * FROM ({CLASSIFIED_ENTRIES}) WHERE resolved_at IS NULL"
