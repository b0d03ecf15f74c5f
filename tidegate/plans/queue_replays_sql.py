"""DuckDB reference queries for the expected output of the ``queue_replays`` jobs."""

from tidegate.plans.orders_sql import (
    VALIDATED_FEED,
    OPEN_ENTRIES,
    ORDER_KEY,
    family,
    validate_orders_sql,
    latest,
    payload_orders_sql,
)

_RETRYABLE = f"{OPEN_ENTRIES} AND failure_class = 'transient' AND attempts < 3"
_DUE = f"""{_RETRYABLE}
AND failed_at + to_seconds(pow(2, attempts - 1)) <= (SELECT max(failed_at) FROM dead_letters)"""
_PAYLOAD_ERROR_TYPE = "CASE WHEN payload IS NULL THEN 'ExtractionError' WHEN object IS NULL THEN 'DecodingError' END"

FEED_FAILURES = f"""
SELECT record_id AS position, failure AS error_type FROM ({VALIDATED_FEED}) WHERE failure IS NOT NULL"""

REPLAY_OUTCOMES = f"""
WITH tried AS (SELECT *, coalesce({_PAYLOAD_ERROR_TYPE}, failure) AS new_error FROM ({validate_orders_sql(payload_orders_sql(_DUE))})),
loaded AS (
    SELECT dlq_id FROM ({latest("tried WHERE new_error IS NULL", "order_id", "last_seen DESC, dlq_id DESC")}) best
    LEFT JOIN order_store store USING (order_id) WHERE coalesce(store.last_seen <= best.last_seen, true))
SELECT dlq_id,
       coalesce(new_error, CASE WHEN dlq_id IN (FROM loaded) THEN 'loaded' ELSE 'superseded' END) AS outcome,
       CASE WHEN new_error IS NULL THEN attempts ELSE attempts + 1 END AS attempts,
       CASE WHEN new_error IS NULL THEN {ORDER_KEY} END AS record_key
FROM tried"""

CORRECTED_ORDERS = f"""
WITH rivals AS (
    SELECT order_id, status, total, last_seen, dlq_id
    FROM ({validate_orders_sql(payload_orders_sql(OPEN_ENTRIES, "corrected_payload"))}) WHERE failure IS NULL
    UNION ALL SELECT order_id, status, total, last_seen, NULL FROM order_store)
{latest("rivals", "order_id", "last_seen DESC, dlq_id DESC NULLS LAST")}"""

_INVALID = f"{OPEN_ENTRIES} AND error_type IN (SELECT error_type FROM ({family('ValidationError')}))"
_REPAIRED_ORDERS = f"""
SELECT * REPLACE (regexp_replace(order_id, '^ORD-', '') AS order_id, replace(total, ',', '.') AS total,
                  [replace(amount, ',', '.') FOR amount IN amounts] AS amounts)
FROM ({payload_orders_sql(_INVALID)})"""

OUTCOMES_UNDER_RELAXED_RULES = f"""
SELECT dlq_id, CASE WHEN object IS NULL THEN 'DecodingError' ELSE coalesce(failure, 'recovered') END AS outcome,
       CASE WHEN failure IS NULL THEN order_id END AS order_id, CASE WHEN failure IS NULL THEN total END AS total
FROM ({validate_orders_sql(_REPAIRED_ORDERS)})"""

FINAL_RETRY_OUTCOMES = f"""
WITH tried AS (
    SELECT *, coalesce({_PAYLOAD_ERROR_TYPE},
                       CASE WHEN total IS NULL THEN 'ValidationError' WHEN total < 0 THEN 'LoadError' END
              ) AS new_error,
           CASE WHEN new_error IS NULL THEN 'recovered'
                WHEN new_error IN ('DecodingError', 'ValidationError') THEN 'permanent'
                ELSE 'exhausted' END AS state,
           CASE state WHEN 'recovered' THEN attempts WHEN 'permanent' THEN attempts + 1 ELSE 3 END AS used
    FROM ({validate_orders_sql(payload_orders_sql(f"{_RETRYABLE} AND attempts > 0"))}))
SELECT dlq_id, state, greatest(used - attempts, 1) AS tries, used AS attempts,
       coalesce(new_error, error_type) AS error_type,
       failed_at + to_seconds(pow(2, used - 1) - pow(2, tried.attempts - 1)) AS failed_at
FROM tried"""
