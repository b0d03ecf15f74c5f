"""DuckDB reference queries for the expected output of the ``queue_reports`` jobs."""

from tidegate.plans.orders_sql import (
    CLASSIFIED_ENTRIES,
    OPEN_ENTRIES,
    validate_orders_sql,
    payload_orders_sql,
)

FAILURE_CLASSES = f"""
SELECT dlq_id, error_type, failure_class, hops, failure_class = 'transient' AS auto_retry
FROM ({CLASSIFIED_ENTRIES})"""

RETRY_SCHEDULE = f"""
WITH timed AS (
    SELECT *, CASE WHEN attempts < 3 THEN failed_at + to_seconds(greatest(attempts, 1)) END AS due_at
    FROM ({OPEN_ENTRIES}) WHERE failure_class = 'transient')
SELECT dlq_id, source_name,
       CASE WHEN attempts >= 3 THEN 'exhausted'
            WHEN due_at <= (SELECT max(failed_at) FROM dead_letters) THEN 'due' ELSE 'waiting' END AS state,
       greatest(3 - greatest(attempts, 1), 0) AS attempts_left, due_at
FROM timed"""

TRIAGE_GROUPS = f"""
SELECT source_name, error_type,
       regexp_replace(regexp_replace(split_part(coalesce(error_message, ''), chr(10), 1),
                                     '''[^'']*''', '?', 'g'), '[0-9]+', '#', 'g') AS message_pattern,
       count(*) AS entries, count(DISTINCT run_id) AS runs, min(failed_at) AS first_failed_at,
       max(failed_at) AS last_failed_at, min(dlq_id) AS example_dlq_id
FROM ({OPEN_ENTRIES}) WHERE failure_class <> 'transient' OR attempts >= 3 GROUP BY ALL"""

DAILY_BACKLOG = """
WITH spans AS (
    SELECT DISTINCT dlq_id, source_name, CAST(failed_at AS DATE) AS opens,
           CASE WHEN resolved_at IS NOT NULL THEN CAST(greatest(resolved_at, failed_at) AS DATE) END AS closes
    FROM dead_letters),
busy_days AS (SELECT source_name, opens AS on_date FROM spans UNION SELECT source_name, closes FROM spans)
SELECT source_name, on_date, count(*) FILTER (opens = on_date) AS opened,
       count(*) FILTER (closes = on_date) AS closed,
       count(*) FILTER (opens <= on_date AND coalesce(closes > on_date, true)) AS backlog
FROM busy_days JOIN spans USING (source_name) WHERE on_date IS NOT NULL GROUP BY ALL"""

INSPECTION_SAMPLE = f"""
SELECT dlq_id, source_name, error_type,
       CAST(row_number() OVER (kin ORDER BY sha256(CAST(dlq_id AS VARCHAR))) AS INTEGER) AS pick_no,
       count(*) OVER kin AS group_size, payload
FROM ({OPEN_ENTRIES}) WINDOW kin AS (PARTITION BY source_name, error_type) QUALIFY pick_no <= 5"""

OBSOLETE_ENTRIES = f"""
SELECT dlq_id, order_id, entry.last_seen AS payload_seen, store.last_seen AS store_seen,
       CASE WHEN store_seen = payload_seen THEN 'same_version' ELSE 'newer_stored' END AS reason
FROM ({validate_orders_sql(payload_orders_sql(OPEN_ENTRIES))}) entry JOIN order_store store USING (order_id)
WHERE store.last_seen >= entry.last_seen"""

COMPACTED_AREAS = """
SELECT CASE WHEN resolved_at IS NULL THEN 'open' ELSE 'archive' END AS area, source_name, count(*) AS entries,
       CAST(sum(copies - 1) AS BIGINT) AS copies_dropped,
       CAST(sum(coalesce(strlen(payload), 0)) AS BIGINT) AS payload_bytes, min(failed_at) AS oldest_failed_at
FROM (SELECT dlq_id, source_name, payload, failed_at, resolved_at, count(*) AS copies
      FROM dead_letters GROUP BY ALL)
GROUP BY ALL"""
