"""DuckDB reference queries for the jobs in ``order_versions``."""

from tidegate.plans.orders_sql import (
    LATEST_LINES,
    LATEST_FEED_ORDERS,
    ORDER_KEY,
    PARSEABLE_FEED,
    latest,
)

RECORD_OUTCOMES = f"""
WITH ranked AS (
    SELECT record_id, {ORDER_KEY} AS record_key,
           first(record_id) OVER (PARTITION BY order_id ORDER BY last_seen DESC, record_id DESC) AS winner
    FROM ({PARSEABLE_FEED}))
SELECT record_id, record_key,
       CASE WHEN winner IS NULL THEN 'rejected' WHEN winner = record_id THEN 'kept'
            ELSE 'duplicate' END AS outcome,
       winner AS kept_record_id
FROM (SELECT DISTINCT record_id FROM order_feed) LEFT JOIN ranked USING (record_id)"""

DEDUPLICATED_LINES = f"""
SELECT line_id, order_id, line_no, sha256(order_id || '|' || line_no) AS record_key, amount,
       CASE WHEN record_key IS NULL THEN 'ValidationError' END AS error_type
FROM (({LATEST_LINES}) UNION ALL SELECT * FROM order_lines WHERE order_id IS NULL OR line_no IS NULL)"""

CONFLICTING_VERSIONS = f"""
WITH versions AS (
    SELECT order_id, last_seen, count(DISTINCT (customer_ref, status, total)) AS variants, count(*) AS records,
           count(DISTINCT source_name) AS sources,
           [CASE WHEN count(DISTINCT [customer_ref]) > 1 THEN 'customer_ref' END,
            CASE WHEN count(DISTINCT [status]) > 1 THEN 'status' END,
            CASE WHEN count(DISTINCT total) > 1 THEN 'total' END] AS names
    FROM ({PARSEABLE_FEED}) GROUP BY order_id, last_seen)
SELECT * EXCLUDE (names), [name FOR name IN names IF name IS NOT NULL] AS differing_fields
FROM versions WHERE variants > 1"""

ORDER_PERIODS = f"""
WITH sightings AS ({latest(f"({PARSEABLE_FEED})", "order_id, last_seen", "record_id DESC")}),
marked AS (
    SELECT *, total IS DISTINCT FROM lag(total) OVER story
              OR status IS DISTINCT FROM lag(status) OVER story AS is_change
    FROM sightings WINDOW story AS (PARTITION BY order_id ORDER BY last_seen)),
numbered AS (
    SELECT *, count(*) FILTER (is_change) OVER (PARTITION BY order_id ORDER BY last_seen) AS version_no
    FROM marked)
SELECT order_id, version_no, status, total, min(last_seen) AS valid_from,
       lead(min(last_seen)) OVER (PARTITION BY order_id ORDER BY version_no) AS valid_to, count(*) AS sightings
FROM numbered GROUP BY order_id, version_no, status, total"""

AUDIT_RESULTS = f"""
SELECT order_id, feed.last_seen AS feed_seen, store.last_seen AS store_seen,
       CASE WHEN store_seen IS NULL THEN 'missing' WHEN feed_seen IS NULL THEN 'unfed'
            WHEN store_seen < feed_seen THEN 'stale' WHEN store_seen > feed_seen THEN 'ahead'
            WHEN feed.total <> store.total OR feed.status IS DISTINCT FROM upper(trim(store.status, ' '))
            THEN 'differs' ELSE 'in_sync' END AS verdict
FROM ({LATEST_FEED_ORDERS}) feed FULL JOIN order_store store USING (order_id)"""
