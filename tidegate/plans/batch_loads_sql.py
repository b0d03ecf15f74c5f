"""DuckDB reference queries for the expected output of the ``batch_loads`` jobs."""

from tidegate.plans.orders_sql import LATEST_LINES, latest

_NEWEST_FIRST = "last_seen DESC, stage_id DESC"
_DEDUPLICATED_BATCH_ROWS = latest("load_batches", "batch_id, order_id", _NEWEST_FIRST)

MERGED_ORDERS = f"""
SELECT order_id, customer_ref, status, total, last_seen,
       CASE WHEN order_id IN (SELECT order_id FROM order_store) THEN 'updated' ELSE 'inserted' END AS action
FROM ({latest("load_batches", "order_id", "stage_id DESC")})
UNION ALL SELECT *, 'kept' FROM order_store WHERE order_id NOT IN (SELECT order_id FROM load_batches)"""

BATCH_OUTCOMES = f"""
WITH sent AS (
    SELECT batch_id, offer.last_seen,
           greatest(store.last_seen,
                    max(offer.last_seen) OVER (PARTITION BY order_id ORDER BY batch_id
                                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS met
    FROM ({_DEDUPLICATED_BATCH_ROWS}) offer LEFT JOIN order_store store USING (order_id))
SELECT batch_id, received, received - count(*) AS duplicates, count(*) FILTER (met IS NULL) AS inserted,
       count(*) FILTER (met <= last_seen) AS updated, count(*) FILTER (met > last_seen) AS stale,
       inserted + updated AS written
FROM sent JOIN (SELECT batch_id, count(*) AS received FROM load_batches GROUP BY batch_id) USING (batch_id)
GROUP BY batch_id, received"""

PARTITION_CHANGES = f"""
WITH written AS (
    SELECT offer.* FROM ({latest("load_batches", "order_id", _NEWEST_FIRST)}) offer
    LEFT JOIN order_store store USING (order_id) WHERE coalesce(store.last_seen <= offer.last_seen, true)),
fates AS (
    SELECT last_seen, 'added' AS fate FROM written
    UNION ALL
    SELECT last_seen, CASE WHEN order_id IN (SELECT order_id FROM written) THEN 'removed' ELSE 'stays' END
    FROM order_store)
SELECT CAST(last_seen AS DATE) AS seen_on, count(*) FILTER (fate <> 'added') AS rows_before,
       count(*) FILTER (fate = 'removed') AS rows_removed, count(*) FILTER (fate = 'added') AS rows_added,
       count(*) FILTER (fate <> 'removed') AS rows_after, bool_or(fate <> 'stays') AS touched
FROM fates GROUP BY seen_on"""

LOADED_LINES = f"""
SELECT order_id, line_no, sha256(order_id || '|' || line_no) AS record_key, line_id, sku, quantity, amount
FROM ({LATEST_LINES})"""

ROW_OUTCOMES = f"""
WITH sent AS (SELECT *, min(total) OVER (PARTITION BY batch_id) < 0 AS refused FROM ({_DEDUPLICATED_BATCH_ROWS})),
winners AS ({latest("sent WHERE NOT refused", "order_id", _NEWEST_FIRST)})
SELECT stage_id, batch_id, order_id,
       CASE WHEN refused IS NULL THEN 'duplicate' WHEN refused THEN 'LoadError'
            WHEN stage_id IN (SELECT stage_id FROM winners) THEN 'stored' ELSE 'superseded' END AS outcome
FROM load_batches LEFT JOIN (SELECT stage_id, refused FROM sent) USING (stage_id)"""

LATEST_STAGED_ORDERS = f"""
SELECT order_id, customer_ref, status, total, last_seen, stage_id
FROM ({latest("load_batches", "order_id", _NEWEST_FIRST)})"""
