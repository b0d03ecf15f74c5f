"""DuckDB reference queries for the expected output of the ``drills`` jobs."""

from tidegate.plans.orders_sql import (
    LATEST_FEED_ORDERS,
    VALIDATED_FEED,
    ORDER_KEY,
    parse_id_sql,
    latest,
)

WEEKLY_LEDGER = f"""
WITH feed AS (SELECT *, CAST(date_trunc('week', extracted_at) AS DATE) AS week_start FROM ({VALIDATED_FEED})),
offers AS (
    SELECT week_start, max(last_seen) AS offered,
           max(max(last_seen)) OVER (PARTITION BY order_id ORDER BY week_start
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS met
    FROM feed WHERE failure IS NULL GROUP BY week_start, order_id),
weeks AS (
    SELECT week_start, count(*) AS extracted, count(failure) AS dead_lettered,
           (SELECT count(*) FROM offers WHERE week_start = feed.week_start AND met IS NULL) AS inserted,
           (SELECT count(*) FROM offers WHERE week_start = feed.week_start AND met <= offered) AS updated
    FROM feed GROUP BY week_start)
SELECT *, extracted - dead_lettered - inserted - updated AS superseded,
       CAST(sum(inserted) OVER (ORDER BY week_start) AS BIGINT) AS destination_rows
FROM weeks"""

ORDERS_AFTER_OUTAGE = f"""
SELECT order_id, {ORDER_KEY} AS record_key, record_id, total, last_seen, isodow(extracted_at) > 5 AS replayed
FROM ({LATEST_FEED_ORDERS})"""

ORDERS_AFTER_ALL_WRITERS = f"""
WITH rivals AS (SELECT order_id, status, total, last_seen, stage_id FROM load_batches
                UNION ALL SELECT order_id, status, total, last_seen, NULL FROM order_store)
{latest("rivals", "order_id", "last_seen DESC, stage_id DESC NULLS LAST")}"""

ORDERS_AFTER_DATABASE_REPLAY = f"""
WITH rivals AS (
    SELECT order_id, customer_ref, status, total, last_seen, notes.note, source_name, record_id,
           starts_with(source_name, 'app_') AS replayed
    FROM ({VALIDATED_FEED})
    JOIN (SELECT DISTINCT record_id, note FROM order_feed) AS notes USING (record_id)
    JOIN feed_sources USING (source_name)
    LEFT JOIN saved_checkpoints USING (source_name)
    WHERE failure IS NULL AND extractor = 'orders' AND coalesce(record_id > {parse_id_sql("saved_value")}, true)
    UNION ALL
    SELECT *, NULL, NULL, NULL, false FROM order_store)
{latest("rivals", "order_id", "last_seen DESC, record_id DESC NULLS LAST")}"""

LOADER_RECEIPTS = """
WITH batches AS (
    SELECT batch_id, count(*) AS received, count(*) FILTER (total < 0) AS busy, count(*) FILTER (total <> 0) AS kept,
           CASE WHEN busy >= 3 THEN 'LoadError' WHEN count(status) < count(*) THEN 'RefusedBatchError' END AS error_type
    FROM load_batches GROUP BY batch_id)
SELECT batch_id, received, CAST(least(busy + 1, 3) AS INT) AS attempts,
       IF(error_type IS NULL, kept, 0) AS written, IF(error_type IS NULL, 0, received) AS queued, error_type,
       CASE error_type WHEN 'LoadError' THEN 'transient' WHEN 'RefusedBatchError' THEN 'permanent' END AS failure_class
FROM batches"""
