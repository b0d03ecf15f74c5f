"""DuckDB reference queries for the expected output of the ``resumption`` jobs."""

from tidegate.plans.orders_sql import parse_id_sql, parse_timestamp_sql, latest

_TIME_CHECKPOINTS = f"SELECT source_name, {parse_timestamp_sql('saved_value')} AS saved FROM saved_checkpoints"
_SAVED_VALUE_WITHOUT_FRACTION = r"regexp_replace(saved_value, '\.[0-9]{1,6}$', '')"
_PRECISE_CHECKPOINTS = f"""
SELECT source_name, IF({parse_timestamp_sql(_SAVED_VALUE_WITHOUT_FRACTION)} IS NULL, NULL, TRY_CAST(saved_value AS TIMESTAMP)) AS saved
FROM saved_checkpoints"""

PENDING_RECORDS = f"""
SELECT record_id, source_name, extracted_at, order_id,
       max(record_id) OVER (PARTITION BY source_name) AS next_checkpoint
FROM order_feed LEFT JOIN saved_checkpoints USING (source_name)
WHERE coalesce(record_id > {parse_id_sql("saved_value")}, true)"""

CHANGED_RECORDS = f"""
SELECT loose_id, source_name, changed_at,
       CASE WHEN changed_at IS NULL THEN 'no_cursor'
            WHEN saved IS NULL OR changed_at > saved THEN 'new'
            WHEN changed_at > saved - INTERVAL 1 HOUR THEN 'overlap' END AS verdict,
       greatest(saved, max(changed_at) OVER (PARTITION BY source_name)) AS next_checkpoint
FROM loose_records LEFT JOIN ({_TIME_CHECKPOINTS}) USING (source_name)
QUALIFY verdict IS NOT NULL"""

PENDING_FILES = f"""
WITH pending AS (SELECT * FROM landed_files LEFT JOIN ({_PRECISE_CHECKPOINTS}) USING (source_name)
                 WHERE saved IS NULL OR modified_at > saved),
picked AS (SELECT *, min(modified_at) FILTER (file_bytes IS NULL) OVER (PARTITION BY source_name) AS first_gap
           FROM ({latest("pending", "source_name, file_path", "modified_at DESC, file_id DESC")}))
SELECT file_id, source_name, file_path, modified_at,
       CASE WHEN file_bytes IS NULL THEN 'retry' ELSE 'read' END AS action,
       octet_length(file_bytes) AS byte_count,
       coalesce(max(modified_at) FILTER (first_gap IS NULL OR modified_at < first_gap)
                OVER (PARTITION BY source_name), saved) AS next_checkpoint
FROM picked"""

SOURCE_BACKLOG = f"""
SELECT source_name, saved_position, max(record_id) AS head_position,
       count(DISTINCT record_id) FILTER (coalesce(record_id > saved_position, true)) AS pending,
       min(extracted_at) FILTER (coalesce(record_id > saved_position, true)) AS oldest_pending_at,
       CASE WHEN saved_value IS NULL THEN 'no_checkpoint' WHEN saved_position IS NULL THEN 'unusable'
            WHEN saved_position < head_position THEN 'behind'
            WHEN saved_position = head_position THEN 'current' ELSE 'ahead' END AS state
FROM order_feed
LEFT JOIN (SELECT *, {parse_id_sql("saved_value")} AS saved_position FROM saved_checkpoints) USING (source_name)
GROUP BY source_name, saved_value, saved_position"""
