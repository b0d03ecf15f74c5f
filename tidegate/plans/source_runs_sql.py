"""DuckDB reference SQL for the expected output of the jobs in ``source_runs``."""

from tidegate.plans.orders_sql import RESUMED_FEED

SOURCE_RUN_REPORT = f"""
WITH sources AS (
    SELECT source_name, saved_value, coalesce(extractor = 'orders', false) AS is_known
    FROM (SELECT DISTINCT source_name FROM order_feed)
    LEFT JOIN feed_sources USING (source_name) LEFT JOIN saved_checkpoints USING (source_name))
SELECT sources.source_name,
       CASE WHEN is_known THEN 'ok' ELSE 'UnknownExtractorError' END AS outcome,
       count(record_id) AS extracted,
       count(*) FILTER (failure = 'ValidationError') AS validation_errors,
       count(*) FILTER (failure = 'TransformError') AS transform_errors,
       count(DISTINCT order_id) FILTER (failure IS NULL) AS loaded,
       count(record_id) FILTER (failure IS NULL) - loaded AS duplicates,
       coalesce(CAST(max(record_id) AS VARCHAR), saved_value) AS new_checkpoint
FROM sources LEFT JOIN ({RESUMED_FEED}) feed ON is_known AND feed.source_name = sources.source_name
GROUP BY sources.source_name, is_known, saved_value"""
