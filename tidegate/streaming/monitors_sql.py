"""DuckDB reference queries for the expected output of the jobs in ``monitors``."""

from tidegate.plans.orders_sql import CLASSIFIED_ENTRIES, VALIDATED_FEED

FAILURE_RATES_SQL = f"""
SELECT source_name, time_bucket(INTERVAL 6 HOUR, extracted_at) - to_hours(earlier) AS window_start,
       count(*) AS extracted, count(*) FILTER (failure = 'ValidationError') AS validation_errors,
       count(*) FILTER (failure = 'TransformError') AS transform_errors,
       count(failure) >= 5 AND 4 * count(failure) > count(*) AS alert
FROM (SELECT *, unnest([0, 6, 12, 18]) AS earlier FROM ({VALIDATED_FEED})) GROUP BY ALL"""

FAILURE_BURSTS_SQL = f"""
WITH marked AS (
    SELECT *, failed_at - lag(failed_at) OVER (PARTITION BY source_name ORDER BY failed_at) AS pause
    FROM ({CLASSIFIED_ENTRIES}) WHERE failure_class = 'transient'),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 SECOND)
              OVER (PARTITION BY source_name ORDER BY failed_at) AS burst
    FROM marked),
weighed AS (SELECT *, count(*) OVER (PARTITION BY source_name, burst, error_type) AS alike FROM numbered)
SELECT source_name, min(failed_at) AS started_at, max(failed_at) AS ended_at, count(*) AS failures,
       first(error_type ORDER BY alike DESC, error_type) AS main_error_type
FROM weighed GROUP BY source_name, burst HAVING count(*) >= 5"""
