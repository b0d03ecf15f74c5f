"""DuckDB reference queries for the jobs in ``predictions``, where they can be expressed in SQL."""

from tidegate.plans.orders_sql import CLASSIFIED_ENTRIES

# Baseline for evaluating the model: the historical recovery rate per error type.
RECOVERY_RATES_BY_TYPE = f"""
WITH labelled AS (
    SELECT *, failed_at < DATE '2025-04-14' AS is_past,
           CASE WHEN resolved_at IS NOT NULL THEN true WHEN attempts >= 3 THEN false END AS recovered
    FROM ({CLASSIFIED_ENTRIES}) WHERE failure_class = 'transient')
SELECT dlq_id, recovered, coalesce(avg(recovered::INT) FILTER (is_past) OVER (PARTITION BY error_type),
                                   avg(recovered::INT) FILTER (is_past) OVER ()) AS chance
FROM labelled QUALIFY NOT is_past"""

WEEKDAY_FORECAST = """
WITH records AS (SELECT DISTINCT record_id, source_name, CAST(extracted_at AS DATE) AS on_date FROM order_feed),
calendar AS (
    SELECT CAST(unnest(generate_series(min(on_date), max(on_date), INTERVAL 1 DAY)) AS DATE) AS on_date,
           max(records.on_date) - 14 AS last_trained
    FROM records),
volumes AS (
    SELECT source_name, on_date, on_date <= last_trained AS is_past, count(record_id) AS actual
    FROM (SELECT * FROM calendar, (SELECT DISTINCT source_name FROM records))
    LEFT JOIN records USING (source_name, on_date) GROUP BY ALL),
forecast AS (
    SELECT source_name, on_date, actual,
           coalesce(avg(actual) FILTER (is_past) OVER (PARTITION BY source_name, isodow(on_date)), 0) AS expected
    FROM volumes QUALIFY NOT is_past AND sum(actual) FILTER (is_past) OVER (PARTITION BY source_name) > 0)
SELECT *, abs(actual - expected) > 10 AND abs(actual - expected) > expected / 2 AS unusual FROM forecast"""
