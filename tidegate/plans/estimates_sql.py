"""DuckDB reference queries for the exact results that the ``estimates`` jobs approximate."""

from tidegate.plans.orders_sql import parse_id_sql, parse_timestamp_sql

EXACT_DISTINCT_ORDERS = f"""
SELECT source_name, CAST(date_trunc('week', extracted_at) AS DATE) AS week_start, count(*) AS deliveries,
       count(DISTINCT id) AS orders
FROM (SELECT *, {parse_id_sql("order_id")} AS id FROM order_feed) WHERE id IS NOT NULL
GROUP BY ROLLUP (source_name, week_start)"""

EXACT_LAGS = f"""
SELECT source_name, list(CAST(floor((epoch_us(extracted_at) - epoch_us(seen)) / 1e6) AS BIGINT)) AS lags
FROM (SELECT *, {parse_timestamp_sql("last_seen")} AS seen FROM order_feed) WHERE seen IS NOT NULL GROUP BY source_name"""
