"""DuckDB reference query for the expected output of the job in ``reconciliation``."""

from tidegate.plans.orders_sql import LINE_SUMS, latest

RECONCILIATION_RESULTS_SQL = f"""
SELECT order_id, total, coalesce(lines, 0) AS line_count, line_sum,
       CASE WHEN lines IS NULL THEN 'waiting' WHEN line_sum = total THEN 'match' ELSE 'mismatch' END AS verdict
FROM ({latest("load_batches", "order_id", "last_seen DESC, stage_id DESC")})
LEFT JOIN ({LINE_SUMS}) USING (order_id)"""
