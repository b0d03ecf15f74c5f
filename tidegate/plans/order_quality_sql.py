"""DuckDB reference queries for the jobs in ``order_quality``."""

from tidegate.plans.orders_sql import VALIDATED_FEED, LINE_SUMS, PARSEABLE_FEED

VALIDATED_ORDERS = f"""
SELECT record_id, order_id, total, last_seen,
       [name FOR name IN [CASE WHEN order_id IS NULL THEN 'order_id' END,
                          CASE WHEN total IS NULL THEN 'total' END,
                          CASE WHEN last_seen IS NULL THEN 'last_seen' END,
                          CASE WHEN list_count(amounts) < len(amounts) THEN 'line_items' END]
        IF name IS NOT NULL] AS failing_fields,
       nullif(failure, 'TransformError') AS error_type
FROM ({VALIDATED_FEED})"""

TRANSFORMED_ORDERS = rf"""
SELECT record_id, order_id, nullif(status, '') AS status, CAST(total * 100 AS BIGINT) AS total_cents,
       CAST(last_seen AS DATE) AS seen_on,
       nullif(trim(regexp_replace(note, '[ \t\r\n]+', ' ', 'g'), ' '), '') AS note,
       coalesce(list_sort(list_distinct(
           [upper(trim(item.sku, ' ')) FOR item IN line_items IF trim(item.sku, ' ') <> ''])), []) AS skus,
       CASE WHEN nullif(status, '') IS NULL THEN 'TransformError' END AS error_type
FROM ({PARSEABLE_FEED})"""

BILLED_WEIGHTS = """
SELECT stage_id, order_id,
       CASE WHEN error_type IS NULL THEN CAST(ceil(weight_kg) AS INTEGER) END AS billed_kg, error_type,
       CASE error_type WHEN 'TransformError' THEN 'permanent'
                       WHEN 'RateLookupError' THEN 'transient' END AS failure_class
FROM (SELECT *, CASE WHEN NOT coalesce(weight_kg > 0 AND weight_kg <= 1000, false) THEN 'TransformError'
                     WHEN ship_date IS NULL THEN 'RateLookupError' END AS error_type
      FROM load_batches)"""

RULE_VIOLATIONS = """
WITH checked AS (
    SELECT *, [CASE WHEN regexp_matches(customer_ref, '[^ ]') THEN NULL ELSE 'has_customer' END,
               CASE WHEN status IN ('NEW', 'PAID', 'PACKED', 'SHIPPED', 'DELIVERED', 'CANCELLED') THEN NULL
                    ELSE 'known_status' END,
               CASE WHEN total > 0 THEN NULL ELSE 'positive_total' END] AS names
    FROM load_batches)
SELECT stage_id, order_id, [name FOR name IN names IF name IS NOT NULL] AS broken_rules,
       CASE WHEN list_count(names) > 0 THEN 'TransformError' END AS error_type
FROM checked"""

NESTED_TOTAL_RECONCILIATION = f"""
WITH summed AS (
    SELECT *, CAST(coalesce(len(amounts), 0) AS INTEGER) AS line_count,
           CASE WHEN list_count(amounts) = len(amounts) THEN list_sum(amounts) END AS line_sum
    FROM ({VALIDATED_FEED}))
SELECT record_id, total, line_count, line_sum, total - line_sum AS difference,
       CASE WHEN total IS NULL OR list_count(amounts) < line_count THEN 'unreadable'
            WHEN line_count = 0 THEN 'no_lines' WHEN total = line_sum THEN 'match' ELSE 'mismatch' END AS verdict
FROM summed"""

CHILD_TOTAL_RECONCILIATION = f"""
SELECT order_id, total, coalesce(lines, 0) AS line_count, line_sum, total - line_sum AS difference,
       CASE WHEN total IS NULL THEN 'no_order' WHEN lines IS NULL THEN 'no_lines'
            WHEN total = line_sum THEN 'match' ELSE 'mismatch' END AS verdict
FROM order_store FULL JOIN ({LINE_SUMS}) USING (order_id)"""

FEED_QUALITY = f"""
SELECT source_name, extracted_on, count(*) AS extracted,
       count(*) FILTER (failure = 'ValidationError') AS validation_errors,
       count(*) FILTER (failure = 'TransformError') AS transform_errors,
       count(*) FILTER (failure IS NULL) AS accepted,
       count(DISTINCT order_id) FILTER (failure IS NULL) AS distinct_orders,
       count(failure) / nullif(count(*), 0) AS reject_rate
FROM (SELECT *, CAST(extracted_at AS DATE) AS extracted_on FROM ({VALIDATED_FEED}))
GROUP BY ROLLUP (source_name, extracted_on)"""
