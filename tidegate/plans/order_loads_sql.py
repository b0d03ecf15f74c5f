"""DuckDB reference queries for the jobs in ``order_loads``."""

from tidegate.plans.orders_sql import (
    LATEST_FEED_ORDERS,
    ORDER_KEY,
    RESUMED_FEED,
    latest,
)

_VALUES = "customer_ref, status, total, last_seen"

LOADED_ORDERS = f"""
WITH rivals AS (SELECT order_id, {_VALUES}, 1 AS fed FROM ({LATEST_FEED_ORDERS})
                UNION ALL SELECT *, 0 FROM order_store)
SELECT order_id, {ORDER_KEY} AS record_key, {_VALUES}
FROM ({latest("rivals", "order_id", "last_seen DESC, fed DESC")})"""

DATABASE_ORDERS = f"""
WITH rivals AS (SELECT order_id, {_VALUES}, record_id FROM ({RESUMED_FEED}) WHERE failure IS NULL
                UNION ALL SELECT *, NULL FROM order_store)
{latest("rivals", "order_id", "last_seen DESC, record_id DESC NULLS LAST")}"""
