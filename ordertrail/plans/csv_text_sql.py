"""Reference SQL (DuckDB) for the CSV text jobs of ``plans.csv_text``."""

from __future__ import annotations

from ordertrail.plans.export_sql import ORDER_LINES_EXPORT_SQL


def field(expr: str) -> str:
    """One CSV field: empty for null, quoted when it holds , " CR LF or edge spaces."""
    return (
        f"COALESCE(CASE WHEN regexp_matches(CAST({expr} AS VARCHAR), '[,\"\\r\\n]') "
        f"OR CAST({expr} AS VARCHAR) LIKE ' %' OR CAST({expr} AS VARCHAR) LIKE '% ' "
        f"THEN '\"' || replace(CAST({expr} AS VARCHAR), '\"', '\"\"') || '\"' "
        f"ELSE CAST({expr} AS VARCHAR) END, '')"
    )


def ts(expr: str) -> str:
    return field(f"strftime({expr}, '%Y-%m-%dT%H:%M:%S')")


EXPORT_ORDER_LINES_CSV_SQL = f"""
SELECT CAST(1 AS BIGINT) AS line_no,
       'order_id,date,channel,seller,external_id,sku,qty,revenue,cost,margin,status' AS line
UNION ALL
SELECT CAST(1 + ROW_NUMBER() OVER (ORDER BY date DESC, external_id, sku, order_id, qty, revenue, cost)
            AS BIGINT),
       concat_ws(',', {field('order_id')}, {ts('date')}, {field('channel')}, {field('seller')},
                 {field('external_id')}, {field('sku')}, {field('qty')}, {field('revenue')},
                 {field('cost')}, {field('margin')}, {field('status')})
FROM ({ORDER_LINES_EXPORT_SQL})
"""

ORDER_RECORDS_CSV_SQL = f"""
SELECT CAST(0 AS BIGINT) AS line_no,
       'id,external_id,date,channel,seller_id,status,updated_at,delivered_at' AS line
UNION ALL
SELECT id, concat_ws(',', {field('id')}, {field('external_id')}, {ts('date')}, {field('channel')},
                     {field('seller_id')}, {field('status')}, {ts('updated_at')}, {ts('delivered_at')})
FROM order_records
"""

ORDER_ITEMS_CSV_SQL = f"""
SELECT 'order_id,sku,qty,revenue,cost' AS line
UNION ALL
SELECT concat_ws(',', {field('order_id')}, {field('sku')}, {field('qty')}, {field('revenue')}, {field('cost')})
FROM order_items
"""
