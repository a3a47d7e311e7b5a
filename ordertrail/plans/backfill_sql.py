"""Reference SQL for the per-request jobs of ``plans.backfill``.

Written for DuckDB over the views ``report_requests``, ``order_records``,
``order_items`` and ``sellers``; each request is expanded explicitly, which
is the plain statement of what the sweep in ``operators.backfill``
computes without the expansion.
"""

from __future__ import annotations

REQUESTS_SQL = """
SELECT DISTINCT request_id, as_of, days FROM report_requests
"""

REQUEST_VALIDATION_SQL = f"""
SELECT request_id, as_of, days,
       days IS NOT NULL AND days >= 0 AS valid,
       CASE WHEN days IS NULL THEN 'missing_days' WHEN days < 0 THEN 'negative_days' END AS reason,
       CASE WHEN days >= 0 THEN CAST(as_of - CAST(days AS INTEGER) AS TIMESTAMP) END AS cutoff
FROM ({REQUESTS_SQL})
"""

VALID_REQUESTS_SQL = f"""
SELECT request_id, CAST(as_of - CAST(days AS INTEGER) AS TIMESTAMP) AS cutoff
FROM ({REQUESTS_SQL}) WHERE days IS NOT NULL AND days >= 0
"""

REQUEST_LINES_SQL = f"""
WITH q AS ({VALID_REQUESTS_SQL}),
ranked AS (
  SELECT q.request_id, r.*,
         ROW_NUMBER() OVER (PARTITION BY q.request_id, r.external_id
           ORDER BY r.delivered_at IS NULL, r.delivered_at DESC, r.updated_at DESC, r.id) AS rn
  FROM q JOIN order_records r ON r.date >= q.cutoff)
SELECT b.request_id, b.id AS order_id, b.date, b.channel, COALESCE(s.name, 'UNKNOWN_SELLER') AS seller,
       b.external_id, i.sku, i.qty, i.revenue, i.cost,
       CAST(i.revenue - i.cost AS DECIMAL(18,2)) AS margin, b.status
FROM ranked b
JOIN order_items i ON b.id = i.order_id
LEFT JOIN sellers s ON b.seller_id = s.id
WHERE b.rn = 1
"""

BACKFILL_ORDER_LINES_SQL = REQUEST_LINES_SQL

REPORT_BACKFILL_SQL = f"""
SELECT request_id, channel, seller,
       CAST(SUM(revenue) AS DECIMAL(28,2)) AS revenue,
       CAST(SUM(cost) AS DECIMAL(28,2)) AS cost,
       CAST(SUM(margin) AS DECIMAL(28,2)) AS margin,
       COUNT(*) AS items_count, COUNT(DISTINCT order_id) AS unique_orders
FROM ({REQUEST_LINES_SQL}) GROUP BY request_id, channel, seller
"""

BACKFILL_CHANNEL_MARGIN_SQL = f"""
SELECT request_id, channel, CAST(SUM(margin) AS DECIMAL(28,2)) AS margin
FROM ({REQUEST_LINES_SQL}) GROUP BY request_id, channel
"""

BACKFILL_EXPORT_SIZE_SQL = f"""
WITH l AS ({REQUEST_LINES_SQL})
SELECT q.request_id, COUNT(l.order_id) AS lines, COUNT(DISTINCT l.order_id) AS orders,
       COUNT(DISTINCT l.external_id) AS keys, COUNT(l.order_id) = 0 AS is_empty
FROM ({VALID_REQUESTS_SQL}) q LEFT JOIN l ON l.request_id = q.request_id
GROUP BY q.request_id
"""

BACKFILL_CHECK_COUNTS_SQL = f"""
WITH l AS ({REQUEST_LINES_SQL}),
q AS ({VALID_REQUESTS_SQL}),
dup AS (SELECT request_id, external_id FROM l GROUP BY request_id, external_id
        HAVING COUNT(DISTINCT order_id) >= 2),
rules(check_name) AS (VALUES ('non_positive_qty'), ('negative_margin'), ('missing_seller'),
                             ('duplicate_external_id'))
SELECT q.request_id, r.check_name,
       (SELECT COUNT(*) FROM l WHERE l.request_id = q.request_id AND CASE r.check_name
          WHEN 'non_positive_qty' THEN l.qty <= 0
          WHEN 'negative_margin' THEN l.margin < 0
          WHEN 'missing_seller' THEN l.seller = 'UNKNOWN_SELLER'
          ELSE EXISTS (SELECT 1 FROM dup d WHERE d.request_id = l.request_id AND d.external_id = l.external_id)
        END) AS violations
FROM q CROSS JOIN rules r
"""

BACKFILL_FUNNEL_SQL = f"""
WITH l AS ({REQUEST_LINES_SQL}),
q AS ({VALID_REQUESTS_SQL}),
stages(step, status) AS (VALUES (1, 'created'), (2, 'paid'), (3, 'prod_started'),
                                (4, 'shipped'), (5, 'delivered')),
counts AS (
  SELECT q.request_id, s.step, s.status,
         (SELECT COUNT(DISTINCT order_id) FROM l WHERE l.request_id = q.request_id AND l.status = s.status) AS n
  FROM q CROSS JOIN stages s),
conv AS (
  SELECT request_id, step, status, n,
         CASE WHEN step = 1 THEN CASE WHEN n > 0 THEN 100.0 ELSE 0.0 END
              WHEN LAG(n) OVER (PARTITION BY request_id ORDER BY step) > 0
                THEN n / LAG(n) OVER (PARTITION BY request_id ORDER BY step) * 100
              ELSE 0.0 END AS step_pct,
         CASE WHEN FIRST_VALUE(n) OVER (PARTITION BY request_id ORDER BY step) > 0
              THEN n / FIRST_VALUE(n) OVER (PARTITION BY request_id ORDER BY step) * 100 END AS total_pct
  FROM counts)
SELECT request_id, CAST(step AS INTEGER) AS step, status, CAST(n AS BIGINT) AS order_count,
       CAST(step_pct AS DOUBLE) AS step_conv_pct, CAST(total_pct AS DOUBLE) AS total_conv_pct,
       printf('%.1f', step_pct) || '%' AS step_conv_label,
       printf('%.1f', total_pct) || '%' AS total_conv_label
FROM conv
"""

REPORT_REQUEST_DIFF_SQL = f"""
WITH pairs AS (
  SELECT request_id, LAG(request_id) OVER (ORDER BY as_of, request_id) AS previous_id
  FROM ({REQUESTS_SQL}) WHERE days >= 0),
sides AS (
  SELECT p.request_id, p.previous_id, r.channel, r.seller, 0 AS previous_margin, r.margin
  FROM pairs p JOIN ({REPORT_BACKFILL_SQL}) r ON r.request_id = p.request_id
  UNION ALL
  SELECT p.request_id, p.previous_id, r.channel, r.seller, r.margin, 0
  FROM pairs p JOIN ({REPORT_BACKFILL_SQL}) r ON r.request_id = p.previous_id)
SELECT request_id, previous_id, channel, seller,
       CAST(SUM(previous_margin) AS DECIMAL(28,2)) AS previous_margin, CAST(SUM(margin) AS DECIMAL(28,2)) AS margin,
       CAST(SUM(margin) - SUM(previous_margin) AS DECIMAL(28,2)) AS margin_change
FROM sides WHERE previous_id IS NOT NULL
GROUP BY ALL HAVING SUM(margin) <> SUM(previous_margin)
"""
