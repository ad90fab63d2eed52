-- Every delivery's state, built from the whole feed up to it, compared with the one before.
WITH ends(delivery, until) AS (
  VALUES (0, TIMESTAMP '2012-05-31 12:00:00'), (1, TIMESTAMP '2013-01-31 12:00:00'), (2, TIMESTAMP '2013-09-30 12:00:00'),
         (3, TIMESTAMP '2014-07-01 12:00:00'), (4, TIMESTAMP '9999-12-31 00:00:00')),
orders AS (
  SELECT e.delivery, h.* FROM ends e JOIN order_header h ON h.modified_date <= e.until
  QUALIFY row_number() OVER (PARTITION BY e.delivery, h.sales_order_id ORDER BY h.revision_number DESC) = 1),
lines AS (
  SELECT e.delivery, l.* FROM ends e JOIN order_detail l ON l.modified_date <= e.until
  QUALIFY row_number() OVER (PARTITION BY e.delivery, l.sales_order_detail_id ORDER BY l.modified_date) = 1),
state AS (
  SELECT l.delivery, l.sales_order_detail_id AS line, o.revision_number AS revision, l.line_total,
         CAST(date_trunc('month', o.order_date) AS DATE) AS month
  FROM lines l JOIN orders o USING (delivery, sales_order_id)),
steps AS (
  SELECT coalesce(n.delivery, p.delivery + 1) AS delivery, n.line IS NULL AS gone, p.line IS NULL AS came,
         p.month AS old_month, n.month AS new_month
  FROM state n FULL OUTER JOIN state p ON p.line = n.line AND p.delivery = n.delivery - 1
  WHERE coalesce(n.delivery, p.delivery + 1) <= 4 AND (n.revision IS DISTINCT FROM p.revision)),
touched AS (
  SELECT delivery, new_month AS month FROM steps WHERE NOT gone
  UNION SELECT delivery, old_month FROM steps WHERE NOT came)
SELECT CAST(t.delivery AS INTEGER) AS delivery, t.month AS order_month, count(s.line) AS lines,
       CAST(coalesce(sum(s.line_total), 0) AS DECIMAL(38,6)) AS line_total
FROM touched t LEFT JOIN state s ON s.delivery = t.delivery AND s.month IS NOT DISTINCT FROM t.month
GROUP BY ALL
