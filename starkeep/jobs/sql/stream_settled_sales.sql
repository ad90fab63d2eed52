-- Each line with the highest header revision that arrived within 720 hours of it.
WITH lines AS (SELECT DISTINCT * FROM order_detail),
matched AS (
  SELECT l.sales_order_detail_id, l.product_id, l.order_qty, l.line_total, h.revision_number, h.online_order_flag,
         h.customer_id, h.order_date
  FROM lines l
  LEFT JOIN order_header h ON h.sales_order_id = l.sales_order_id
    AND h.modified_date BETWEEN l.modified_date - INTERVAL 720 HOUR AND l.modified_date + INTERVAL 720 HOUR
  QUALIFY row_number() OVER (PARTITION BY l.sales_order_detail_id ORDER BY h.revision_number DESC NULLS LAST) = 1)
SELECT sales_order_detail_id,
       CASE WHEN revision_number IS NULL THEN 'no_order' WHEN online_order_flag THEN 'sale' ELSE 'not_online' END AS outcome,
       customer_id, order_date, product_id, order_qty AS quantity, CAST(line_total AS DECIMAL(20,6)) AS line_total
FROM matched
