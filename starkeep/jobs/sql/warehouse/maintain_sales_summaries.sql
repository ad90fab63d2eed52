-- Every batch's groups, recounted over all rows stored by then.
WITH last_revision AS (
  SELECT * FROM order_header QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1),
checked AS (
  SELECT f.*, CAST(f.order_date AS DATE) AS old_day, h.customer_id AS new_customer, CAST(h.order_date AS DATE) AS new_day,
         coalesce(h.online_order_flag, false) AND coalesce(h.status, 0) <> 6 AS sells
  FROM facts f
  JOIN (SELECT DISTINCT sales_order_detail_id, sales_order_id FROM order_detail) d USING (sales_order_detail_id)
  JOIN last_revision h USING (sales_order_id)),
wrong AS (
  SELECT * FROM checked WHERE NOT sells OR new_customer IS DISTINCT FROM customer_id OR new_day IS DISTINCT FROM old_day),
stored AS (
  SELECT load_no AS batch, CAST(order_date AS DATE) AS order_day, product_id, 1 AS line, quantity, line_total FROM facts
  UNION ALL SELECT 4, old_day, product_id, -1, -quantity, -line_total FROM wrong
  UNION ALL
  SELECT 4, new_day, product_id, 1, quantity, line_total FROM wrong
  WHERE sells AND new_day BETWEEN DATE '2011-05-31' AND DATE '2014-06-30'
    AND new_customer IN (SELECT customer_id FROM c3 WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00')),
touched AS (SELECT DISTINCT batch, CAST(date_trunc('month', order_day) AS DATE) AS month, product_id FROM stored)
SELECT CAST(t.batch AS INTEGER) AS batch, t.month, t.product_id, CAST(sum(s.line) AS BIGINT) AS lines,
       CAST(sum(s.quantity) AS BIGINT) AS quantity, CAST(sum(s.line_total) AS DECIMAL(38,6)) AS line_total
FROM touched t
JOIN stored s ON s.batch <= t.batch AND s.product_id = t.product_id AND CAST(date_trunc('month', s.order_day) AS DATE) = t.month
GROUP BY ALL
