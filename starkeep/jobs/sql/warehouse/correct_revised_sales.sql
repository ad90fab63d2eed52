-- Loaded lines whose order's last revision says otherwise: taken back, and stated anew where it still sells.
WITH last_revision AS (
  SELECT * FROM order_header QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1),
checked AS (
  SELECT f.sales_order_detail_id, f.customer_id, f.product_id, CAST(f.order_date AS DATE) AS order_day, f.quantity, f.line_total,
         h.customer_id AS new_customer, CAST(h.order_date AS DATE) AS new_day,
         coalesce(h.online_order_flag, false) AND coalesce(h.status, 0) <> 6 AS sells
  FROM facts f
  JOIN (SELECT DISTINCT sales_order_detail_id, sales_order_id FROM order_detail) d USING (sales_order_detail_id)
  JOIN last_revision h USING (sales_order_id)),
wrong AS (
  SELECT * FROM checked WHERE NOT sells OR new_customer IS DISTINCT FROM customer_id OR new_day IS DISTINCT FROM order_day)
SELECT sales_order_detail_id, 'reversal' AS kind, customer_id, product_id, order_day,
       CAST(-quantity AS INTEGER) AS quantity, CAST(-line_total AS DECIMAL(20,6)) AS line_total
FROM wrong
UNION ALL
SELECT sales_order_detail_id, 'replacement', new_customer, product_id, new_day, quantity, line_total
FROM wrong
WHERE sells AND new_day BETWEEN DATE '2011-05-31' AND DATE '2014-06-30'
  AND new_customer IN (SELECT customer_id FROM c3 WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00')
