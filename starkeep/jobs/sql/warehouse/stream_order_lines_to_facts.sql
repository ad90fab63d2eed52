-- Facts of the whole order feed keyed to the open versions after the last extract.
WITH feed AS (
  SELECT d.sales_order_detail_id, h.customer_id, d.product_id, h.order_date, d.order_qty AS quantity,
         CAST(d.line_total AS DECIMAL(20,6)) AS line_total
  FROM (SELECT * FROM order_detail
        QUALIFY row_number() OVER (PARTITION BY sales_order_detail_id ORDER BY modified_date) = 1) d
  JOIN (SELECT * FROM order_header
        QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1) h
    USING (sales_order_id)
  WHERE h.online_order_flag
    AND h.customer_id IN (SELECT customer_id FROM customer_extract WHERE extract_no = 3)
    AND d.product_id IN (SELECT product_id FROM product_extract WHERE extract_no = 3))
SELECT x.sales_order_detail_id, x.customer_id, x.product_id, dp.name AS product_name,
       CAST(date_diff('day', DATE '2011-05-31', CAST(x.order_date AS DATE)) + 1 AS INTEGER) AS date_id,
       x.quantity, x.line_total
FROM feed x
JOIN (SELECT * FROM c3 WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00') dc ON dc.customer_id = x.customer_id
JOIN (SELECT * FROM p3 WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00') dp ON dp.product_id = x.product_id
WHERE CAST(x.order_date AS DATE) BETWEEN DATE '2011-05-31' AND DATE '2014-06-30'
