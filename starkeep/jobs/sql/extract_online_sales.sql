-- Online lines of the feed at the latest extract time, customer and product in that extract.
WITH k AS (SELECT max(extract_no) AS k FROM product_extract),
t AS (SELECT max(extracted_at) AS load_time FROM product_extract WHERE extract_no = (SELECT k FROM k)),
hdr AS (
  SELECT * FROM order_header WHERE modified_date <= (SELECT load_time FROM t)
  QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1),
dtl AS (
  SELECT * FROM order_detail WHERE modified_date <= (SELECT load_time FROM t)
  QUALIFY row_number() OVER (PARTITION BY sales_order_detail_id ORDER BY modified_date) = 1)
SELECT d.sales_order_detail_id, h.customer_id, d.product_id, h.order_date,
       d.order_qty AS quantity, CAST(d.line_total AS DECIMAL(20,6)) AS line_total
FROM dtl d JOIN hdr h USING (sales_order_id)
WHERE h.online_order_flag
  AND h.customer_id IN (SELECT customer_id FROM customer_extract WHERE extract_no = (SELECT k FROM k))
  AND d.product_id IN (SELECT product_id FROM product_extract WHERE extract_no = (SELECT k FROM k))
