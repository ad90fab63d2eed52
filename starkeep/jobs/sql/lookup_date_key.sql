-- Day serial of each online line's order day within the 2011-05-31..2014-06-30 calendar.
WITH k AS (SELECT max(extract_no) AS k FROM product_extract),
t AS (SELECT max(extracted_at) AS load_time FROM product_extract WHERE extract_no = (SELECT k FROM k)),
hdr AS (
  SELECT * FROM order_header WHERE modified_date <= (SELECT load_time FROM t)
  QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1),
dtl AS (
  SELECT * FROM order_detail WHERE modified_date <= (SELECT load_time FROM t)
  QUALIFY row_number() OVER (PARTITION BY sales_order_detail_id ORDER BY modified_date) = 1)
SELECT d.sales_order_detail_id, h.order_date,
       CASE WHEN CAST(h.order_date AS DATE) BETWEEN DATE '2011-05-31' AND DATE '2014-06-30'
            THEN CAST(date_diff('day', DATE '2011-05-31', CAST(h.order_date AS DATE)) + 1 AS INTEGER) END AS date_id
FROM dtl d JOIN hdr h USING (sales_order_id)
WHERE h.online_order_flag
  AND h.customer_id IN (SELECT customer_id FROM customer_extract WHERE extract_no = (SELECT k FROM k))
  AND d.product_id IN (SELECT product_id FROM product_extract WHERE extract_no = (SELECT k FROM k))
