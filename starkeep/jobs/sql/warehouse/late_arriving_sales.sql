-- Online lines in a load's window whose header or line had not arrived by that load's time.
WITH hdr AS (
  SELECT * FROM order_header
  QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1),
first_header AS (SELECT sales_order_id, min(modified_date) AS h_arr FROM order_header GROUP BY 1),
dtl AS (
  SELECT sales_order_detail_id, any_value(sales_order_id) AS sales_order_id,
         any_value(product_id) AS product_id, min(modified_date) AS l_arr
  FROM order_detail GROUP BY 1),
lines AS (
  SELECT d.*, h.customer_id, h.order_date, f.h_arr,
         (SELECT min(s.k) FROM sched s WHERE h.order_date <= s.t) AS load_no
  FROM dtl d JOIN hdr h USING (sales_order_id) JOIN first_header f USING (sales_order_id)
  WHERE h.online_order_flag)
SELECT l.sales_order_detail_id, CAST(l.load_no AS INTEGER) AS load_no, l.order_date,
       greatest(l.l_arr, l.h_arr) AS arrived_at
FROM lines l JOIN sched s ON s.k = l.load_no
WHERE EXISTS (SELECT 1 FROM customer_extract c WHERE c.extract_no = l.load_no AND c.customer_id = l.customer_id)
  AND EXISTS (SELECT 1 FROM product_extract p WHERE p.extract_no = l.load_no AND p.product_id = l.product_id)
  AND (l.h_arr > s.t OR l.l_arr > s.t)
