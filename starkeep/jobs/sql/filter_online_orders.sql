-- Latest revision of each order in the feed at the latest extract time; online ones.
WITH t AS (SELECT max(extracted_at) AS load_time FROM product_extract
           WHERE extract_no = (SELECT max(extract_no) FROM product_extract)),
hdr AS (
  SELECT * FROM order_header WHERE modified_date <= (SELECT load_time FROM t)
  QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1)
SELECT sales_order_id, customer_id, order_date FROM hdr WHERE online_order_flag
