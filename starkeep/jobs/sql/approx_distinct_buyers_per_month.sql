-- Exact distinct online customers per month of order date (the job estimates it).
WITH hdr AS (
  SELECT * FROM order_header
  QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1),
dtl AS (
  SELECT * FROM order_detail
  QUALIFY row_number() OVER (PARTITION BY sales_order_detail_id ORDER BY modified_date) = 1)
SELECT CAST(year(h.order_date) AS INTEGER) AS year, CAST(month(h.order_date) AS INTEGER) AS month,
       CAST(count(DISTINCT h.customer_id) AS DOUBLE) AS buyers_estimate
FROM dtl d JOIN hdr h USING (sales_order_id)
WHERE h.online_order_flag AND h.order_date IS NOT NULL
GROUP BY 1, 2
