-- Exact line counts of products with at least 1% of the feed's online lines.
WITH hdr AS (
  SELECT * FROM order_header
  QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1),
dtl AS (
  SELECT * FROM order_detail
  QUALIFY row_number() OVER (PARTITION BY sales_order_detail_id ORDER BY modified_date) = 1),
lines AS (SELECT d.product_id FROM dtl d JOIN hdr h USING (sales_order_id) WHERE h.online_order_flag)
SELECT product_id, count(*) AS lines_estimate
FROM lines GROUP BY product_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM lines)
