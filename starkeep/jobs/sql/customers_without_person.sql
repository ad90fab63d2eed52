-- Latest customer accounts with no person row in the same extract, and their online lines.
WITH k AS (SELECT max(extract_no) AS k FROM product_extract),
t AS (SELECT max(extracted_at) AS load_time FROM product_extract WHERE extract_no = (SELECT k FROM k)),
hdr AS (
  SELECT * FROM order_header WHERE modified_date <= (SELECT load_time FROM t)
  QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1),
dtl AS (
  SELECT * FROM order_detail WHERE modified_date <= (SELECT load_time FROM t)
  QUALIFY row_number() OVER (PARTITION BY sales_order_detail_id ORDER BY modified_date) = 1),
sales AS (
  SELECT h.customer_id FROM dtl d JOIN hdr h USING (sales_order_id)
  WHERE h.online_order_flag
    AND h.customer_id IN (SELECT customer_id FROM customer_extract WHERE extract_no = (SELECT k FROM k))
    AND d.product_id IN (SELECT product_id FROM product_extract WHERE extract_no = (SELECT k FROM k))),
per_customer AS (SELECT customer_id, count(*) AS n FROM sales GROUP BY 1)
SELECT c.customer_id, c.person_id, CAST(coalesce(s.n, 0) AS BIGINT) AS online_lines
FROM customer_extract c LEFT JOIN per_customer s USING (customer_id)
WHERE c.extract_no = (SELECT k FROM k)
  AND NOT EXISTS (SELECT 1 FROM person_extract p
                  WHERE p.extract_no = c.extract_no AND p.business_entity_id = c.person_id)
