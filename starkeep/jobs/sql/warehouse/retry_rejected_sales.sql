-- Lines rejected by a load, and the first later load in which their keys exist.
WITH last_day(k, day) AS (VALUES (0, DATE '2013-06-30'), (1, DATE '2013-06-30'), (2, DATE '2013-06-30'), (3, DATE '2014-06-30')),
tries AS (
  SELECT c.sales_order_detail_id, c.load_no AS candidate_in, l.k, CAST(c.order_date AS DATE) AS order_day,
         (SELECT max(d.dimension_product_id) FROM dim_p d WHERE d.load_no = l.k AND d.product_id = c.product_id
            AND (l.k = 0 OR d.valid_to = TIMESTAMP '9999-12-31 00:00:00')) AS product_key,
         (SELECT max(d.dimension_customer_id) FROM dim_c d WHERE d.load_no = l.k AND d.customer_id = c.customer_id
            AND (l.k = 0 OR d.valid_to = TIMESTAMP '9999-12-31 00:00:00')) IS NOT NULL
           AND CAST(c.order_date AS DATE) BETWEEN DATE '2011-05-31' AND l.day AS dated
  FROM cand c JOIN last_day l ON l.k >= c.load_no),
loaded AS (
  SELECT * FROM tries WHERE dated AND product_key IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY sales_order_detail_id ORDER BY k) = 1)
SELECT c.sales_order_detail_id, CAST(c.load_no AS INTEGER) AS rejected_in, CAST(l.k AS INTEGER) AS loaded_in,
       CASE WHEN l.k IS NOT NULL THEN CAST(date_diff('day', DATE '2011-05-31', l.order_day) + 1 AS INTEGER) END AS date_id,
       p.name AS product_name
FROM cand c
LEFT JOIN loaded l USING (sales_order_detail_id)
LEFT JOIN p3 p ON p.dimension_product_id = l.product_key
WHERE l.k IS DISTINCT FROM c.load_no
