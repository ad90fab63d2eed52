-- Product key of each online line in the initial product dimension, ignoring validity.
SELECT x.sales_order_detail_id, x.product_id, d.dimension_product_id AS product_key,
       d.dimension_product_id IS NOT NULL AS matched, d.name AS matched_name
FROM online_now x LEFT JOIN p0 d ON d.product_id = x.product_id
