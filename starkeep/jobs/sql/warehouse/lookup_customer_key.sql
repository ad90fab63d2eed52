-- Customer key of each online line in the initial customer dimension, ignoring validity.
SELECT x.sales_order_detail_id, x.customer_id, d.dimension_customer_id AS customer_key,
       d.dimension_customer_id IS NOT NULL AS matched, d.last_name AS matched_last_name
FROM online_now x LEFT JOIN c0 d ON d.customer_id = x.customer_id
