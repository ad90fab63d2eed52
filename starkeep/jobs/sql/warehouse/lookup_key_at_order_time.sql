-- The product version valid at each online line's order date (latest start when several).
SELECT x.sales_order_detail_id, x.product_id, x.order_date,
       max(v.valid_from) AS version_valid_from, arg_max(v.name, v.valid_from) AS version_name
FROM online_now x
LEFT JOIN p3 v ON v.product_id = x.product_id AND v.valid_from <= x.order_date AND x.order_date <= v.valid_to
GROUP BY x.sales_order_detail_id, x.product_id, x.order_date
