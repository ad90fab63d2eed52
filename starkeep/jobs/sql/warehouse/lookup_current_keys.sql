-- Open-version keys of the last batch's lines.
SELECT x.sales_order_detail_id, dc.dimension_customer_id AS customer_key, dp.dimension_product_id AS product_key,
       dp.name AS product_name, dc.last_name
FROM cand x
LEFT JOIN (SELECT * FROM c3 WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00') dc ON dc.customer_id = x.customer_id
LEFT JOIN (SELECT * FROM p3 WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00') dp ON dp.product_id = x.product_id
WHERE x.load_no = 3
