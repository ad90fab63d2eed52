-- Declared source keys held by more than one row.
SELECT 'product_extract' AS table_name, extract_no, product_id AS key_value, count(*) AS rows
FROM product_extract GROUP BY extract_no, product_id HAVING count(*) > 1
UNION ALL
SELECT 'person_extract', extract_no, business_entity_id, count(*)
FROM person_extract GROUP BY extract_no, business_entity_id HAVING count(*) > 1
UNION ALL
SELECT 'customer_extract', extract_no, customer_id, count(*)
FROM customer_extract GROUP BY extract_no, customer_id HAVING count(*) > 1
UNION ALL
SELECT 'order_header', CAST(NULL AS INTEGER), sales_order_id, count(*)
FROM order_header GROUP BY sales_order_id HAVING count(*) > 1
UNION ALL
SELECT 'order_detail', CAST(NULL AS INTEGER), sales_order_detail_id, count(*)
FROM order_detail GROUP BY sales_order_detail_id HAVING count(*) > 1
