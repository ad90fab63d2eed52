-- Whole rows delivered more than once, with their number of copies.
SELECT 'product_extract' AS table_name, extract_no, product_id AS row_key,
       CAST(NULL AS INTEGER) AS revision_number, copies
FROM (SELECT t.*, count(*) AS copies FROM product_extract t GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'order_header', CAST(NULL AS INTEGER), sales_order_id, revision_number, copies
FROM (SELECT t.*, count(*) AS copies FROM order_header t GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'order_detail', CAST(NULL AS INTEGER), sales_order_detail_id, CAST(NULL AS INTEGER), copies
FROM (SELECT t.*, count(*) AS copies FROM order_detail t GROUP BY ALL HAVING count(*) > 1)
