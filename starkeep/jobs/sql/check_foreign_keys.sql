-- Source references that point to no row, with the number of referring rows.
SELECT 'order_detail' AS table_name, 'sales_order_id' AS column_name, d.sales_order_id AS key_value, count(*) AS rows
FROM order_detail d
WHERE d.sales_order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_header h WHERE h.sales_order_id = d.sales_order_id)
GROUP BY d.sales_order_id
UNION ALL
SELECT 'order_detail', 'product_id', d.product_id, count(*)
FROM order_detail d
WHERE d.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_extract p WHERE p.product_id = d.product_id)
GROUP BY d.product_id
UNION ALL
SELECT 'order_header', 'customer_id', h.customer_id, count(*)
FROM order_header h
WHERE h.customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM customer_extract c WHERE c.customer_id = h.customer_id)
GROUP BY h.customer_id
UNION ALL
SELECT 'customer_extract', 'person_id', c.person_id, count(*)
FROM customer_extract c
WHERE c.person_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM person_extract p
                  WHERE p.extract_no = c.extract_no AND p.business_entity_id = c.person_id)
GROUP BY c.person_id
