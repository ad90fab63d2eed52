-- Order lines whose order or product exists in no source row.
SELECT DISTINCT sales_order_detail_id, 'no_order' AS problem
FROM order_detail d
WHERE d.sales_order_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM order_header h WHERE h.sales_order_id = d.sales_order_id)
UNION
SELECT DISTINCT sales_order_detail_id, 'no_product'
FROM order_detail d
WHERE d.product_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM product_extract p WHERE p.product_id = d.product_id)
