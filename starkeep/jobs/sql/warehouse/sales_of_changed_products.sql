-- Facts whose product was renamed by the last refresh.
SELECT f.sales_order_detail_id, CAST(f.load_no AS INTEGER) AS load_no, dp.product_id, dp.name AS product_name
FROM facts f JOIN p3 dp ON dp.dimension_product_id = f.product_key
WHERE dp.product_id IN (SELECT product_id FROM pc3 WHERE change_class = 'changed')
