-- Facts appended by the incremental loads.
SELECT CAST(load_no AS INTEGER) AS load_no, sales_order_detail_id, sales_id, customer_key, product_key, date_id,
       customer_id, product_id, quantity, line_total
FROM facts WHERE load_no > 0
