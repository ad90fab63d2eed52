-- Lines loaded by the full load without history.
SELECT sales_order_detail_id, customer_id, product_id, product_name, date_id, quantity, line_total FROM plain_loaded
