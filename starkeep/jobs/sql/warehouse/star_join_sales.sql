-- Plain-star facts through their three dimensions.
SELECT f.sales_order_detail_id, c.first_name, c.last_name, f.product_name,
       cal.date AS calendar_date, cal.month_name, f.quantity, f.line_total
FROM plain_loaded f JOIN plain_c c ON c.dimension_customer_id = f.customer_key
JOIN cal ON cal.dimension_date_id = f.date_id
