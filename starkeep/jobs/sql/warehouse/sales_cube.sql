-- Sales totals for every combination of year, month, weekday and product.
SELECT year, month, day_name, product_id, count(*) AS lines, CAST(sum(quantity) AS BIGINT) AS quantity,
       CAST(sum(line_total) AS DECIMAL(38,6)) AS line_total, count(DISTINCT customer_id) AS customers
FROM (SELECT *, CAST(year(order_day) AS INTEGER) AS year, CAST(month(order_day) AS INTEGER) AS month FROM cycle_view)
GROUP BY CUBE (year, month, day_name, product_id)
