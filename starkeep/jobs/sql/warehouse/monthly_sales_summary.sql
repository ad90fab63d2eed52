-- Online sales per calendar month.
SELECT CAST(year(cal.date) AS INTEGER) AS year, CAST(month(cal.date) AS INTEGER) AS month, any_value(cal.month_name) AS month_name,
       count(*) AS lines, CAST(sum(f.quantity) AS BIGINT) AS quantity, CAST(sum(f.line_total) AS DECIMAL(38,6)) AS line_total,
       count(DISTINCT f.customer_id) AS customers
FROM facts f JOIN cal ON cal.dimension_date_id = f.date_id GROUP BY 1, 2
