-- Customers by the month of their first purchase, and how many of them buy in each later month.
WITH bought AS (
  SELECT customer_id, CAST(date_trunc('month', order_day) AS DATE) AS month, sum(line_total) AS total
  FROM cycle_view GROUP BY 1, 2),
cohort AS (SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY 1),
size AS (SELECT cohort_month, count(*) AS n FROM cohort GROUP BY 1)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_later,
       any_value(n) AS cohort_customers, count(*) AS customers, CAST(sum(total) AS DECIMAL(38,6)) AS line_total
FROM bought JOIN cohort USING (customer_id) JOIN size USING (cohort_month) GROUP BY 1, 2
