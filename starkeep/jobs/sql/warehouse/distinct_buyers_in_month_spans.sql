-- The exact number of buyers in each span of months.
WITH months AS (SELECT DISTINCT CAST(date_trunc('month', date) AS DATE) AS month FROM cal)
SELECT a.month AS first_month, b.month AS last_month, CAST(count(DISTINCT f.customer_id) AS DOUBLE) AS buyers_estimate
FROM months a
JOIN months b ON a.month <= b.month
LEFT JOIN facts f ON date_trunc('month', f.order_date) BETWEEN a.month AND b.month
GROUP BY ALL
