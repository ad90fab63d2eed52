-- Candidate lines each load could not key, with the first missing key.
SELECT CAST(load_no AS INTEGER) AS load_no, sales_order_detail_id, customer_id, product_id, order_date, reason
FROM graded WHERE reason IS NOT NULL
