-- Every customer's versions, oldest first.
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY valid_from, dimension_customer_id) AS INTEGER) AS version_no,
       title, first_name, middle_name, last_name, valid_from, valid_to, valid_to = TIMESTAMP '9999-12-31 00:00:00' AS is_open
FROM c3
