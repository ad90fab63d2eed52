-- Dimension versions with NULL in a required column.
SELECT 'd_customer' AS table_name, customer_id AS business_key, valid_from, 'title' AS column_name FROM c3 WHERE title IS NULL
UNION ALL
SELECT 'd_customer' AS table_name, customer_id AS business_key, valid_from, 'first_name' AS column_name FROM c3 WHERE first_name IS NULL
UNION ALL
SELECT 'd_customer' AS table_name, customer_id AS business_key, valid_from, 'middle_name' AS column_name FROM c3 WHERE middle_name IS NULL
UNION ALL
SELECT 'd_customer' AS table_name, customer_id AS business_key, valid_from, 'last_name' AS column_name FROM c3 WHERE last_name IS NULL
UNION ALL
SELECT 'd_customer' AS table_name, customer_id AS business_key, valid_from, 'valid_from' AS column_name FROM c3 WHERE valid_from IS NULL
UNION ALL
SELECT 'd_customer' AS table_name, customer_id AS business_key, valid_from, 'valid_to' AS column_name FROM c3 WHERE valid_to IS NULL
UNION ALL
SELECT 'd_product' AS table_name, product_id AS business_key, valid_from, 'name' AS column_name FROM p3 WHERE name IS NULL
UNION ALL
SELECT 'd_product' AS table_name, product_id AS business_key, valid_from, 'valid_from' AS column_name FROM p3 WHERE valid_from IS NULL
UNION ALL
SELECT 'd_product' AS table_name, product_id AS business_key, valid_from, 'valid_to' AS column_name FROM p3 WHERE valid_to IS NULL
