-- Dimension text values wider than their declared column.
SELECT 'd_customer' AS table_name, customer_id AS business_key, valid_from, 'title' AS column_name, CAST(length(rtrim(title, ' ')) AS INTEGER) AS length FROM c3 WHERE length(rtrim(title, ' ')) > 10
UNION ALL
SELECT 'd_customer' AS table_name, customer_id AS business_key, valid_from, 'first_name' AS column_name, CAST(length(rtrim(first_name, ' ')) AS INTEGER) AS length FROM c3 WHERE length(rtrim(first_name, ' ')) > 50
UNION ALL
SELECT 'd_customer' AS table_name, customer_id AS business_key, valid_from, 'middle_name' AS column_name, CAST(length(rtrim(middle_name, ' ')) AS INTEGER) AS length FROM c3 WHERE length(rtrim(middle_name, ' ')) > 50
UNION ALL
SELECT 'd_customer' AS table_name, customer_id AS business_key, valid_from, 'last_name' AS column_name, CAST(length(rtrim(last_name, ' ')) AS INTEGER) AS length FROM c3 WHERE length(rtrim(last_name, ' ')) > 50
UNION ALL
SELECT 'd_product' AS table_name, product_id AS business_key, valid_from, 'name' AS column_name, CAST(length(rtrim(name, ' ')) AS INTEGER) AS length FROM p3 WHERE length(rtrim(name, ' ')) > 50
