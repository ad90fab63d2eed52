-- Source values breaking a warehouse column rule: NULL in a required column, text too wide.
SELECT DISTINCT * FROM (
  SELECT 'product_extract' AS table_name, extract_no, product_id AS row_key, CAST(NULL AS INTEGER) AS revision_number,
         'product_id' AS column_name, 'null' AS rule FROM product_extract WHERE product_id IS NULL
  UNION ALL SELECT 'product_extract', extract_no, product_id, NULL, 'name', 'too_long'
         FROM product_extract WHERE length(rtrim(name, ' ')) > 50
  UNION ALL SELECT 'person_extract', extract_no, business_entity_id, NULL, 'business_entity_id', 'null'
         FROM person_extract WHERE business_entity_id IS NULL
  UNION ALL SELECT 'person_extract', extract_no, business_entity_id, NULL, 'first_name', 'null'
         FROM person_extract WHERE first_name IS NULL
  UNION ALL SELECT 'person_extract', extract_no, business_entity_id, NULL, 'last_name', 'null'
         FROM person_extract WHERE last_name IS NULL
  UNION ALL SELECT 'person_extract', extract_no, business_entity_id, NULL, 'title', 'too_long'
         FROM person_extract WHERE length(rtrim(title, ' ')) > 10
  UNION ALL SELECT 'person_extract', extract_no, business_entity_id, NULL, 'first_name', 'too_long'
         FROM person_extract WHERE length(rtrim(first_name, ' ')) > 50
  UNION ALL SELECT 'person_extract', extract_no, business_entity_id, NULL, 'middle_name', 'too_long'
         FROM person_extract WHERE length(rtrim(middle_name, ' ')) > 50
  UNION ALL SELECT 'person_extract', extract_no, business_entity_id, NULL, 'last_name', 'too_long'
         FROM person_extract WHERE length(rtrim(last_name, ' ')) > 50
  UNION ALL SELECT 'customer_extract', extract_no, customer_id, NULL, 'customer_id', 'null'
         FROM customer_extract WHERE customer_id IS NULL
  UNION ALL SELECT 'order_header', NULL, sales_order_id, revision_number, 'sales_order_id', 'null'
         FROM order_header WHERE sales_order_id IS NULL
  UNION ALL SELECT 'order_header', NULL, sales_order_id, revision_number, 'customer_id', 'null'
         FROM order_header WHERE customer_id IS NULL
  UNION ALL SELECT 'order_header', NULL, sales_order_id, revision_number, 'order_date', 'null'
         FROM order_header WHERE order_date IS NULL
  UNION ALL SELECT 'order_detail', NULL, sales_order_detail_id, NULL, 'sales_order_id', 'null'
         FROM order_detail WHERE sales_order_id IS NULL
  UNION ALL SELECT 'order_detail', NULL, sales_order_detail_id, NULL, 'sales_order_detail_id', 'null'
         FROM order_detail WHERE sales_order_detail_id IS NULL
  UNION ALL SELECT 'order_detail', NULL, sales_order_detail_id, NULL, 'order_qty', 'null'
         FROM order_detail WHERE order_qty IS NULL
  UNION ALL SELECT 'order_detail', NULL, sales_order_detail_id, NULL, 'product_id', 'null'
         FROM order_detail WHERE product_id IS NULL
)
