-- Members breaking a type-2 history law.
SELECT DISTINCT * FROM (
  SELECT 'd_customer' AS table_name, customer_id AS business_key, 'two_open' AS problem FROM c3
  GROUP BY customer_id HAVING count(*) FILTER (WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00') > 1
  UNION ALL
  SELECT 'd_customer', customer_id, 'inverted' FROM c3 WHERE valid_to < valid_from
  UNION ALL
  SELECT 'd_customer', a.customer_id, 'overlap' FROM c3 a JOIN c3 b
    ON a.customer_id = b.customer_id AND a.dimension_customer_id < b.dimension_customer_id
   AND a.valid_to >= a.valid_from AND b.valid_to >= b.valid_from
   AND a.valid_from <= b.valid_to AND b.valid_from <= a.valid_to
  UNION ALL
  SELECT 'd_customer', customer_id, 'key_repeat' FROM c3 WHERE dimension_customer_id IN (SELECT dimension_customer_id FROM c3 GROUP BY 1 HAVING count(*) > 1))
UNION ALL
SELECT DISTINCT * FROM (
  SELECT 'd_product' AS table_name, product_id AS business_key, 'two_open' AS problem FROM p3
  GROUP BY product_id HAVING count(*) FILTER (WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00') > 1
  UNION ALL
  SELECT 'd_product', product_id, 'inverted' FROM p3 WHERE valid_to < valid_from
  UNION ALL
  SELECT 'd_product', a.product_id, 'overlap' FROM p3 a JOIN p3 b
    ON a.product_id = b.product_id AND a.dimension_product_id < b.dimension_product_id
   AND a.valid_to >= a.valid_from AND b.valid_to >= b.valid_from
   AND a.valid_from <= b.valid_to AND b.valid_from <= a.valid_to
  UNION ALL
  SELECT 'd_product', product_id, 'key_repeat' FROM p3 WHERE dimension_product_id IN (SELECT dimension_product_id FROM p3 GROUP BY 1 HAVING count(*) > 1))
