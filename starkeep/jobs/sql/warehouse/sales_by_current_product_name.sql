-- All loaded sales under each product's current name.
SELECT coalesce(cur.name, 'closed') AS current_name, count(*) AS lines, CAST(sum(f.quantity) AS BIGINT) AS quantity,
       CAST(sum(f.line_total) AS DECIMAL(38,6)) AS line_total
FROM facts f JOIN p3 dp ON dp.dimension_product_id = f.product_key
LEFT JOIN (SELECT product_id, arg_max(name, valid_from) AS name FROM p3 WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00' GROUP BY 1) cur
  ON cur.product_id = dp.product_id
GROUP BY 1
