-- Product versions by number of fact lines.
SELECT dp.dimension_product_id AS product_key, dp.product_id, dp.valid_from, dp.name, count(*) AS lines
FROM facts f JOIN p3 dp ON dp.dimension_product_id = f.product_key
GROUP BY ALL
