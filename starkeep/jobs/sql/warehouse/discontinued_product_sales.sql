-- Lines incremental loads rejected for their product, of products with a sell end date.
SELECT CAST(g.load_no AS INTEGER) AS load_no, g.product_id, count(*) AS lines
FROM graded g
WHERE g.load_no > 0 AND g.reason = 'product'
  AND EXISTS (SELECT 1 FROM product_extract p WHERE p.extract_no = g.load_no AND p.product_id = g.product_id
              AND p.sell_end_date IS NOT NULL)
GROUP BY 1, 2
