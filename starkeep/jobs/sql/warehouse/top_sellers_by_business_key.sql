-- Products by lines over all their versions, named by their newest version, ranked.
SELECT product_id, name, lines, CAST(rank() OVER (ORDER BY lines DESC) AS INTEGER) AS rank FROM (
  SELECT dp.product_id, count(*) AS lines,
         (SELECT arg_max(x.name, x.valid_from) FROM p3 x WHERE x.product_id = dp.product_id) AS name
  FROM facts f JOIN p3 dp ON dp.dimension_product_id = f.product_key GROUP BY dp.product_id)
