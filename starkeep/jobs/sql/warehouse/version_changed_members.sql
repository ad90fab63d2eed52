-- Product dimension after re-versioning renamed and returned products.
SELECT d.dimension_product_id, d.product_id, d.name, d.valid_from,
       CASE WHEN d.dimension_product_id IN (SELECT latest_key FROM pc3 WHERE change_class = 'changed' AND latest_open)
            THEN (SELECT t FROM sched WHERE k = 3) - INTERVAL 1 DAY ELSE d.valid_to END AS valid_to
FROM p2 d
UNION ALL
SELECT (SELECT max(dimension_product_id) FROM p2) + row_number() OVER (ORDER BY product_id),
       product_id, name, (SELECT t FROM sched WHERE k = 3), TIMESTAMP '9999-12-31 00:00:00'
FROM pc3 WHERE change_class IN ('changed', 'returned')
