-- Product dimension after closing the products missing from the last extract, and nothing else.
SELECT d.dimension_product_id, d.product_id, d.name, d.valid_from,
       CASE WHEN d.dimension_product_id IN (SELECT latest_key FROM pc3 WHERE change_class = 'deleted' AND latest_open)
            THEN (SELECT t FROM sched WHERE k = 3) - INTERVAL 1 DAY ELSE d.valid_to END AS valid_to
FROM p2 d
