-- Product dimension with closed versions ending exactly when their successor starts.
WITH p_src AS (
  SELECT DISTINCT extract_no, product_id, coalesce(name, 'N/A') AS name, sell_start_date, sell_end_date
  FROM product_extract),
sched AS (SELECT extract_no AS k, max(extracted_at) AS t FROM product_extract GROUP BY 1),
p0 AS (
  SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS dimension_product_id, product_id, name,
         sell_start_date AS valid_from, coalesce(sell_end_date, TIMESTAMP '9999-12-31 00:00:00') AS valid_to
  FROM p_src WHERE extract_no = 0),
pc0 AS (
  SELECT product_id, 'new' AS change_class, name, CAST(NULL AS VARCHAR) AS old_name FROM p_src WHERE extract_no = 0),
pc1 AS (
  SELECT coalesce(s.product_id, l.product_id) AS product_id,
         CASE WHEN l.product_id IS NULL THEN 'new'
              WHEN s.product_id IS NOT NULL AND s.name IS DISTINCT FROM l.name THEN 'changed'
              WHEN s.product_id IS NOT NULL AND l.valid_to <> TIMESTAMP '9999-12-31 00:00:00' AND s.sell_end_date IS NULL THEN 'returned'
              WHEN s.product_id IS NULL AND l.valid_to = TIMESTAMP '9999-12-31 00:00:00' THEN 'deleted' END AS change_class,
         l.dimension_product_id AS latest_key, l.valid_to = TIMESTAMP '9999-12-31 00:00:00' AS latest_open,
         s.name, l.name AS old_name, s.sell_start_date, s.sell_end_date
  FROM (SELECT * FROM p0
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, dimension_product_id DESC) = 1) l
  FULL OUTER JOIN (SELECT * FROM p_src WHERE extract_no = 1) s USING (product_id)),
p1 AS (
  SELECT d.dimension_product_id, d.product_id, d.name, d.valid_from,
         CASE WHEN d.dimension_product_id IN (SELECT latest_key FROM pc1
                                              WHERE change_class IN ('changed', 'deleted') AND latest_open)
              THEN (SELECT t FROM sched WHERE k = 1) - INTERVAL 0 DAY ELSE d.valid_to END AS valid_to
  FROM p0 d
  UNION ALL
  SELECT (SELECT max(dimension_product_id) FROM p0)
           + row_number() OVER (ORDER BY CASE change_class WHEN 'new' THEN 0 ELSE 1 END, product_id),
         product_id, name,
         CASE WHEN change_class = 'new' THEN sell_start_date ELSE (SELECT t FROM sched WHERE k = 1) END,
         CASE WHEN change_class = 'new' THEN coalesce(sell_end_date, TIMESTAMP '9999-12-31 00:00:00') ELSE TIMESTAMP '9999-12-31 00:00:00' END
  FROM pc1 WHERE change_class IN ('new', 'changed', 'returned')),
pc2 AS (
  SELECT coalesce(s.product_id, l.product_id) AS product_id,
         CASE WHEN l.product_id IS NULL THEN 'new'
              WHEN s.product_id IS NOT NULL AND s.name IS DISTINCT FROM l.name THEN 'changed'
              WHEN s.product_id IS NOT NULL AND l.valid_to <> TIMESTAMP '9999-12-31 00:00:00' AND s.sell_end_date IS NULL THEN 'returned'
              WHEN s.product_id IS NULL AND l.valid_to = TIMESTAMP '9999-12-31 00:00:00' THEN 'deleted' END AS change_class,
         l.dimension_product_id AS latest_key, l.valid_to = TIMESTAMP '9999-12-31 00:00:00' AS latest_open,
         s.name, l.name AS old_name, s.sell_start_date, s.sell_end_date
  FROM (SELECT * FROM p1
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, dimension_product_id DESC) = 1) l
  FULL OUTER JOIN (SELECT * FROM p_src WHERE extract_no = 2) s USING (product_id)),
p2 AS (
  SELECT d.dimension_product_id, d.product_id, d.name, d.valid_from,
         CASE WHEN d.dimension_product_id IN (SELECT latest_key FROM pc2
                                              WHERE change_class IN ('changed', 'deleted') AND latest_open)
              THEN (SELECT t FROM sched WHERE k = 2) - INTERVAL 0 DAY ELSE d.valid_to END AS valid_to
  FROM p1 d
  UNION ALL
  SELECT (SELECT max(dimension_product_id) FROM p1)
           + row_number() OVER (ORDER BY CASE change_class WHEN 'new' THEN 0 ELSE 1 END, product_id),
         product_id, name,
         CASE WHEN change_class = 'new' THEN sell_start_date ELSE (SELECT t FROM sched WHERE k = 2) END,
         CASE WHEN change_class = 'new' THEN coalesce(sell_end_date, TIMESTAMP '9999-12-31 00:00:00') ELSE TIMESTAMP '9999-12-31 00:00:00' END
  FROM pc2 WHERE change_class IN ('new', 'changed', 'returned')),
pc3 AS (
  SELECT coalesce(s.product_id, l.product_id) AS product_id,
         CASE WHEN l.product_id IS NULL THEN 'new'
              WHEN s.product_id IS NOT NULL AND s.name IS DISTINCT FROM l.name THEN 'changed'
              WHEN s.product_id IS NOT NULL AND l.valid_to <> TIMESTAMP '9999-12-31 00:00:00' AND s.sell_end_date IS NULL THEN 'returned'
              WHEN s.product_id IS NULL AND l.valid_to = TIMESTAMP '9999-12-31 00:00:00' THEN 'deleted' END AS change_class,
         l.dimension_product_id AS latest_key, l.valid_to = TIMESTAMP '9999-12-31 00:00:00' AS latest_open,
         s.name, l.name AS old_name, s.sell_start_date, s.sell_end_date
  FROM (SELECT * FROM p2
        QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY valid_from DESC, dimension_product_id DESC) = 1) l
  FULL OUTER JOIN (SELECT * FROM p_src WHERE extract_no = 3) s USING (product_id)),
p3 AS (
  SELECT d.dimension_product_id, d.product_id, d.name, d.valid_from,
         CASE WHEN d.dimension_product_id IN (SELECT latest_key FROM pc3
                                              WHERE change_class IN ('changed', 'deleted') AND latest_open)
              THEN (SELECT t FROM sched WHERE k = 3) - INTERVAL 0 DAY ELSE d.valid_to END AS valid_to
  FROM p2 d
  UNION ALL
  SELECT (SELECT max(dimension_product_id) FROM p2)
           + row_number() OVER (ORDER BY CASE change_class WHEN 'new' THEN 0 ELSE 1 END, product_id),
         product_id, name,
         CASE WHEN change_class = 'new' THEN sell_start_date ELSE (SELECT t FROM sched WHERE k = 3) END,
         CASE WHEN change_class = 'new' THEN coalesce(sell_end_date, TIMESTAMP '9999-12-31 00:00:00') ELSE TIMESTAMP '9999-12-31 00:00:00' END
  FROM pc3 WHERE change_class IN ('new', 'changed', 'returned'))
SELECT * FROM p3
