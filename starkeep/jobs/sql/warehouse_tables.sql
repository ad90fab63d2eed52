-- The warehouse's tables after each load, stated over the source tables.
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
              THEN (SELECT t FROM sched WHERE k = 1) - INTERVAL 1 DAY ELSE d.valid_to END AS valid_to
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
              THEN (SELECT t FROM sched WHERE k = 2) - INTERVAL 1 DAY ELSE d.valid_to END AS valid_to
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
              THEN (SELECT t FROM sched WHERE k = 3) - INTERVAL 1 DAY ELSE d.valid_to END AS valid_to
  FROM p2 d
  UNION ALL
  SELECT (SELECT max(dimension_product_id) FROM p2)
           + row_number() OVER (ORDER BY CASE change_class WHEN 'new' THEN 0 ELSE 1 END, product_id),
         product_id, name,
         CASE WHEN change_class = 'new' THEN sell_start_date ELSE (SELECT t FROM sched WHERE k = 3) END,
         CASE WHEN change_class = 'new' THEN coalesce(sell_end_date, TIMESTAMP '9999-12-31 00:00:00') ELSE TIMESTAMP '9999-12-31 00:00:00' END
  FROM pc3 WHERE change_class IN ('new', 'changed', 'returned')),
c_src AS (
  SELECT c.extract_no, c.customer_id, coalesce(p.title, 'N/A') AS title, p.first_name,
         coalesce(p.middle_name, 'N/A') AS middle_name, p.last_name
  FROM customer_extract c
  JOIN person_extract p ON c.person_id = p.business_entity_id AND p.extract_no = c.extract_no),
c0 AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS dimension_customer_id, customer_id,
         title, first_name, middle_name, last_name,
         (SELECT t FROM sched WHERE k = 0) AS valid_from, TIMESTAMP '9999-12-31 00:00:00' AS valid_to
  FROM c_src WHERE extract_no = 0),
cc0 AS (
  SELECT customer_id, 'new' AS change_class, title, first_name, middle_name, last_name FROM c_src WHERE extract_no = 0),
cc1 AS (
  SELECT coalesce(s.customer_id, l.customer_id) AS customer_id,
         CASE WHEN l.customer_id IS NULL THEN 'new'
              WHEN s.customer_id IS NOT NULL AND (s.title IS DISTINCT FROM l.title OR s.first_name IS DISTINCT FROM l.first_name
                   OR s.middle_name IS DISTINCT FROM l.middle_name OR s.last_name IS DISTINCT FROM l.last_name) THEN 'changed'
              WHEN s.customer_id IS NOT NULL AND l.valid_to <> TIMESTAMP '9999-12-31 00:00:00' THEN 'returned'
              WHEN s.customer_id IS NULL AND l.valid_to = TIMESTAMP '9999-12-31 00:00:00'
                   AND l.customer_id NOT IN (SELECT customer_id FROM customer_extract WHERE extract_no = 1) THEN 'deleted'
         END AS change_class,
         l.dimension_customer_id AS latest_key, l.valid_to = TIMESTAMP '9999-12-31 00:00:00' AS latest_open,
         s.title, s.first_name, s.middle_name, s.last_name
  FROM (SELECT * FROM c0
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC, dimension_customer_id DESC) = 1) l
  FULL OUTER JOIN (SELECT * FROM c_src WHERE extract_no = 1) s USING (customer_id)),
c1 AS (
  SELECT d.dimension_customer_id, d.customer_id, d.title, d.first_name, d.middle_name, d.last_name, d.valid_from,
         CASE WHEN d.dimension_customer_id IN (SELECT latest_key FROM cc1
                                               WHERE change_class IN ('changed', 'deleted') AND latest_open)
              THEN (SELECT t FROM sched WHERE k = 1) - INTERVAL 1 DAY ELSE d.valid_to END AS valid_to
  FROM c0 d
  UNION ALL
  SELECT (SELECT max(dimension_customer_id) FROM c0)
           + row_number() OVER (ORDER BY CASE change_class WHEN 'new' THEN 0 ELSE 1 END, customer_id),
         customer_id, title, first_name, middle_name, last_name, (SELECT t FROM sched WHERE k = 1), TIMESTAMP '9999-12-31 00:00:00'
  FROM cc1 WHERE change_class IN ('new', 'changed', 'returned')),
cc2 AS (
  SELECT coalesce(s.customer_id, l.customer_id) AS customer_id,
         CASE WHEN l.customer_id IS NULL THEN 'new'
              WHEN s.customer_id IS NOT NULL AND (s.title IS DISTINCT FROM l.title OR s.first_name IS DISTINCT FROM l.first_name
                   OR s.middle_name IS DISTINCT FROM l.middle_name OR s.last_name IS DISTINCT FROM l.last_name) THEN 'changed'
              WHEN s.customer_id IS NOT NULL AND l.valid_to <> TIMESTAMP '9999-12-31 00:00:00' THEN 'returned'
              WHEN s.customer_id IS NULL AND l.valid_to = TIMESTAMP '9999-12-31 00:00:00'
                   AND l.customer_id NOT IN (SELECT customer_id FROM customer_extract WHERE extract_no = 2) THEN 'deleted'
         END AS change_class,
         l.dimension_customer_id AS latest_key, l.valid_to = TIMESTAMP '9999-12-31 00:00:00' AS latest_open,
         s.title, s.first_name, s.middle_name, s.last_name
  FROM (SELECT * FROM c1
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC, dimension_customer_id DESC) = 1) l
  FULL OUTER JOIN (SELECT * FROM c_src WHERE extract_no = 2) s USING (customer_id)),
c2 AS (
  SELECT d.dimension_customer_id, d.customer_id, d.title, d.first_name, d.middle_name, d.last_name, d.valid_from,
         CASE WHEN d.dimension_customer_id IN (SELECT latest_key FROM cc2
                                               WHERE change_class IN ('changed', 'deleted') AND latest_open)
              THEN (SELECT t FROM sched WHERE k = 2) - INTERVAL 1 DAY ELSE d.valid_to END AS valid_to
  FROM c1 d
  UNION ALL
  SELECT (SELECT max(dimension_customer_id) FROM c1)
           + row_number() OVER (ORDER BY CASE change_class WHEN 'new' THEN 0 ELSE 1 END, customer_id),
         customer_id, title, first_name, middle_name, last_name, (SELECT t FROM sched WHERE k = 2), TIMESTAMP '9999-12-31 00:00:00'
  FROM cc2 WHERE change_class IN ('new', 'changed', 'returned')),
cc3 AS (
  SELECT coalesce(s.customer_id, l.customer_id) AS customer_id,
         CASE WHEN l.customer_id IS NULL THEN 'new'
              WHEN s.customer_id IS NOT NULL AND (s.title IS DISTINCT FROM l.title OR s.first_name IS DISTINCT FROM l.first_name
                   OR s.middle_name IS DISTINCT FROM l.middle_name OR s.last_name IS DISTINCT FROM l.last_name) THEN 'changed'
              WHEN s.customer_id IS NOT NULL AND l.valid_to <> TIMESTAMP '9999-12-31 00:00:00' THEN 'returned'
              WHEN s.customer_id IS NULL AND l.valid_to = TIMESTAMP '9999-12-31 00:00:00'
                   AND l.customer_id NOT IN (SELECT customer_id FROM customer_extract WHERE extract_no = 3) THEN 'deleted'
         END AS change_class,
         l.dimension_customer_id AS latest_key, l.valid_to = TIMESTAMP '9999-12-31 00:00:00' AS latest_open,
         s.title, s.first_name, s.middle_name, s.last_name
  FROM (SELECT * FROM c2
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY valid_from DESC, dimension_customer_id DESC) = 1) l
  FULL OUTER JOIN (SELECT * FROM c_src WHERE extract_no = 3) s USING (customer_id)),
c3 AS (
  SELECT d.dimension_customer_id, d.customer_id, d.title, d.first_name, d.middle_name, d.last_name, d.valid_from,
         CASE WHEN d.dimension_customer_id IN (SELECT latest_key FROM cc3
                                               WHERE change_class IN ('changed', 'deleted') AND latest_open)
              THEN (SELECT t FROM sched WHERE k = 3) - INTERVAL 1 DAY ELSE d.valid_to END AS valid_to
  FROM c2 d
  UNION ALL
  SELECT (SELECT max(dimension_customer_id) FROM c2)
           + row_number() OVER (ORDER BY CASE change_class WHEN 'new' THEN 0 ELSE 1 END, customer_id),
         customer_id, title, first_name, middle_name, last_name, (SELECT t FROM sched WHERE k = 3), TIMESTAMP '9999-12-31 00:00:00'
  FROM cc3 WHERE change_class IN ('new', 'changed', 'returned')),
prev_sched AS (SELECT k, t, lag(t) OVER (ORDER BY k) AS mark FROM sched),
cand AS (
  SELECT s.k AS load_no, d.sales_order_detail_id, h.customer_id, d.product_id, h.order_date,
         d.order_qty AS quantity, CAST(d.line_total AS DECIMAL(20,6)) AS line_total
  FROM prev_sched s
  JOIN (SELECT s2.k, o.* FROM prev_sched s2 JOIN order_header o ON o.modified_date <= s2.t
        QUALIFY row_number() OVER (PARTITION BY s2.k, o.sales_order_id ORDER BY o.revision_number DESC) = 1) h
    ON h.k = s.k
  JOIN (SELECT s3.k, l.* FROM prev_sched s3 JOIN order_detail l ON l.modified_date <= s3.t
        QUALIFY row_number() OVER (PARTITION BY s3.k, l.sales_order_detail_id ORDER BY l.modified_date) = 1) d
    ON d.k = s.k AND d.sales_order_id = h.sales_order_id
  WHERE h.online_order_flag AND (s.mark IS NULL OR h.order_date > s.mark) AND h.order_date <= s.t
    AND EXISTS (SELECT 1 FROM customer_extract c WHERE c.extract_no = s.k AND c.customer_id = h.customer_id)
    AND EXISTS (SELECT 1 FROM product_extract p WHERE p.extract_no = s.k AND p.product_id = d.product_id)),
dim_c AS (SELECT 0 AS load_no, * FROM c0 UNION ALL SELECT 1 AS load_no, * FROM c1 UNION ALL SELECT 2 AS load_no, * FROM c2 UNION ALL SELECT 3 AS load_no, * FROM c3),
dim_p AS (SELECT 0 AS load_no, * FROM p0 UNION ALL SELECT 1 AS load_no, * FROM p1 UNION ALL SELECT 2 AS load_no, * FROM p2 UNION ALL SELECT 3 AS load_no, * FROM p3),
resolved AS (
  SELECT x.*,
         (SELECT max(dc.dimension_customer_id) FROM dim_c dc WHERE dc.load_no = x.load_no AND dc.customer_id = x.customer_id
            AND (x.load_no = 0 OR dc.valid_to = TIMESTAMP '9999-12-31 00:00:00')) AS customer_key,
         (SELECT max(dp.dimension_product_id) FROM dim_p dp WHERE dp.load_no = x.load_no AND dp.product_id = x.product_id
            AND (x.load_no = 0 OR dp.valid_to = TIMESTAMP '9999-12-31 00:00:00')) AS product_key,
         CASE WHEN CAST(x.order_date AS DATE) BETWEEN DATE '2011-05-31' AND DATE '2014-06-30'
              THEN CAST(date_diff('day', DATE '2011-05-31', CAST(x.order_date AS DATE)) + 1 AS INTEGER) END AS date_id
  FROM cand x),
graded AS (
  SELECT *, CASE WHEN customer_key IS NULL THEN 'customer' WHEN product_key IS NULL THEN 'product'
                 WHEN date_id IS NULL THEN 'date' END AS reason
  FROM resolved),
facts AS (
  SELECT *, CAST(row_number() OVER (ORDER BY load_no, sales_order_detail_id) AS BIGINT) AS sales_id
  FROM graded WHERE reason IS NULL),
cal AS (
  SELECT CAST(date_diff('day', DATE '2011-05-31', d) + 1 AS INTEGER) AS dimension_date_id, d AS date,
         dayname(d) AS day_name, monthname(d) AS month_name
  FROM (SELECT CAST(unnest(generate_series(DATE '2011-05-31', DATE '2014-06-30', INTERVAL 1 DAY)) AS DATE) AS d)),
cycle_view AS (
  SELECT f.sales_order_detail_id, CAST(f.load_no AS INTEGER) AS load_no, dc.customer_id, dp.product_id,
         dp.name AS product_name, dc.last_name, cal.date AS order_day, cal.month_name, cal.day_name,
         f.quantity, f.line_total
  FROM facts f
  LEFT JOIN c3 dc ON dc.dimension_customer_id = f.customer_key
  LEFT JOIN p3 dp ON dp.dimension_product_id = f.product_key
  LEFT JOIN cal ON cal.dimension_date_id = f.date_id),
online_now AS (
  SELECT d.sales_order_detail_id, h.customer_id, d.product_id, h.order_date, d.order_qty AS quantity,
         CAST(d.line_total AS DECIMAL(20,6)) AS line_total
  FROM (SELECT * FROM order_detail WHERE modified_date <= (SELECT t FROM sched WHERE k = 3)
        QUALIFY row_number() OVER (PARTITION BY sales_order_detail_id ORDER BY modified_date) = 1) d
  JOIN (SELECT * FROM order_header WHERE modified_date <= (SELECT t FROM sched WHERE k = 3)
        QUALIFY row_number() OVER (PARTITION BY sales_order_id ORDER BY revision_number DESC) = 1) h
    USING (sales_order_id)
  WHERE h.online_order_flag
    AND h.customer_id IN (SELECT customer_id FROM customer_extract WHERE extract_no = 3)
    AND d.product_id IN (SELECT product_id FROM product_extract WHERE extract_no = 3)),
plain_p AS (
  SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS dimension_product_id, product_id, name
  FROM p_src WHERE extract_no = 3),
plain_c AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS dimension_customer_id, customer_id,
         title, first_name, middle_name, last_name
  FROM c_src WHERE extract_no = 3),
plain_facts AS (
  SELECT x.*, pc.dimension_customer_id AS customer_key, pp.dimension_product_id AS product_key, pp.name AS product_name,
         CASE WHEN CAST(x.order_date AS DATE) BETWEEN DATE '2011-05-31' AND DATE '2014-06-30'
              THEN CAST(date_diff('day', DATE '2011-05-31', CAST(x.order_date AS DATE)) + 1 AS INTEGER) END AS date_id
  FROM online_now x
  LEFT JOIN plain_c pc ON pc.customer_id = x.customer_id
  LEFT JOIN plain_p pp ON pp.product_id = x.product_id),
plain_loaded AS (
  SELECT * FROM plain_facts WHERE customer_key IS NOT NULL AND product_key IS NOT NULL AND date_id IS NOT NULL)
