-- At each date at which a product's name was stated, the name in force, and the sales until the next change.
WITH dates AS (SELECT DISTINCT product_id, modified_date AS since FROM product_extract),
in_force AS (
  SELECT d.product_id, d.since,
         (SELECT max_by(coalesce(p.name, 'N/A'), p.extract_no) FROM product_extract p
          WHERE p.product_id = d.product_id AND p.modified_date <= d.since) AS name
  FROM dates d),
changes AS (
  SELECT product_id, since, name FROM in_force
  QUALIFY name IS DISTINCT FROM lag(name) OVER (PARTITION BY product_id ORDER BY since)),
periods AS (
  SELECT product_id, name, since AS valid_from,
         coalesce(lead(since) OVER w, TIMESTAMP '9999-12-31 00:00:00') AS valid_to, row_number() OVER w = 1 AS leading_one
  FROM changes WINDOW w AS (PARTITION BY product_id ORDER BY since))
SELECT p.product_id, p.name, p.valid_from, p.valid_to, count(f.sales_id) AS lines
FROM periods p
LEFT JOIN facts f ON f.product_id = p.product_id AND CAST(CAST(f.order_date AS DATE) AS TIMESTAMP) < p.valid_to
  AND (p.leading_one OR CAST(CAST(f.order_date AS DATE) AS TIMESTAMP) >= p.valid_from)
GROUP BY ALL
