-- Runs of consecutive extracts that all contain a product.
WITH times AS (SELECT extract_no, max(extracted_at) AS taken FROM product_extract GROUP BY 1),
seen AS (SELECT DISTINCT product_id, extract_no FROM product_extract),
firsts AS (
  SELECT * FROM seen s WHERE NOT EXISTS (SELECT 1 FROM seen e WHERE e.product_id = s.product_id AND e.extract_no = s.extract_no - 1)),
ends AS (
  SELECT f.product_id, f.extract_no AS first_extract,
         (SELECT min(l.extract_no) FROM seen l WHERE l.product_id = f.product_id AND l.extract_no >= f.extract_no
            AND NOT EXISTS (SELECT 1 FROM seen e WHERE e.product_id = l.product_id AND e.extract_no = l.extract_no + 1)) AS last_extract
  FROM firsts f)
SELECT e.product_id, e.first_extract, e.last_extract, s.taken AS seen_from, g.taken AS gone_by
FROM ends e JOIN times s ON s.extract_no = e.first_extract LEFT JOIN times g ON g.extract_no = e.last_extract + 1
