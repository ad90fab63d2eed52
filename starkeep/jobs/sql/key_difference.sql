-- Product keys present in only one of the last two extracts.
WITH last AS (SELECT max(extract_no) AS k FROM product_extract),
a AS (SELECT product_id FROM product_extract WHERE extract_no = (SELECT k - 1 FROM last)),
b AS (SELECT product_id FROM product_extract WHERE extract_no = (SELECT k FROM last))
SELECT product_id, 'only_' || CAST((SELECT k - 1 FROM last) AS VARCHAR) AS side FROM (SELECT * FROM a EXCEPT SELECT * FROM b)
UNION ALL
SELECT product_id, 'only_' || CAST((SELECT k FROM last) AS VARCHAR) AS side FROM (SELECT * FROM b EXCEPT SELECT * FROM a)
