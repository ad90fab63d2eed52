-- Dense product keys ordered by first extract, then product id.
SELECT product_id, first_extract_no,
       row_number() OVER (ORDER BY first_extract_no, product_id) AS surrogate_key
FROM (SELECT product_id, min(extract_no) AS first_extract_no FROM product_extract GROUP BY product_id)
