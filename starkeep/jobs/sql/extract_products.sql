-- Products of the latest extract with their sell period as validity; repeated rows once.
SELECT DISTINCT product_id, name, sell_start_date AS valid_from, sell_end_date AS valid_to
FROM product_extract
WHERE extract_no = (SELECT max(extract_no) FROM product_extract)
