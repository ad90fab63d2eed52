-- Products of the last extract unseen by the dimension built from the earlier ones.
SELECT product_id, name, sell_start_date AS valid_from, coalesce(sell_end_date, TIMESTAMP '9999-12-31 00:00:00') AS valid_to
FROM pc3 WHERE change_class = 'new'
