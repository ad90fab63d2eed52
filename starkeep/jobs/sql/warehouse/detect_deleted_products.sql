-- Products whose open latest version has no row in the last extract.
SELECT product_id, old_name AS name FROM pc3 WHERE change_class = 'deleted'
