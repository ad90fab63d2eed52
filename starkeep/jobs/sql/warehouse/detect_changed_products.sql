-- Known products renamed in the last extract.
SELECT product_id, old_name, name AS new_name FROM pc3 WHERE change_class = 'changed'
