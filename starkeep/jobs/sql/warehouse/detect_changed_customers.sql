-- Known customers whose name parts changed in the last extract.
SELECT customer_id, title, first_name, middle_name, last_name FROM cc3 WHERE change_class = 'changed'
