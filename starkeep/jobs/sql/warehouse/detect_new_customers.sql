-- Customers of the last extract unseen by the dimension built from the earlier ones.
SELECT customer_id, title, first_name, middle_name, last_name FROM cc3 WHERE change_class = 'new'
