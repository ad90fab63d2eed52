-- Customers whose open latest version has no account in the last extract.
SELECT customer_id FROM cc3 WHERE change_class = 'deleted'
