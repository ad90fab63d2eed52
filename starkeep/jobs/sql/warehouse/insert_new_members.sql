-- First versions added by the last extract.
SELECT * FROM p3 WHERE product_id IN (SELECT product_id FROM pc3 WHERE change_class = 'new')
