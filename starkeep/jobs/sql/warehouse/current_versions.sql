-- Open versions of the product dimension after the last extract.
SELECT product_id, name, valid_from FROM p3 WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00'
