-- Products by number of online lines over the star without history.
SELECT product_key, product_id, product_name AS name, count(*) AS lines FROM plain_loaded GROUP BY ALL
