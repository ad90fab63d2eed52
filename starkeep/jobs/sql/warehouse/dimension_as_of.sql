-- Customer versions valid at 2013-06-15 00:00.
SELECT customer_id, title, first_name, middle_name, last_name, valid_from
FROM c3 WHERE valid_from <= TIMESTAMP '2013-06-15 00:00:00' AND TIMESTAMP '2013-06-15 00:00:00' <= valid_to
