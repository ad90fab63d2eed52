-- Customers of the latest extract joined to their person, names as stored.
SELECT c.customer_id, p.title, p.first_name, p.middle_name, p.last_name
FROM customer_extract c
JOIN person_extract p ON c.person_id = p.business_entity_id AND p.extract_no = c.extract_no
WHERE c.extract_no = (SELECT max(extract_no) FROM customer_extract)
