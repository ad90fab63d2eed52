-- Latest customers with NULL title and middle name replaced by N/A.
SELECT c.customer_id, coalesce(p.title, 'N/A') AS title, p.first_name,
       coalesce(p.middle_name, 'N/A') AS middle_name, p.last_name
FROM customer_extract c
JOIN person_extract p ON c.person_id = p.business_entity_id AND p.extract_no = c.extract_no
WHERE c.extract_no = (SELECT max(extract_no) FROM customer_extract)
