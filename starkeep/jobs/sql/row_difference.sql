-- Raw customer name rows of the latest extract minus those of the previous one (set semantics).
WITH rows_of AS (
  SELECT c.extract_no, c.customer_id, p.title, p.first_name, p.middle_name, p.last_name
  FROM customer_extract c
  JOIN person_extract p ON c.person_id = p.business_entity_id AND p.extract_no = c.extract_no
), last AS (SELECT max(extract_no) AS k FROM customer_extract)
SELECT customer_id, title, first_name, middle_name, last_name FROM rows_of WHERE extract_no = (SELECT k FROM last)
EXCEPT
SELECT customer_id, title, first_name, middle_name, last_name FROM rows_of WHERE extract_no = (SELECT k - 1 FROM last)
