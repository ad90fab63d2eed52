-- Orders with more than one revision: first and last revision, status and arrival.
SELECT sales_order_id,
       min(revision_number) AS first_revision, max(revision_number) AS last_revision,
       arg_min(status, revision_number) AS first_status, arg_max(status, revision_number) AS last_status,
       arg_min(modified_date, revision_number) AS first_modified,
       arg_max(modified_date, revision_number) AS last_modified
FROM order_header
GROUP BY sales_order_id
HAVING count(DISTINCT revision_number) > 1
