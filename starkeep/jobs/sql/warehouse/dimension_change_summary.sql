-- Per dimension and extract: members per change class, versions and open versions afterwards.
SELECT 'customer' AS dimension, 0 AS extract_no,
  (SELECT count(*) FROM cc0 WHERE change_class = 'new') AS new_members,
  (SELECT count(*) FROM cc0 WHERE change_class = 'deleted') AS deleted_members,
  (SELECT count(*) FROM cc0 WHERE change_class = 'changed') AS changed_members,
  (SELECT count(*) FROM cc0 WHERE change_class = 'returned') AS returned_members,
  (SELECT count(*) FROM c0) AS rows_after,
  (SELECT count(*) FROM c0 WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00') AS open_rows_after
UNION ALL
SELECT 'customer' AS dimension, 1 AS extract_no,
  (SELECT count(*) FROM cc1 WHERE change_class = 'new') AS new_members,
  (SELECT count(*) FROM cc1 WHERE change_class = 'deleted') AS deleted_members,
  (SELECT count(*) FROM cc1 WHERE change_class = 'changed') AS changed_members,
  (SELECT count(*) FROM cc1 WHERE change_class = 'returned') AS returned_members,
  (SELECT count(*) FROM c1) AS rows_after,
  (SELECT count(*) FROM c1 WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00') AS open_rows_after
UNION ALL
SELECT 'customer' AS dimension, 2 AS extract_no,
  (SELECT count(*) FROM cc2 WHERE change_class = 'new') AS new_members,
  (SELECT count(*) FROM cc2 WHERE change_class = 'deleted') AS deleted_members,
  (SELECT count(*) FROM cc2 WHERE change_class = 'changed') AS changed_members,
  (SELECT count(*) FROM cc2 WHERE change_class = 'returned') AS returned_members,
  (SELECT count(*) FROM c2) AS rows_after,
  (SELECT count(*) FROM c2 WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00') AS open_rows_after
UNION ALL
SELECT 'customer' AS dimension, 3 AS extract_no,
  (SELECT count(*) FROM cc3 WHERE change_class = 'new') AS new_members,
  (SELECT count(*) FROM cc3 WHERE change_class = 'deleted') AS deleted_members,
  (SELECT count(*) FROM cc3 WHERE change_class = 'changed') AS changed_members,
  (SELECT count(*) FROM cc3 WHERE change_class = 'returned') AS returned_members,
  (SELECT count(*) FROM c3) AS rows_after,
  (SELECT count(*) FROM c3 WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00') AS open_rows_after
UNION ALL
SELECT 'product' AS dimension, 0 AS extract_no,
  (SELECT count(*) FROM pc0 WHERE change_class = 'new') AS new_members,
  (SELECT count(*) FROM pc0 WHERE change_class = 'deleted') AS deleted_members,
  (SELECT count(*) FROM pc0 WHERE change_class = 'changed') AS changed_members,
  (SELECT count(*) FROM pc0 WHERE change_class = 'returned') AS returned_members,
  (SELECT count(*) FROM p0) AS rows_after,
  (SELECT count(*) FROM p0 WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00') AS open_rows_after
UNION ALL
SELECT 'product' AS dimension, 1 AS extract_no,
  (SELECT count(*) FROM pc1 WHERE change_class = 'new') AS new_members,
  (SELECT count(*) FROM pc1 WHERE change_class = 'deleted') AS deleted_members,
  (SELECT count(*) FROM pc1 WHERE change_class = 'changed') AS changed_members,
  (SELECT count(*) FROM pc1 WHERE change_class = 'returned') AS returned_members,
  (SELECT count(*) FROM p1) AS rows_after,
  (SELECT count(*) FROM p1 WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00') AS open_rows_after
UNION ALL
SELECT 'product' AS dimension, 2 AS extract_no,
  (SELECT count(*) FROM pc2 WHERE change_class = 'new') AS new_members,
  (SELECT count(*) FROM pc2 WHERE change_class = 'deleted') AS deleted_members,
  (SELECT count(*) FROM pc2 WHERE change_class = 'changed') AS changed_members,
  (SELECT count(*) FROM pc2 WHERE change_class = 'returned') AS returned_members,
  (SELECT count(*) FROM p2) AS rows_after,
  (SELECT count(*) FROM p2 WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00') AS open_rows_after
UNION ALL
SELECT 'product' AS dimension, 3 AS extract_no,
  (SELECT count(*) FROM pc3 WHERE change_class = 'new') AS new_members,
  (SELECT count(*) FROM pc3 WHERE change_class = 'deleted') AS deleted_members,
  (SELECT count(*) FROM pc3 WHERE change_class = 'changed') AS changed_members,
  (SELECT count(*) FROM pc3 WHERE change_class = 'returned') AS returned_members,
  (SELECT count(*) FROM p3) AS rows_after,
  (SELECT count(*) FROM p3 WHERE valid_to = TIMESTAMP '9999-12-31 00:00:00') AS open_rows_after
