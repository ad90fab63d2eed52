-- Products touched by each refresh after the initial load, with their change class.
SELECT 1 AS extract_no, product_id, change_class FROM pc1 WHERE change_class IS NOT NULL
UNION ALL SELECT 2, product_id, change_class FROM pc2 WHERE change_class IS NOT NULL
UNION ALL SELECT 3, product_id, change_class FROM pc3 WHERE change_class IS NOT NULL
