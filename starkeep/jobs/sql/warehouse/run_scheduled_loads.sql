-- Loads done by three runs, each of which applies the extracts that have arrived since the load mark.
WITH runs(run_no, run_at) AS (
  VALUES (1, TIMESTAMP '2013-01-31 12:00:00'), (2, TIMESTAMP '2013-02-28 12:00:00'), (3, TIMESTAMP '2014-07-01 12:00:00')),
versions AS (
  SELECT 0 AS k, (SELECT count(*) FROM p0) AS p, (SELECT count(*) FROM c0) AS c
  UNION ALL SELECT 1, (SELECT count(*) FROM p1), (SELECT count(*) FROM c1)
  UNION ALL SELECT 2, (SELECT count(*) FROM p2), (SELECT count(*) FROM c2)
  UNION ALL SELECT 3, (SELECT count(*) FROM p3), (SELECT count(*) FROM c3)),
lines AS (
  SELECT load_no, count(*) FILTER (WHERE reason IS NULL) AS loaded, count(reason) AS rejected,
         sum(line_total) FILTER (WHERE reason IS NULL) AS total
  FROM graded GROUP BY 1)
SELECT CAST((SELECT min(run_no) FROM runs WHERE run_at >= s.t) AS INTEGER) AS run_no, CAST(s.k AS INTEGER) AS load_no,
       lag(s.t) OVER (ORDER BY s.k) AS mark_before, s.t AS mark_after,
       coalesce(loaded, 0) AS loaded_lines, coalesce(rejected, 0) AS rejected_lines,
       CAST(coalesce(total, 0) AS DECIMAL(38,6)) AS loaded_line_total, v.p AS product_versions, v.c AS customer_versions
FROM sched s JOIN versions v ON v.k = s.k LEFT JOIN lines l ON l.load_no = s.k
