-- Per incremental load, whether all its keyed rows pass the fact rules and what was appended.
SELECT CAST(s.k AS INTEGER) AS load_no, n_bad = 0 AS published,
       CAST(CASE WHEN n_bad = 0 THEN n ELSE 0 END AS BIGINT) AS rows_appended, CAST(n_bad AS BIGINT) AS failing_rows
FROM sched s
JOIN (SELECT load_no, count(*) AS n, count(*) FILTER (WHERE reason IS NOT NULL) AS n_bad FROM graded GROUP BY 1) g
  ON g.load_no = s.k
WHERE s.k > 0
