-- Per load: candidates, loaded and rejected lines, loaded totals.
SELECT CAST(s.k AS INTEGER) AS load_no,
       CAST((SELECT count(*) FROM cand c WHERE c.load_no = s.k) AS BIGINT) AS candidate_lines,
       CAST((SELECT count(*) FROM facts f WHERE f.load_no = s.k) AS BIGINT) AS loaded_lines,
       CAST((SELECT count(*) FROM graded g WHERE g.load_no = s.k AND g.reason IS NOT NULL) AS BIGINT) AS rejected_lines,
       CAST(coalesce((SELECT sum(quantity) FROM facts f WHERE f.load_no = s.k), 0) AS BIGINT) AS loaded_quantity,
       CAST(coalesce((SELECT sum(line_total) FROM facts f WHERE f.load_no = s.k), 0) AS DECIMAL(38,6)) AS loaded_line_total
FROM sched s
