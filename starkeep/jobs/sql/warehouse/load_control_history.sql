-- One control row per load.
SELECT CAST(s.k AS INTEGER) AS load_no, s.t AS mark,
       CAST((SELECT count(*) FROM facts f WHERE f.load_no = s.k) AS BIGINT) AS loaded_lines,
       CAST((SELECT count(*) FROM graded g WHERE g.load_no = s.k AND g.reason IS NOT NULL) AS BIGINT) AS rejected_lines
FROM sched s
