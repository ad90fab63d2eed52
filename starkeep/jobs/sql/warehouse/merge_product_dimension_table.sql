-- Product dimension after merging every extract in order; same rules as the snapshot refresh.
SELECT * FROM p3
