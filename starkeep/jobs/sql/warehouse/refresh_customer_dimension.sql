-- Customer dimension after applying every extract in order (type-2 rules, unrolled per extract).
SELECT * FROM c3
