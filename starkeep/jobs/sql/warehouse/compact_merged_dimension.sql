-- Compacting changes no row of the merged product dimension.
SELECT * FROM p3
