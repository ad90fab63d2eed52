-- Every fact of the cycle shown through the versions its keys name.
SELECT * FROM cycle_view
