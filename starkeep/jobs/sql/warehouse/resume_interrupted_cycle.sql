-- An interrupted and resumed cycle equals an uninterrupted one.
SELECT * FROM cycle_view
