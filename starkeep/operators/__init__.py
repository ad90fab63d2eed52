"""DataFrame-to-DataFrame operators of the warehouse.

- ``extract``: source rows for dimensions and facts, cleansing, online sales lines
- ``keys``: dense surrogate keys and business-key lookups
- ``calendar``: the date dimension
- ``changes``: set differences and classification of members against a dimension
- ``history``: type-2 inserts, closes and re-versioning
- ``checks``: integrity checks that return offending rows
- ``reports``: grouped counts and rankings
- ``joins``: joins that broadcast a side only after counting it
"""
