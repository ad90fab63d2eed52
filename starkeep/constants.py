"""Fixed values of the warehouse model."""

from __future__ import annotations

import datetime as dt

# Open-ended validity: a version whose valid_to is this moment is current.
END = dt.datetime(9999, 12, 31, 0, 0, 0)

# Default calendar of the sales warehouse, both ends included (1,127 days).
CALENDAR_START = dt.date(2011, 5, 31)
CALENDAR_END = dt.date(2014, 6, 30)

# Replacement for missing descriptive text in dimensions.
NOT_AVAILABLE = "N/A"

# A closed version ends this long before its successor starts.
DEFAULT_CLOSE_OFFSET = dt.timedelta(days=1)

# Declared widths of the warehouse's text columns.
CUSTOMER_TEXT_LIMITS = {"title": 10, "first_name": 50, "middle_name": 50, "last_name": 50}
PRODUCT_TEXT_LIMITS = {"name": 50}

# Largest side (rows) that a join may broadcast after its size was counted. Every broadcast passes through
# Spark's driver and stays in the memory of each task that reads it, so this is some ten megabytes.
BROADCAST_ROW_LIMIT = 100_000

# A join key is split off as hot when a sample suggests it holds at least this
# many rows and more than one shuffle partition's share; the sample fraction.
HOT_KEY_MIN_ROWS = 1_000_000
HOT_KEY_SAMPLE = 0.01

# A shuffle join of at least this many rows gets a partition for each half a million of them. Below, Spark's own
# number serves: it merges small partitions until each core has one.
SPREAD_MIN_ROWS = 4_000_000
ROWS_PER_PARTITION = 500_000
