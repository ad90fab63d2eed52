"""starkeep: build and maintain a star-schema sales warehouse on Spark.

The library turns raw relational source tables (product, person and customer
extracts plus an order header/line feed) into a star schema with type-2
dimension history, loads facts incrementally from a high-water mark, checks
integrity rules and reports on the result.  Every step is a DataFrame
transformation; I/O happens only at the edges (``starkeep.sources``) and in the
end-to-end loads (``starkeep.plans``).
"""

from starkeep.constants import END

__all__ = ["END"]
