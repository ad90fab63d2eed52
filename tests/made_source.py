"""A small made-up source folder: two extracts, a few customers, two products and the orders a test gives."""

import datetime as dt
from decimal import Decimal

from starkeep.sources.tables import SOURCE_SCHEMAS

FIRST, SECOND = dt.datetime(2012, 5, 31, 12), dt.datetime(2013, 1, 31, 12)
PRODUCTS = {1: "Lamp", 2: "Tent"}
CUSTOMERS = (10, 11, 12)


def header_row(order, revision=1, day="2012-03-05", customer=10, online=True, status=5, arrived="2012-03-06"):
    at = None if day is None else dt.datetime.fromisoformat(day)
    zero = Decimal(0)
    return (order, revision, at, at or FIRST, None, status, online, None, customer, 1, zero, zero, zero, zero, None,
            dt.datetime.fromisoformat(arrived))


def line_row(order, line=None, product=1, quantity=2, total="7.50", arrived="2012-03-06"):
    return (order, order * 10 if line is None else line, None, quantity, product, 1, Decimal(1), Decimal(0), Decimal(total),
            dt.datetime.fromisoformat(arrived))


def add_rows(spark, source, table, rows):
    spark.createDataFrame(rows, SOURCE_SCHEMAS[table]).coalesce(1).write.mode("append").parquet(f"{source}/{table}.parquet")


def make_source(spark, source, headers, lines, nameless=()):
    """Write the five tables. Customers in ``nameless`` have no person in the first extract."""
    start = dt.datetime(2011, 1, 1)
    products, people, accounts = [], [], []
    for number, taken in enumerate((FIRST, SECOND)):
        products += [(number, taken, k, name, f"P-{k}", None, Decimal(5), start, None, start) for k, name in PRODUCTS.items()]
        accounts += [(number, taken, c, 100 + c, None, 1, f"A{c}", start) for c in CUSTOMERS]
        people += [(number, taken, 100 + c, "IN", None, "Ann", None, f"Name{c}", None, 0, start)
                   for c in CUSTOMERS if number or c not in nameless]
    for table, rows in (("product_extract", products), ("person_extract", people), ("customer_extract", accounts),
                        ("order_header", headers), ("order_detail", lines)):
        add_rows(spark, source, table, rows)
