"""Type-2 history rules on small hand-built extracts (all rows are made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkeep.constants import END
from starkeep.operators.changes import classify_members
from starkeep.operators.extract import cleanse_customers, cleanse_products, one_row_per_key
from starkeep.operators.history import apply_changes
from starkeep.sources.storage import empty_frame, materialize
from starkeep.specs import CUSTOMER, PRODUCT

START = dt.datetime(2019, 1, 1)
LOADS = [dt.datetime(2020, 1, 10, 12), dt.datetime(2020, 2, 10, 12), dt.datetime(2020, 3, 10, 12)]
PRODUCT_SOURCE = T.StructType([
    T.StructField("product_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("sell_start_date", T.TimestampNTZType()), T.StructField("sell_end_date", T.TimestampNTZType()),
])
NAMES = {
    # product_id: names in loads 0, 1, 2 (None = absent, "NULL" = NULL name)
    1: ("Bolt", "Bolt", "Bolt"),
    2: ("Nut", "Hex nut", "Nut"),
    3: ("Cog", None, "Cog"),
    4: ("NULL", "NULL", "NULL"),
    5: ("Pin", "Pin", "Pin"),
    6: (None, "Cam", "Cam XL"),
}


def product_rows(spark, load):
    rows = []
    for pid, names in NAMES.items():
        name = names[load]
        if name is None:
            continue
        end = dt.datetime(2019, 12, 31) if pid == 5 else None
        rows.append((pid, None if name == "NULL" else name, START, end))
    return spark.createDataFrame(rows, PRODUCT_SOURCE)


def refresh(spark, dim, source, spec, as_of, work, present=None):
    classified = materialize(classify_members(dim, source, spec, as_of, present), f"{work}/changes")
    return materialize(apply_changes(dim, classified, spec, as_of, f"{work}/apply"), f"{work}/dim"), classified


def product_history(spark, scratch, loads=3):
    dim = empty_frame(spark, PRODUCT.schema)
    for k in range(loads):
        source = cleanse_products(one_row_per_key(product_rows(spark, k), "product_id", "test"))
        dim, _ = refresh(spark, dim, source, PRODUCT, LOADS[k], f"{scratch}/load{k}")
    return dim


def test_product_history_after_three_loads(spark, scratch):
    dim = product_history(spark, scratch)
    got = sorted(tuple(r) for r in dim.select(*PRODUCT.columns).collect())

    def noon(month_day):
        return dt.datetime(2020, *month_day, 12)

    assert got == [
        (1, 1, "Bolt", START, END),
        (2, 2, "Nut", START, noon((2, 9))),
        (3, 3, "Cog", START, noon((2, 9))),
        (4, 4, "N/A", START, END),
        (5, 5, "Pin", START, dt.datetime(2019, 12, 31)),
        (6, 6, "Cam", START, noon((3, 9))),
        (7, 2, "Hex nut", LOADS[1], noon((3, 9))),
        (8, 2, "Nut", LOADS[2], END),
        (9, 3, "Cog", LOADS[2], END),
        (10, 6, "Cam XL", LOADS[2], END),
    ]


def test_rerunning_an_applied_extract_changes_nothing(spark, scratch):
    dim = product_history(spark, scratch)
    source = cleanse_products(one_row_per_key(product_rows(spark, 2), "product_id", "test"))
    again, classified = refresh(spark, dim, source, PRODUCT, LOADS[2], f"{scratch}/again")
    assert classified.count() == 0
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, dim.collect()))


def test_gap_free_history_closes_at_the_successor_start(spark, scratch):
    spec = PRODUCT.with_close_offset(dt.timedelta(0))
    dim = empty_frame(spark, spec.schema)
    for k in range(2):
        source = cleanse_products(one_row_per_key(product_rows(spark, k), "product_id", "test"))
        dim, _ = refresh(spark, dim, source, spec, LOADS[k], f"{scratch}/gf{k}")
    closed = {r["product_id"]: r["valid_to"] for r in dim.filter(F.col("product_id") == 2).collect()
              if r["name"] == "Nut"}
    assert closed == {2: LOADS[1]}


CUSTOMER_ROWS = T.StructType([
    T.StructField("customer_id", T.LongType()), T.StructField("title", T.StringType()),
    T.StructField("first_name", T.StringType()), T.StructField("middle_name", T.StringType()),
    T.StructField("last_name", T.StringType()),
])


def test_customer_rules(spark, scratch):
    # Made-up people: 1 keeps an empty title, 2 has NULL title and middle name,
    # 3 loses its person row but keeps its account, 4 changes case only.
    first = spark.createDataFrame(
        [(1, "", "Ann", "B", "Ray"), (2, None, "Bo", None, "Lin"), (3, "Dr.", "Cy", "D", "Fox"),
         (4, None, "Di", "E", "mayer")], CUSTOMER_ROWS)
    dim, _ = refresh(spark, empty_frame(spark, CUSTOMER.schema),
                     cleanse_customers(first), CUSTOMER, LOADS[0], f"{scratch}/c0")
    rows = {r["customer_id"]: r for r in dim.collect()}
    assert rows[1]["title"] == "" and rows[2]["title"] == "N/A" and rows[2]["middle_name"] == "N/A"
    assert rows[2]["valid_from"] == LOADS[0] and rows[2]["valid_to"] == END

    second = spark.createDataFrame(
        [(1, "", "Ann", "B", "Ray"), (2, None, "Bo", None, "Lin"), (4, None, "Di", "E", "Mayer")], CUSTOMER_ROWS)
    accounts = spark.createDataFrame([(1,), (2,), (3,), (4,)], "customer_id bigint")
    dim2, classified = refresh(spark, dim, cleanse_customers(second), CUSTOMER, LOADS[1], f"{scratch}/c1", accounts)
    classes = {r["customer_id"]: r["change_class"] for r in classified.collect()}
    assert classes == {4: "changed"}
    open_3 = dim2.filter((F.col("customer_id") == 3) & (F.col("valid_to") == F.lit(END))).count()
    assert open_3 == 1


def test_repeated_business_key_with_different_values_fails(spark):
    rows = spark.createDataFrame(
        [(1, "Bolt", START, None), (1, "Bolt", START, None), (2, "Nut", START, None), (2, "Screw", START, None)],
        PRODUCT_SOURCE)
    with pytest.raises(Exception, match="differing rows"):
        one_row_per_key(rows, "product_id", "product_extract").collect()


def test_identical_repeated_rows_count_once(spark):
    rows = spark.createDataFrame([(1, None, START, None), (1, None, START, None)], PRODUCT_SOURCE)
    assert one_row_per_key(rows, "product_id", "product_extract").count() == 1
