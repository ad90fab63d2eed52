"""Keys, lookups, calendar, narrowing, set differences and checks on small made-up rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkeep.constants import END
from starkeep.functions.columns import narrow_types
from starkeep.operators.calendar import date_dimension
from starkeep.operators.changes import key_difference, row_difference
from starkeep.operators.checks import (
    check_foreign_key,
    check_history,
    check_not_null,
    check_primary_key,
    check_string_length,
)
from starkeep.operators.keys import assign_surrogate_keys, lookup_date_key, lookup_key
from starkeep.operators.reports import rank_by_count
from starkeep.specs import PRODUCT


def test_dense_keys_follow_the_order_across_partitions(spark, scratch):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("v"))
    keyed = assign_surrogate_keys(df, "k", ["v"], scratch, start_after=100, num_partitions=5)
    got = sorted((r["v"], r["k"]) for r in keyed.collect())
    assert got == [(v, 101 + v) for v in range(5000)]


def test_dense_keys_on_empty_input(spark, scratch):
    empty = spark.createDataFrame([], "v long")
    assert assign_surrogate_keys(empty, "k", ["v"], scratch).count() == 0


def test_lookup_key_none_one_or_ambiguous(spark):
    facts = spark.createDataFrame([(1, 10), (2, 20)], "line long, product_id long")
    dim = spark.createDataFrame(
        [(100, 10, "a", END)], "dimension_product_id long, product_id long, name string, valid_to timestamp_ntz")
    got = {r["line"]: r["product_key"] for r in
           lookup_key(facts, dim, ("product_id", "product_id"), PRODUCT.key, "product_key").collect()}
    assert got == {1: 100, 2: None}
    twice = dim.unionByName(spark.createDataFrame(
        [(101, 10, "b", END)], "dimension_product_id long, product_id long, name string, valid_to timestamp_ntz"))
    with pytest.raises(Exception, match="ambiguous"):
        lookup_key(facts, twice, ("product_id", "product_id"), PRODUCT.key, "product_key").collect()


def test_lookup_key_keeps_a_filled_target_and_current_only_skips_closed(spark):
    facts = spark.createDataFrame([(1, 10, 7), (2, 10, None)], "line long, product_id long, product_key long")
    dim = spark.createDataFrame(
        [(100, 10, "old", dt.datetime(2020, 1, 1)), (101, 10, "new", END)],
        "dimension_product_id long, product_id long, name string, valid_to timestamp_ntz")
    got = {r["line"]: r["product_key"] for r in lookup_key(
        facts, dim, ("product_id", "product_id"), PRODUCT.key, "product_key", current_only=True).collect()}
    assert got == {1: 7, 2: 101}


def test_calendar_keys_names_and_bounds(spark):
    cal = date_dimension(spark, dt.date(2011, 5, 31), dt.date(2014, 6, 30))
    assert cal.count() == 1127
    first = cal.filter(F.col("dimension_date_id") == 1).first()
    assert (first["date"], first["day_name"], first["month_name"]) == (dt.date(2011, 5, 31), "Tuesday", "May")
    longer = date_dimension(spark, dt.date(2011, 5, 31), dt.date(2015, 1, 1))
    assert cal.exceptAll(longer).count() == 0
    assert date_dimension(spark, dt.date(2014, 1, 2), dt.date(2014, 1, 1)).count() == 0


def test_date_key_ignores_the_time_of_day(spark):
    cal = date_dimension(spark, dt.date(2011, 5, 31), dt.date(2011, 6, 30))
    facts = spark.createDataFrame(
        [(1, dt.datetime(2011, 6, 1, 15, 30)), (2, dt.datetime(1900, 1, 1)), (3, None)],
        "line long, order_date timestamp_ntz")
    got = {r["line"]: r["date_id"] for r in lookup_date_key(facts, cal).collect()}
    assert got == {1: 2, 2: None, 3: None}


def test_narrowing_truncates_toward_zero(spark):
    df = spark.createDataFrame([(Decimal("2.7"),), (Decimal("-2.7"),)], "x decimal(20,6)")
    assert sorted(r["x"] for r in narrow_types(df, {"x": "bigint"}).collect()) == [-2, 2]


def test_row_difference_is_a_null_safe_set_difference(spark):
    left = spark.createDataFrame([(1, None), (1, None), (2, "x"), (2, "x")], "a long, b string")
    right = spark.createDataFrame([(1, None)], "a long, b string")
    assert [tuple(r) for r in row_difference(left, right).collect()] == [(2, "x")]
    assert [tuple(r) for r in key_difference(left, right, "a").collect()] == [(2,)]


def test_checks_report_bad_rows(spark):
    # Made-up dimension rows: a NULL last name, an 11-character title and a repeated key.
    dim = spark.createDataFrame(
        [(1, 1, "Professor X", "A", "N/A", None), (1, 2, "Dr.", "B", "N/A", "Lee")],
        "k long, customer_id long, title string, first_name string, middle_name string, last_name string")
    nulls = check_not_null(dim, ["title", "last_name"], ["customer_id"]).collect()
    assert [(r["customer_id"], r["column_name"]) for r in nulls] == [(1, "last_name")]
    long = check_string_length(dim, {"title": 10}, ["customer_id"]).collect()
    assert [(r["customer_id"], r["length"]) for r in long] == [(1, 11)]
    assert [tuple(r) for r in check_primary_key(dim, ["k"]).collect()] == [(1, 2)]
    facts = spark.createDataFrame([(1, 5), (2, 1), (3, None)], "line long, customer_key long")
    orphans = check_foreign_key(facts, "customer_key", dim, "k").collect()
    assert [r["line"] for r in orphans] == [1]


def test_history_check_finds_each_law(spark):
    end = END
    t = dt.datetime
    dim = spark.createDataFrame([
        (1, 1, "a", t(2020, 1, 1), end), (2, 1, "b", t(2020, 2, 1), end),          # two open, overlap
        (3, 2, "c", t(2020, 3, 1), t(2020, 2, 1)),                                 # inverted
        (4, 3, "d", t(2020, 1, 1), t(2020, 1, 31)), (4, 4, "e", t(2020, 1, 1), end),  # repeated key
        (5, 5, "f", t(2020, 1, 1), t(2020, 1, 31)), (6, 5, "g", t(2020, 2, 1), end),  # fine
    ], "dimension_product_id long, product_id long, name string, valid_from timestamp_ntz, valid_to timestamp_ntz")
    got = sorted(tuple(r) for r in check_history(dim, PRODUCT).collect())
    assert got == [(1, "overlap"), (1, "two_open"), (2, "inverted"), (3, "key_repeat"), (4, "key_repeat")]


def test_rank_by_count_shares_ranks_on_ties(spark):
    df = spark.createDataFrame([(1, 5), (2, 9), (3, 5), (4, 1)], "p long, lines long")
    got = {r["p"]: r["rank"] for r in rank_by_count(df, "lines").collect()}
    assert got == {2: 1, 1: 2, 3: 2, 4: 4}


def test_schema_of_dimension_spec():
    assert PRODUCT.schema.names == ["dimension_product_id", "product_id", "name", "valid_from", "valid_to"]
    assert isinstance(PRODUCT.schema["valid_to"].dataType, T.TimestampNTZType)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_hot_key_split_join_equals_the_plain_join(spark, how):
    from starkeep.operators.joins import hot_keys, join_splitting_hot_keys

    # Made-up rows: key 7 holds a third of the big side; NULL keys and unmatched keys included.
    big = spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).when(F.col("id") % 97 == 0, F.lit(None))
        .otherwise(F.col("id") % 50).cast("long").alias("k"),
        F.col("id").alias("v"))
    small = spark.range(0, 40).select(F.col("id").cast("long").alias("k"), (F.col("id") * 10).alias("w"))
    assert hot_keys(big, "k", sample_fraction=0.5, min_rows=10) == [7]
    split = join_splitting_hot_keys(big, small, "k", how, sample_fraction=0.5, min_rows=10)
    plain = big.join(small, "k", how)

    def rows(df):
        return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, x or 0) for x in t))

    assert rows(split) == rows(plain.select(*split.columns))
