"""Joins with a side that is too large to broadcast (rows made up for the tests)."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from starkeep.operators.changes import classify_members
from starkeep.operators.joins import join_small, partitions_if_large
from starkeep.sources.storage import empty_frame
from starkeep.specs import CUSTOMER


def test_only_a_small_side_passes_through_the_driver(spark):
    big = spark.range(10)
    plan = lambda rows: join_small(big, spark.range(rows), "id")._jdf.queryExecution().analyzed().toString()
    assert "strategy=broadcast" in plan(1_000)
    assert "strategy=broadcast" not in plan(150_000)


def test_hot_keys_are_sought_in_the_stored_table_and_not_in_the_joined_rows(spark):
    stored = spark.range(100)
    costly = stored.filter(F.raise_error(F.lit("ran the rows to plan their join")).isNull())
    joined = join_small(costly, spark.range(50), "id", "left", small_enough=False, keys_from=stored)
    assert joined.columns == ["id"]


def test_a_key_set_past_the_limit_is_not_broadcast_by_spark_either(spark):
    joined = join_small(spark.range(10), spark.range(150_000), "id", "left_semi")
    assert joined.count() == 10
    assert "BroadcastHashJoin" not in joined._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("how", ["inner", "left_semi"])
def test_a_large_join_gets_partitions_for_its_rows(spark, how):
    big = spark.range(4_750_000)
    joined = join_small(big, spark.range(150_000), "id", how)
    dealt = re.findall(r"hashpartitioning\(id#\d+L, (\d+)\)", joined._jdf.queryExecution().executedPlan().toString())
    assert len(dealt) == 2 and min(map(int, dealt)) > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert joined.count() == 150_000


def test_an_aggregate_does_not_set_the_partitions_of_a_large_join(spark):
    versions = spark.range(300_000).select((F.col("id") % 150_000).alias("id")).groupBy("id").count()
    joined = join_small(spark.range(4_750_000), versions, "id", "left")
    dealt = re.findall(r"hashpartitioning\(id#\d+L, (\d+)\)", joined._jdf.queryExecution().executedPlan().toString())
    own = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert sorted(int(n) > own for n in dealt) == [False, True, True]


def test_a_refresh_does_not_broadcast_the_accounts_of_its_extract(spark):
    source = empty_frame(spark, CUSTOMER.schema).select(*CUSTOMER.source_columns)
    accounts = spark.range(150_000).withColumnRenamed("id", "customer_id")
    found = classify_members(empty_frame(spark, CUSTOMER.schema), source, CUSTOMER, dt.datetime(2013, 1, 31), accounts)
    assert "BroadcastHashJoin" not in found._jdf.queryExecution().executedPlan().toString()


def test_only_large_loads_are_numbered_in_more_partitions(spark):
    assert partitions_if_large(spark.range(1_000)) is None
    assert partitions_if_large(spark.range(6_000_000)) == 12
