"""Publishing and merging: a failed write leaves the table as it was (rows made up for the tests)."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starkeep.operators.extract import cleanse_products, one_row_per_key
from starkeep.plans.merge import MergedDimensionTable
from starkeep.sources.storage import publish_rows, try_read_table, write_table
from starkeep.specs import PRODUCT
from tests.test_history import LOADS, PRODUCT_SOURCE, START


def source(spark, rows):
    frame = spark.createDataFrame([(pid, name, START, None) for pid, name in rows], PRODUCT_SOURCE)
    return cleanse_products(one_row_per_key(frame, "product_id", "test"))


def test_publish_writes_nothing_when_a_row_breaks_a_rule(spark, scratch):
    batch = spark.createDataFrame([(1, 10), (2, None)], "sales_id long, product_key long")
    target = os.path.join(scratch, "facts")
    published, failing = publish_rows(batch, target, batch.filter(F.col("product_key").isNull()))
    assert (published, failing) == (False, 1)
    assert try_read_table(spark, target) is None
    published, failing = publish_rows(batch.filter("product_key is not null"), target,
                                      batch.filter("product_key is null and sales_id < 0"))
    assert (published, failing) == (True, 0)
    assert try_read_table(spark, target).count() == 1


def test_merged_table_ignores_an_uncommitted_merge_and_skips_a_repeated_one(spark, scratch):
    table = MergedDimensionTable(spark, os.path.join(scratch, "d_product"), PRODUCT)
    assert table.merge(0, source(spark, [(1, "Bolt"), (2, "Nut")]), LOADS[0])
    assert table.merge(1, source(spark, [(1, "Bolt"), (2, "Hex nut")]), LOADS[1])
    before = sorted(map(tuple, table.read().collect()))
    assert len(before) == 3

    # A merge that wrote its change files but died before its commit row.
    stray = spark.createDataFrame([(99, 5, "Ghost", START, START)], PRODUCT.schema)
    write_table(stray, os.path.join(scratch, "d_product", "inserts", "merge_no=2"))
    assert sorted(map(tuple, table.read().collect())) == before

    assert not table.merge(1, source(spark, [(1, "Bolt"), (2, "Hex nut")]), LOADS[1])
    assert sorted(map(tuple, table.read().collect())) == before
    closed = {r["name"]: r["valid_to"] for r in table.read().collect() if r["product_id"] == 2}
    assert closed["Nut"] == LOADS[1] - dt.timedelta(days=1)


def test_compacted_table_keeps_its_rows_and_takes_further_merges(spark, scratch):
    table = MergedDimensionTable(spark, os.path.join(scratch, "compacted"), PRODUCT)
    plain = MergedDimensionTable(spark, os.path.join(scratch, "plain"), PRODUCT)
    names = ["Nut", "Hex nut", "Nut"]
    rows = lambda t: sorted(map(tuple, t.read().collect()))
    assert not table.compact()
    for k, name in enumerate(names):
        for t in (table, plain):
            assert t.merge(k, source(spark, [(1, "Bolt"), (2, name)]), LOADS[k])
        # A compaction that died before its commit row.
        stray = spark.createDataFrame([(99, 5, "Ghost", START, START)], PRODUCT.schema)
        write_table(stray, os.path.join(scratch, "compacted", "base", f"merge_no={k}"))
        assert rows(table) == rows(plain)
        assert table.compact()
        assert not table.compact()
        assert rows(table) == rows(plain)
    with pytest.raises(ValueError):
        plain.merge(-1, source(spark, []), LOADS[0])
