"""Extraction, the star without history and its reports, against rows written by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from starkeep.constants import END
from starkeep.operators.changes import current_versions
from starkeep.operators.extract import extract_customers, extract_products
from starkeep.operators.keys import star_join
from starkeep.operators.reports import count_by_group, top_sellers
from starkeep.plans.plain import load_plain_star
from starkeep.sources.storage import stage_rows
from starkeep.sources.tables import Sources
from starkeep.specs import PRODUCT
from tests.made_source import SECOND, add_rows, header_row, line_row, make_source

START = dt.datetime(2011, 1, 1)


@pytest.fixture(scope="module")
def source(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("source"))
    headers = [header_row(1), header_row(2, customer=11), header_row(3, online=False), header_row(4, customer=99),
               header_row(5, day="1900-01-01"), header_row(6, customer=12)]
    lines = [line_row(1), line_row(1), line_row(1, 11, product=2), line_row(2, product=2, quantity=5), line_row(3), line_row(4),
             line_row(5), line_row(6, product=77)]
    make_source(spark, folder, headers, lines, nameless=(12,))
    # A repeated catalogue row, and one without a name and with an end of sale.
    add_rows(spark, folder, "product_extract", [
        (1, SECOND, 1, "Lamp", "P-1", None, Decimal(5), START, None, START),
        (1, SECOND, 3, None, "P-3", None, Decimal(5), START, SECOND, START),
    ])
    return Sources(spark, folder)


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns or df.columns).collect()), key=str)


def test_products_keep_nulls_and_count_once(source):
    assert rows(extract_products(source.product, 1)) == sorted(
        [(1, "Lamp", START, None), (2, "Tent", START, None), (3, None, START, SECOND)], key=str)


def test_customers_without_a_person_drop_out(source):
    assert rows(extract_customers(source.customer, source.person, 0)) == [
        (10, None, "Ann", None, "Name10"), (11, None, "Ann", None, "Name11")]
    assert [r[0] for r in rows(extract_customers(source.customer, source.person, 1))] == [10, 11, 12]


def test_plain_star_and_its_top_sellers(spark, source, scratch):
    star = load_plain_star(spark, source, scratch, 1, SECOND)
    assert rows(star.products) == [(1, 1, "Lamp"), (2, 2, "Tent"), (3, 3, "N/A")]
    assert rows(star.customers, "customer_id", "title", "last_name") == [(c, "N/A", f"Name{c}") for c in (10, 11, 12)]
    facts = rows(star.facts, "sales_order_detail_id", "sales_id", "customer_key", "product_key", "date_id", "quantity")
    assert facts == [(10, 1, 1, 1, 280, 2), (11, 2, 1, 2, 280, 2), (20, 3, 2, 2, 280, 5)]
    assert rows(star.rejects, "sales_order_detail_id", "reason") == [(50, "date")]
    assert [tuple(r) for r in top_sellers(star.facts, star.products).select("name", "lines").collect()] == [("Tent", 2), ("Lamp", 1)]
    named = star_join(star.facts, star.products, "product_key", PRODUCT.key)
    assert rows(named, "sales_order_detail_id", "name") == [(10, "Lamp"), (11, "Tent"), (20, "Tent")]


def test_groups_are_counted_with_nulls_as_one(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), (None, 3), (None, 3)], "k string, v int")
    assert rows(count_by_group(df, ["k"], "lines")) == sorted([("a", 2), (None, 2)], key=str)


def test_only_open_versions_are_current(spark):
    dim = spark.createDataFrame([(1, START), (2, END), (3, None)], "k int, valid_to timestamp_ntz")
    assert rows(current_versions(dim), "k") == [(2,)]


def test_a_staged_batch_replaces_the_one_before(spark, scratch):
    stage_rows(spark.range(5), scratch)
    assert rows(stage_rows(spark.range(7, 9), scratch)) == [(7,), (8,)]
