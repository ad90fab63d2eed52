"""Corrections of loaded sales and retries of rejected ones, against rows written by hand."""

import datetime as dt
from decimal import Decimal

import pytest

from starkeep.plans import summaries
from starkeep.plans.corrections import correct_sales, corrections
from starkeep.plans.layout import Layout, fact_batches
from starkeep.plans.loads import run_warehouse_cycle
from starkeep.sources.tables import Sources
from tests.made_source import add_rows, header_row, line_row, make_source


def corrected(spark, layout, number):
    """The rows of one correction run: line, kind, customer, day number, quantity, total."""
    rows = corrections(spark, layout).filter(f"correction_no = {number}").collect()
    return sorted((r["sales_order_detail_id"], r["kind"], r["customer_id"], r["date_id"], r["quantity"], str(r["line_total"])) for r in rows)


@pytest.fixture(scope="module")
def revised(spark, tmp_path_factory):
    source, root = (str(tmp_path_factory.mktemp(name)) for name in ("source", "warehouse"))
    later = {"revision": 2, "arrived": "2013-05-01"}
    headers = [
        header_row(1), header_row(1),
        header_row(2), header_row(2, status=6, **later),
        header_row(3), header_row(3, customer=11, **later),
        header_row(4), header_row(4, online=None, **later),
        header_row(5), header_row(5, customer=99, **later),
        header_row(6), header_row(6, day="2012-04-01T08:00:00", **later),
        header_row(7, status=6),
        header_row(8), header_row(8, day="1900-01-01", **later),
        header_row(9), header_row(9, **later),
    ]
    make_source(spark, source, headers, [line_row(order) for order in range(1, 10)] + [line_row(2, 21, 2, 1, "3")])
    run_warehouse_cycle(spark, Sources(spark, source), root)
    assert correct_sales(spark, Sources(spark, source), root) == 1
    return source, root


MARCH_5, APRIL_1 = 280, 307  # days after 2011-05-30


def test_wrong_sales_are_taken_back_and_stated_anew(spark, revised):
    _, root = revised
    back = lambda line, quantity=-2, total="-7.500000": (line, "reversal", 10, MARCH_5, quantity, total)
    assert corrected(spark, Layout(root), 1) == sorted([
        back(20), back(21, -1, "-3.000000"),
        back(30), (30, "replacement", 11, MARCH_5, 2, "7.500000"),
        back(40), back(50),
        back(60), (60, "replacement", 10, APRIL_1, 2, "7.500000"),
        back(70), back(80),
    ])
    rejected = spark.read.parquet(f"{root}/f_sales_rejects/correction_no=1")
    assert {(r["sales_order_detail_id"], r["reason"]) for r in rejected.collect()} == {(50, "customer"), (80, "date")}


def test_later_revisions_correct_the_corrections(spark, revised):
    source, root = revised
    sources, layout = Sources(spark, source), Layout(root)
    assert correct_sales(spark, sources, root) is None and fact_batches(spark, layout)[-1] == "correction_no=1"
    totals = lambda: summaries.running_totals(summaries.update_summary(spark, layout, "monthly_totals", summaries.monthly_totals))
    found = {(r["batch"], r["month"].month, r["product_id"]): (r["lines"], r["quantity"], r["line_total"]) for r in totals().collect()}
    assert found == {
        (0, 3, 1): (9, 18, Decimal("67.5")), (0, 3, 2): (1, 1, Decimal(3)),
        (2, 3, 1): (3, 6, Decimal("22.5")), (2, 3, 2): (0, 0, Decimal(0)), (2, 4, 1): (1, 2, Decimal("7.5")),
    }
    # Order 3 goes back to its first customer, 4 is online again, 5 gets a known customer, 6 is cancelled.
    third = {"revision": 3, "arrived": "2013-06-01"}
    add_rows(spark, source, "order_header", [header_row(3, **third), header_row(4, **third), header_row(5, customer=12, **third),
                                             header_row(6, day="2012-04-01", status=6, **third)])
    assert correct_sales(spark, sources, root) == 2
    assert corrected(spark, layout, 2) == [
        (30, "replacement", 10, MARCH_5, 2, "7.500000"), (30, "reversal", 11, MARCH_5, -2, "-7.500000"),
        (40, "replacement", 10, MARCH_5, 2, "7.500000"), (50, "replacement", 12, MARCH_5, 2, "7.500000"),
        (60, "reversal", 10, APRIL_1, -2, "-7.500000"),
    ]
    assert correct_sales(spark, sources, root) is None
    ids = [r[0] for r in spark.read.parquet(*(f"{root}/f_sales/{b}" for b in fact_batches(spark, layout))).select("sales_id").collect()]
    assert sorted(ids) == list(range(1, len(ids) + 1))
    last = {(r["month"].month, r["product_id"]): r["lines"] for r in totals().filter("batch = 3").collect()}
    assert last == {(3, 1): 5, (4, 1): 0}  # orders 1, 3, 4, 5 and 9


def test_rejected_lines_load_once_their_keys_exist(spark, tmp_path_factory):
    source, root = (str(tmp_path_factory.mktemp(name)) for name in ("source", "warehouse"))
    # Customer 12 gets a name with the second extract; order 3's day is beyond the first calendar.
    headers = [header_row(1), header_row(2, customer=12), header_row(3, day="2012-05-20"), header_row(4, day="1900-01-01"),
               header_row(5, day="2012-12-01", customer=12, arrived="2012-12-02")]
    make_source(spark, source, headers, [line_row(k) for k in range(1, 5)] + [line_row(5, arrived="2012-12-02")], nameless=(12,))
    sources, start = Sources(spark, source), dt.date(2011, 5, 31)
    run_warehouse_cycle(spark, sources, root, (start, dt.date(2012, 5, 1)), last_load=0, retry_rejected=True)
    wh = run_warehouse_cycle(spark, sources, root, (start, dt.date(2013, 6, 30)), retry_rejected=True)
    facts = {r["sales_order_detail_id"]: (r["load_no"], r["date_id"]) for r in wh.facts().collect()}
    assert facts == {10: (0, MARCH_5), 20: (1, MARCH_5), 30: (1, MARCH_5 + 76), 50: (1, MARCH_5 + 271)} and wh.facts().count() == 4
    assert sorted((r["load_no"], r["sales_order_detail_id"]) for r in wh.rejects().collect()) == [(0, 20), (0, 30), (0, 40), (1, 40)]
