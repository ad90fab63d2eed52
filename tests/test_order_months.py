"""Orders stored by month: deliveries rewrite, and loads read, only the months they concern."""

import datetime as dt
from decimal import Decimal

from starkeep.plans.order_months import apply_delivery, read_months, sales_in_window, touched_months
from starkeep.sources.tables import SOURCE_SCHEMAS
from tests.made_source import header_row, line_row


def frames(spark, headers, lines):
    return spark.createDataFrame(headers, SOURCE_SCHEMAS["order_header"]), spark.createDataFrame(lines, SOURCE_SCHEMAS["order_detail"])


def test_orders_move_between_months(spark, scratch):
    march, april, may = (dt.date(2012, m, 1) for m in (3, 4, 5))
    first = frames(
        spark,
        [header_row(1), header_row(1), header_row(2, day="2012-05-02", online=False), header_row(3, day="2012-04-30"), header_row(4)],
        [line_row(1), line_row(1), line_row(1, 11), line_row(2), line_row(3), line_row(6)],
    )
    # Order 1 moves to a later month, 3 loses its date, 6 arrives after its line, and 4 gets its first line.
    second = frames(
        spark, [header_row(1, 2, day="2012-05-31T10:00:00"), header_row(3, 2, day=None), header_row(6, day="2012-03-31")], [line_row(4)])
    apply_delivery(spark, scratch, 0, *first)
    apply_delivery(spark, scratch, 1, *second)
    apply_delivery(spark, scratch, 1, *first)  # a delivery that is done is not applied again
    apply_delivery(spark, scratch, 2, *frames(spark, [header_row(2, 0, day="2011-01-01")], []))  # an older revision changes nothing
    found = {(r["delivery"], r["order_month"]): (r["lines"], r["line_total"]) for r in touched_months(spark, scratch).collect()}
    worth = lambda n: (n, Decimal("7.5") * n)
    assert found == {
        (0, march): worth(2), (0, april): worth(1), (0, may): worth(1),
        (1, march): worth(2), (1, april): worth(0), (1, may): worth(3), (1, None): worth(1),
    }
    lines = {r["sales_order_detail_id"]: r["order_date"] for r in read_months(spark, scratch).collect()}
    assert sorted(lines) == [10, 11, 20, 30, 40, 60] and lines[30] is None

    window = sales_in_window(spark, scratch, dt.datetime(2012, 5, 2), dt.datetime(2012, 5, 31, 12))
    assert sorted(r["sales_order_detail_id"] for r in window.collect()) == [10, 11]
    assert window.inputFiles() and all("order_month=2012-05-01" in file for file in window.inputFiles())
    assert sales_in_window(spark, scratch, dt.datetime(2014, 1, 1), dt.datetime(2014, 2, 1)) is None
