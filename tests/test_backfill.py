"""The late-line correction batch, checked line by line in Python."""

import datetime as dt

from starkeep.constants import END
from starkeep.jobs import common, sales
from starkeep.specs import CUSTOMER, PRODUCT
from tests.conftest import data_dir


def test_backfill_loads_or_rejects_every_late_line_once(spark):
    source = data_dir("sf0.01")
    rows = sales.backfill_late_sales(spark, source).collect()
    late = {r["sales_order_detail_id"]: r["load_no"] for r in sales.late_arriving_sales(spark, source).collect()}
    assert sorted(r["sales_order_detail_id"] for r in rows) == sorted(late)
    assert all(r["load_no"] == late[r["sales_order_detail_id"]] for r in rows)

    wh = common.warehouse(spark, source)
    open_customer = {r["customer_id"]: r[CUSTOMER.key] for r in wh.dimension(CUSTOMER).collect() if r["valid_to"] == END}
    open_product = {r["product_id"]: r[PRODUCT.key] for r in wh.dimension(PRODUCT).collect() if r["valid_to"] == END}
    first_day = dt.date(2011, 5, 31)
    previous_max = max(int(r["max_sales_id"]) for r in wh.loads.values())

    loaded = [r for r in rows if r["status"] == "loaded"]
    for r in loaded:
        assert r["customer_key"] == open_customer[r["customer_id"]]
        assert r["product_key"] == open_product[r["product_id"]]
    assert sorted(r["sales_id"] for r in loaded) == list(range(previous_max + 1, previous_max + 1 + len(loaded)))
    for r in rows:
        if r["status"] == "rejected":
            expected = ("customer" if r["customer_id"] not in open_customer
                        else "product" if r["product_id"] not in open_product else "date")
            assert r["reason"] == expected
    assert loaded and all(1 <= r["date_id"] <= (dt.date(2014, 6, 30) - first_day).days + 1 for r in loaded)
