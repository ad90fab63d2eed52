"""Sales extraction windows, fact keys and restartable loads."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from starkeep.operators.extract import extract_sales
from starkeep.plans.loads import UnresolvedSalesError, run_warehouse_cycle
from starkeep.sources.tables import SOURCE_SCHEMAS, Sources
from starkeep.specs import CUSTOMER, PRODUCT
from tests.conftest import data_dir

MARK = dt.datetime(2013, 1, 31, 12)
AS_OF = dt.datetime(2013, 9, 30, 12)


def header_row(order_id, order_date, revision=1, online=True, arrived=None):
    return (order_id, revision, order_date, None, None, 5, online, None, 11000, 1,
            Decimal("1"), Decimal("0"), Decimal("0"), Decimal("1"), None, arrived or order_date)


def detail_row(order_id, line_id, arrived):
    return (order_id, line_id, None, 1, 1017, 1, Decimal("1"), Decimal("0"), Decimal("1.5"), arrived)


def test_window_takes_only_orders_after_the_mark_up_to_the_load_time(spark):
    # Made-up orders dated around the mark and the load time.
    second = dt.timedelta(seconds=1)
    dates = {1: MARK - second, 2: MARK, 3: MARK + second, 4: AS_OF, 5: AS_OF + second}
    header = spark.createDataFrame([header_row(i, d, arrived=MARK - dt.timedelta(days=400)) for i, d in dates.items()],
                                   SOURCE_SCHEMAS["order_header"])
    detail = spark.createDataFrame([detail_row(i, 100 + i, MARK - dt.timedelta(days=400)) for i in dates],
                                   SOURCE_SCHEMAS["order_detail"])
    keys_c = spark.createDataFrame([(11000,)], "customer_id long")
    keys_p = spark.createDataFrame([(1017,)], "product_id long")
    got = extract_sales(header, detail, keys_c, keys_p, as_of=AS_OF, after=MARK, until=AS_OF)
    assert sorted(r["sales_order_detail_id"] for r in got.collect()) == [103, 104]


def test_latest_revision_and_arrival_decide(spark):
    # Order 1 turns offline in revision 2; order 2's line arrives after the load time.
    day = dt.datetime(2013, 5, 1)
    header = spark.createDataFrame(
        [header_row(1, day, 1, True, day), header_row(1, day, 2, False, day), header_row(1, day, 2, False, day),
         header_row(2, day, 1, True, day)], SOURCE_SCHEMAS["order_header"])
    detail = spark.createDataFrame(
        [detail_row(1, 11, day), detail_row(2, 21, AS_OF + dt.timedelta(days=1)),
         detail_row(2, 22, day), detail_row(2, 22, day), detail_row(2, 23, day)], SOURCE_SCHEMAS["order_detail"])
    keys_c = spark.createDataFrame([(11000,)], "customer_id long")
    keys_p = spark.createDataFrame([(1017,)], "product_id long")
    got = extract_sales(header, detail, keys_c, keys_p, as_of=AS_OF, after=MARK, until=AS_OF)
    # Lines 22 and 23 look alike but are two lines; 22's repeated delivery counts once.
    assert sorted(r["sales_order_detail_id"] for r in got.collect()) == [22, 23]


def cycle_view(wh):
    facts = wh.facts().select("sales_order_detail_id", "load_no", "sales_id", "customer_key", "product_key", "date_id")
    dims = [sorted(map(tuple, wh.dimension(spec).collect())) for spec in (PRODUCT, CUSTOMER)]
    return sorted(map(tuple, facts.collect())), dims, sorted(map(tuple, wh.rejects().collect()))


@pytest.fixture(scope="module")
def uninterrupted(spark):
    from starkeep.sources.storage import new_work_folder

    return cycle_view(run_warehouse_cycle(spark, Sources(spark, data_dir("sf0.001")),
                                          new_work_folder(spark, "cycle")))


class Stop(RuntimeError):
    pass


@pytest.mark.parametrize("stop_at", [(0, "customer"), (1, "product"), (2, "facts"), (3, "control")])
def test_restart_after_a_stop_equals_an_uninterrupted_run(spark, scratch, uninterrupted, stop_at):
    sources = Sources(spark, data_dir("sf0.001"))

    def stop(load_no, step):
        if (load_no, step) == stop_at:
            raise Stop()

    with pytest.raises(Stop):
        run_warehouse_cycle(spark, sources, scratch, on_step=stop)
    resumed = run_warehouse_cycle(spark, sources, scratch)
    assert cycle_view(resumed) == uninterrupted
    again = run_warehouse_cycle(spark, sources, scratch)
    assert cycle_view(again) == uninterrupted


def test_cycle_facts_are_unique_and_rejects_complete(spark, uninterrupted):
    facts, _, rejects = uninterrupted
    line_ids = [f[0] for f in facts]
    sales_ids = [f[2] for f in facts]
    assert len(set(line_ids)) == len(line_ids)
    assert sorted(sales_ids) == list(range(1, len(sales_ids) + 1))
    assert not set(line_ids) & {r[1] for r in rejects}


def test_error_mode_writes_no_facts(spark, scratch):
    sources = Sources(spark, data_dir("sf0.001"))
    with pytest.raises(UnresolvedSalesError):
        run_warehouse_cycle(spark, sources, scratch, on_unresolved="error")
    assert not os.path.exists(os.path.join(scratch.replace("file:", ""), "load_control", "load_no=0"))


def test_results_do_not_depend_on_the_partition_count(spark, scratch, uninterrupted):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        other = cycle_view(run_warehouse_cycle(spark, Sources(spark, data_dir("sf0.001")), scratch))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert other == uninterrupted


def test_extract_numbers_need_not_be_contiguous(spark, scratch, tmp_path):
    """Without extract 2, load 3 takes every order dated after load 1's mark."""
    import pyarrow.compute as pc
    import pyarrow.parquet as pq

    from starkeep.operators.extract import extract_sales
    from starkeep.plans.loads import previous_extract
    from starkeep.sources.tables import extract_rows

    source = data_dir("sf0.001")
    for name in ("product_extract", "person_extract", "customer_extract", "order_header", "order_detail"):
        table = pq.read_table(os.path.join(source, f"{name}.parquet"))
        if "extract_no" in table.column_names:
            table = table.filter(pc.not_equal(table["extract_no"], 2))
        pq.write_table(table, tmp_path / f"{name}.parquet")
    sources = Sources(spark, str(tmp_path))
    schedule = sources.schedule()
    assert sorted(schedule) == [0, 1, 3] and previous_extract(schedule, 3) == 1

    wh = run_warehouse_cycle(spark, sources, scratch)
    assert sorted(wh.loads) == [0, 1, 3]
    candidates = extract_sales(
        sources.header, sources.detail, extract_rows(sources.customer, 3).select("customer_id"),
        extract_rows(sources.product, 3).select("product_id"),
        as_of=schedule[3], after=schedule[1], until=schedule[3])
    load_3 = wh.loads[3]
    assert load_3["loaded_lines"] + load_3["rejected_lines"] == candidates.count() > 0


def test_a_later_calendar_end_adds_days_and_keeps_keys(spark, scratch):
    import datetime as dt

    from starkeep.plans.layout import Layout
    from starkeep.plans.loads import ensure_calendar

    day = dt.date(2020, 1, 1)
    before = ensure_calendar(spark, Layout(scratch), day, dt.date(2020, 1, 3)).collect()
    after = ensure_calendar(spark, Layout(scratch), day, dt.date(2020, 1, 6)).orderBy("date").collect()
    assert after[:3] == sorted(before, key=lambda r: r["date"])
    assert [r["dimension_date_id"] for r in after] == [1, 2, 3, 4, 5, 6]
