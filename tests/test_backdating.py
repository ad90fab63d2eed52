"""Product names dated by the source, and the sales that this moves."""

import datetime as dt

from starkeep.constants import END
from starkeep.plans.backdating import name_periods, restate_product_names
from starkeep.plans.loads import run_warehouse_cycle
from starkeep.sources.tables import Sources
from tests.made_source import FIRST, header_row, line_row, make_source


def day(number):
    return dt.datetime(2012, 1, number)


def test_the_latest_extract_in_force_names_a_product(spark):
    # The third extract's row is older than the second's; product 2 gets two names on one day and keeps its name later.
    rows = [(0, 1, "a", day(1)), (1, 1, "b", day(9)), (2, 1, "c", day(5)), (3, 1, "b", day(20)), (3, 1, "b", day(20)),
            (0, 2, "x", day(3)), (1, 2, "y", day(3)), (2, 2, "y", day(8))]
    found = name_periods(spark.createDataFrame(rows, "extract_no int, product_id int, name string, modified_date timestamp_ntz"))
    assert sorted(map(tuple, found.select("product_id", "name", "valid_from", "valid_to").collect())) == [
        (1, "a", day(1), day(5)), (1, "b", day(20), END), (1, "c", day(5), day(20)), (2, "y", day(3), END)]


def test_sales_move_once_to_the_name_of_their_day(spark, tmp_path_factory):
    source, root = (str(tmp_path_factory.mktemp(name)) for name in ("source", "warehouse"))
    make_source(spark, source, [header_row(1), header_row(2, day="2012-04-20")], [line_row(1), line_row(2), line_row(2, 21, product=2)])
    wh = run_warehouse_cycle(spark, Sources(spark, source), root)
    april = dt.datetime(2012, 4, 1)
    stated = [(0, 1, "Lamp", dt.datetime(2011, 1, 1)), (0, 2, "Tent", dt.datetime(2011, 1, 1)), (1, 1, "Torch", april)]
    states = lambda rows: spark.createDataFrame(rows, "extract_no int, product_id long, name string, modified_date timestamp_ntz")
    assert restate_product_names(spark, wh, states(stated)) == 1
    assert restate_product_names(spark, wh, states(stated)) is None
    # A later correction of the source puts the new name after the sale: it moves back.
    assert restate_product_names(spark, wh, states([*stated[:2], (1, 1, "Torch", FIRST)])) == 2
    moves = spark.read.parquet(f"{root}/f_sales_periods").select("run", "product_id", "period_name").collect()
    assert sorted(map(tuple, moves)) == [(1, 1, "Torch"), (2, 1, "Lamp")]
