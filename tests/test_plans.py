"""Plan shape: filters reach the scan, no Python in batch jobs, no cartesian products."""

import contextlib
import io

import pytest

from starkeep.jobs import dimensions, quality, reports, sales
from tests.conftest import data_dir


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_load_time_filter_is_pushed_into_the_scan(spark):
    df = sales.extract_sales_since(spark, data_dir("sf0.001"))
    plan = plan_text(df)
    assert "PushedFilters: [IsNotNull(modified_date), LessThanOrEqual(modified_date" in plan
    assert "ReadSchema: struct<sales_order_id:bigint,sales_order_detail_id:bigint,order_qty:int,product_id" in plan


def test_only_lines_of_wanted_orders_are_deduplicated(spark):
    plan = plan_text(sales.extract_sales_since(spark, data_dir("sf0.001")))
    # The lines carry their order's columns by then, so the join comes first.
    assert "partial_first(customer_id" in plan and "partial_first(order_date" in plan


@pytest.mark.parametrize("job", [
    sales.extract_online_sales, sales.lookup_key_at_order_time, sales.run_warehouse_cycle,
    reports.top_sellers, reports.top_sellers_by_business_key, reports.monthly_sales_summary,
    quality.validate_source_extracts, quality.check_dimension_history, dimensions.customer_history,
])
def test_batch_jobs_stay_in_the_jvm(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
