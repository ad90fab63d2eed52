"""Jobs that keep a loaded warehouse right and its summaries current: corrections, retries, running totals."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.constants import CALENDAR_END, CALENDAR_START
from starkeep.functions.columns import ts_lit
from starkeep.jobs import common
from starkeep.operators.extract import cleanse_products
from starkeep.operators.joins import join_small
from starkeep.plans import summaries
from starkeep.plans.backdating import restate_product_names, restatements, sales_with_periods
from starkeep.plans.corrections import corrections
from starkeep.plans.loads import run_warehouse_cycle
from starkeep.plans.order_months import apply_delivery, touched_months
from starkeep.sources.storage import new_work_folder
from starkeep.specs import PRODUCT

#: The calendar's end until the last load of ``retry_rejected_sales``.
SHORT_CALENDAR_END = dt.date(2013, 6, 30)

#: When each delivery of ``store_orders_by_month`` ends; one more brings the rest of the feed.
DELIVERED_UNTIL = (
    dt.datetime(2012, 5, 31, 12),
    dt.datetime(2013, 1, 31, 12),
    dt.datetime(2013, 9, 30, 12),
    dt.datetime(2014, 7, 1, 12),
)


def correct_revised_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """The rows that bring loaded sales in line with later order revisions, appended to the fact table.

    A ``reversal`` takes back what was loaded of a line; a ``replacement`` states its present sale. A
    cancelled order, or one that is no longer an online order, has reversals only.
    """
    wh = common.corrected_warehouse(spark, source_dir)
    days = wh.calendar().select(F.col("dimension_date_id").cast("int").alias("date_id"), F.col("date").alias("order_day"))
    return corrections(spark, wh.layout).join(F.broadcast(days), "date_id").select(
        "sales_order_detail_id", "kind", "customer_id", "product_id", "order_day", "quantity", "line_total")


def retry_rejected_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """What became of every sales line that a load rejected, when later loads try such lines again.

    The calendar ends early until the last load, so that lines also wait for days that the
    calendar gets later. ``loaded_in`` is null for lines that never found their keys.
    """
    src, root = common.sources(spark, source_dir), new_work_folder(spark, "retrying-warehouse")
    loads = common.extracts(spark, source_dir)
    if len(loads) > 1:
        run_warehouse_cycle(spark, src, root, (CALENDAR_START, SHORT_CALENDAR_END), last_load=loads[-2], retry_rejected=True)
    wh = run_warehouse_cycle(spark, src, root, (CALENDAR_START, CALENDAR_END), retry_rejected=True)
    rejected = wh.rejects().groupBy("sales_order_detail_id").agg(F.min("load_no").alias("rejected_in"))
    facts = wh.facts().select("sales_order_detail_id", F.col("load_no").alias("loaded_in"), "date_id", "product_key")
    loaded = join_small(facts, rejected.select("sales_order_detail_id"), "sales_order_detail_id", "left_semi")
    names = wh.dimension(PRODUCT).select(F.col(PRODUCT.key).alias("product_key"), F.col("name").alias("product_name"))
    named = join_small(loaded, names, "product_key", bound=names)
    return rejected.join(named.hint("merge"), "sales_order_detail_id", "left").select(
        "sales_order_detail_id", "rejected_in", "loaded_in", "date_id", "product_name")


def maintain_sales_summaries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales totals of each product after every batch that changed them, corrections included."""
    wh = common.corrected_warehouse(spark, source_dir)
    return summaries.running_totals(
        summaries.update_summary(spark, wh.layout, "monthly_totals", summaries.monthly_totals))


def distinct_buyers_in_month_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct online customers of every span of whole months, within 2 %, from stored sketches."""
    wh = common.warehouse(spark, source_dir)
    shares = summaries.update_summary(spark, wh.layout, "monthly_buyers", summaries.monthly_buyers, with_corrections=False)
    return summaries.buyers_in_spans(shares, wh.calendar())


def store_orders_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The months that each delivery of the order feed changed, and what they held after it."""
    src, root = common.sources(spark, source_dir), new_work_folder(spark, "orders-by-month")
    for number, (start, end) in enumerate(zip((None, *DELIVERED_UNTIL), (*DELIVERED_UNTIL, None), strict=True)):
        part = lambda rows: rows.filter(
            (F.lit(True) if start is None else F.col("modified_date") > ts_lit(start))
            & (F.lit(True) if end is None else F.col("modified_date") <= ts_lit(end)))
        apply_delivery(spark, root, number, part(src.header), part(src.detail))
    return touched_months(spark, root).select("delivery", "order_month", "lines", "line_total")


def backdate_product_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The periods in which each product had one name by the source's dates, with the sales of each period."""
    wh = common.warehouse(spark, source_dir)
    product = common.sources(spark, source_dir).product
    restate_product_names(spark, wh, cleanse_products(product.select("extract_no", "product_id", "name", "modified_date")))
    last = restatements(spark, wh.layout.root)[-1]
    periods = spark.read.parquet(os.path.join(wh.layout.root, "product_periods", f"run={last}"))
    sales = sales_with_periods(wh.facts().select("product_id", "date_id"), periods, wh.calendar())
    lines = sales.groupBy("product_id", F.col("period_from").alias("valid_from")).agg(F.count(F.lit(1)).alias("lines"))
    return periods.join(lines, ["product_id", "valid_from"], "left").select(
        "product_id", "name", "valid_from", "valid_to", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"))
