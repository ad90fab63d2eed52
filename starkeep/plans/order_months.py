"""Order lines stored by order month, each with the latest revision of its order.

The feed arrives in deliveries. A delivery rewrites the months that it concerns and leaves all others
alone; a sales load then reads its window's months instead of the whole feed.

- ``headers/delivery=k``: the orders that delivery k brought or revised
- ``lines/delivery=k/order_month=m``: everything month m holds after delivery k; only for months it changed
- ``waiting/delivery=k``: lines whose order has not arrived
- ``months/delivery=k``: the months that delivery k changed and what they hold; written last
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.functions.columns import ts_lit
from starkeep.operators.joins import join_small
from starkeep.plans.layout import read_partitions
from starkeep.sources.storage import materialize, write_table
from starkeep.sources.tables import online

ORDER_COLS = ("revision_number", "customer_id", "order_date", "online_order_flag", "status")
LINE_COLS = ("sales_order_id", "sales_order_detail_id", "product_id", "order_qty", "line_total")
NO_MONTH = "__HIVE_DEFAULT_PARTITION__"


def _month(order_date: str) -> Column:
    return F.trunc(F.to_date(order_date), "month").alias("order_month")


def _latest(headers: DataFrame) -> DataFrame:
    """The highest revision of each order."""
    return headers.groupBy("sales_order_id").agg(*(F.max_by(c, "revision_number").alias(c) for c in ORDER_COLS))


def touched_months(spark: SparkSession, root: str) -> DataFrame | None:
    """Each finished delivery's months with the lines and totals that they held after it; None before the first."""
    try:
        return spark.read.parquet(os.path.join(root, "months"))
    except AnalysisException:
        return None


def current_partitions(spark: SparkSession, root: str) -> dict[dt.date | None, str]:
    """Where the present lines of each month are. A calendar's months are few, so they fit the driver."""
    months = touched_months(spark, root)
    if months is None:
        return {}
    newest = months.groupBy("order_month").agg(F.max("delivery").alias("delivery"), F.max_by("lines", "delivery").alias("lines"))
    return {
        r["order_month"]: os.path.join(root, "lines", f"delivery={r['delivery']}", f"order_month={r['order_month'] or NO_MONTH}")
        for r in newest.collect()
        if r["lines"]
    }


def read_months(spark: SparkSession, root: str, months: set[dt.date | None] | None = None) -> DataFrame | None:
    """The present lines of the given months, or of all; None if there are none. Other months' files are not opened."""
    paths = [path for month, path in current_partitions(spark, root).items() if months is None or month in months]
    return spark.read.parquet(*paths) if paths else None


def apply_delivery(spark: SparkSession, root: str, delivery: int, header: DataFrame, detail: DataFrame) -> None:
    """Take in the header and line rows of one delivery, later than all before it.

    A finished delivery is not applied again; an unfinished one is redone whole. Repeated rows count once.
    """
    before = touched_months(spark, root)
    done = [] if before is None else [r[0] for r in before.select("delivery").distinct().collect()]
    if delivery in done:
        return
    work = lambda name: os.path.join(root, "_work", f"{name}-{delivery}")
    lines = detail.select(*LINE_COLS).dropDuplicates(["sales_order_detail_id"])
    arrived = _latest(header)
    known = read_partitions(spark, os.path.join(root, "headers"), "delivery", done)
    if done:
        waiting = spark.read.parquet(os.path.join(root, "waiting", f"delivery={max(done)}"))
        lines = lines.unionByName(waiting)
    lines = materialize(lines, work("lines"))
    if known is not None:
        concerned = materialize(arrived.select("sales_order_id").union(lines.select("sales_order_id")).distinct(), work("orders"))
        earlier = _latest(join_small(known, concerned, "sales_order_id", "left_semi"))
    else:
        earlier = arrived.limit(0)
    old = earlier.select("sales_order_id", F.col("revision_number").alias("old_revision"), _month("order_date").alias("old_month"))
    orders = materialize(_latest(earlier.unionByName(arrived)).join(old, "sales_order_id", "left"), work("latest"))
    raised = orders.filter(F.col("old_revision").isNull() | (F.col("revision_number") > F.col("old_revision")))
    write_table(raised.select("sales_order_id", *ORDER_COLS), os.path.join(root, "headers", f"delivery={delivery}"))
    write_table(lines.join(orders, "sales_order_id", "left_anti"), os.path.join(root, "waiting", f"delivery={delivery}"))

    current = orders.select("sales_order_id", *ORDER_COLS)
    entering = join_small(lines, current, "sales_order_id")
    revised = raised.filter(F.col("old_revision").isNotNull())
    left = {r[0] for r in revised.select("old_month").distinct().collect()}
    stored = read_months(spark, root, left) if left else None
    changed = set()
    if stored is not None:
        moving = materialize(join_small(stored.select(*LINE_COLS), revised, "sales_order_id"), work("moving"))
        changed |= {r[0] for r in moving.select("old_month").distinct().collect()}
        entering = entering.unionByName(moving.select(*entering.columns))
    entering = materialize(entering.withColumn("order_month", _month("order_date")), work("entering"))
    changed |= {r[0] for r in entering.select("order_month").distinct().collect()}

    kept = read_months(spark, root, changed)
    if kept is not None:
        kept = join_small(kept, revised.select("sales_order_id"), "sales_order_id", "left_anti")
        entering = entering.unionByName(kept.withColumn("order_month", _month("order_date")))
    target = os.path.join(root, "lines", f"delivery={delivery}")
    entering.hint("rebalance", "order_month").write.mode("overwrite").partitionBy("order_month").parquet(target)
    written = spark.read.parquet(target) if changed and not entering.isEmpty() else entering
    held = written.groupBy(_month("order_date")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum("line_total").cast("decimal(38,6)").alias("line_total"))
    months = spark.createDataFrame([(m,) for m in changed], "order_month date")
    report = months.alias("m").join(held.alias("h"), F.expr("m.order_month <=> h.order_month"), "left")
    write_table(
        report.select("m.order_month", F.coalesce("lines", F.lit(0)).cast("long").alias("lines"),
                      F.coalesce("line_total", F.lit(0)).cast("decimal(38,6)").alias("line_total")).coalesce(1),
        os.path.join(root, "months", f"delivery={delivery}"),
    )


def sales_in_window(spark: SparkSession, root: str, after: dt.datetime, until: dt.datetime) -> DataFrame | None:
    """Online lines of orders dated after ``after`` and up to ``until``; only the files of the months between are read."""
    first, last = after.date().replace(day=1), until.date().replace(day=1)
    months = {m for m in current_partitions(spark, root) if m is not None and first <= m <= last}
    lines = read_months(spark, root, months) if months else None
    if lines is None:
        return None
    dated = (F.col("order_date") > ts_lit(after)) & (F.col("order_date") <= ts_lit(until))
    return lines.filter(online(lines) & dated).select(
        "sales_order_detail_id", "customer_id", "product_id", "order_date",
        F.col("order_qty").alias("quantity"), F.col("line_total").cast("decimal(20,6)").alias("line_total"),
    )
