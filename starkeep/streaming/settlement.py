"""Settle order lines while the feed runs, with waiting data bounded by time.

A line is decided once, 30 days after it arrived, by the header rows of its order that arrived within
30 days before or after it. Arrival time is the event time of both streams, so Spark drops a waiting row
when its time is over: state holds some two months of the feed, however long it runs.

``SettlementSink`` applies the same rule to each micro-batch and keeps the waiting rows in files. So a
batch may hold years of orders: they are joined on disk, and never held in executors' memory as state.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starkeep.functions.columns import ts_lit
from starkeep.sources.storage import write_table
from starkeep.streaming.orders import headers_and_lines
from starkeep.streaming.sinks import batch_path, read_batches

WAIT = "720 hours"
WAIT_TIME = dt.timedelta(hours=720)
#: Rows may reach the stream this much out of order. It only postpones decisions.
DISORDER = "1 day"
DISORDER_TIME = dt.timedelta(days=1)
#: Earlier and later than any arrival of the feed.
START_OF_FEED = dt.datetime(1900, 1, 1)
END_OF_FEED = dt.datetime(2200, 1, 1)


def _arrival() -> Column:
    """The arrival as an instant, whatever the session's time zone (event times need one)."""
    return F.timestamp_micros(F.expr("timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', modified_date)"))


def settled_sales(header: DataFrame, detail: DataFrame) -> DataFrame:
    """One row for each line of the stream ``detail``, as its time runs out.

    ``outcome`` is ``sale``, ``not_online`` or, without a header row in time, ``no_order``. The highest
    revision counts. Repeated rows of either stream count once.
    """
    orders = header.select(
        F.col("sales_order_id").alias("order_id"), "revision_number", "online_order_flag", "customer_id", "order_date",
        _arrival().alias("order_arrival"),
    ).withWatermark("order_arrival", DISORDER)
    lines = detail.select(
        "sales_order_id", "sales_order_detail_id", "product_id", F.col("order_qty").alias("quantity"),
        F.col("line_total").cast("decimal(20,6)").alias("line_total"), _arrival().alias("line_arrival"),
    ).withWatermark("line_arrival", DISORDER)
    in_time = F.expr(
        f"order_id = sales_order_id AND order_arrival >= line_arrival - INTERVAL {WAIT}"
        f" AND order_arrival <= line_arrival + INTERVAL {WAIT}"
    )
    found = F.struct("revision_number", "online_order_flag", "customer_id", "order_date")
    decided = lines.join(orders, in_time, "left_outer").groupBy("line_arrival", "sales_order_detail_id").agg(
        F.max(found).alias("order"), *(F.first(c).alias(c) for c in ("product_id", "quantity", "line_total")))
    outcome = (
        F.when(F.col("order.revision_number").isNull(), "no_order")
        .when(F.col("order.online_order_flag"), "sale")
        .otherwise("not_online")
    )
    return decided.select(
        "sales_order_detail_id", outcome.alias("outcome"), "order.customer_id", "order.order_date",
        "product_id", "quantity", "line_total",
    )


def end_marker(spark: SparkSession, folder: str, run: int, schema: StructType) -> None:
    """Add a row to a feed's ``folder`` that arrives after all others, a day later with each ``run``.

    Its ids are -1, not null: a null would be filtered out before it could move the watermark. As markers are
    only days apart, their own time never runs out.
    """
    at = END_OF_FEED + dt.timedelta(days=run)
    ids = dict.fromkeys(("sales_order_id", "sales_order_detail_id"), -1) | {"modified_date": at}
    write_table(spark.createDataFrame([[ids.get(name) for name in schema.names]], schema).coalesce(1), f"{folder}/run={run}")


class SettlementSink:
    """Settles the lines of ``order_events`` whose time is over and stores the rows that still wait.

    Each batch has its own folders and reads only those of earlier batches, so a repeated one replaces its
    first attempt. Lines that arrive when their time is over already are repeats of settled ones.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.arrived, self.waiting, self.marks, self.settled = (
            os.path.join(root, name) for name in ("arrived", "waiting", "marks", "settled"))

    def _last_mark(self, batch_id: int) -> tuple[int, dt.datetime] | None:
        """The last batch before ``batch_id`` that settled lines, and the arrival up to which it had all rows."""
        marks = read_batches(self.spark, self.marks)
        if marks is None:
            return None
        last = marks.filter(F.col("batch_id") < batch_id).agg(F.max(F.struct("batch_id", "complete_to"))).first()[0]
        return last and (int(last["batch_id"]), last["complete_to"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_table(batch, batch_path(self.arrived, batch_id))
        rows = self.spark.read.parquet(batch_path(self.arrived, batch_id))
        before = self._last_mark(batch_id)
        complete_to = START_OF_FEED
        if before:
            last, complete_to = before
            in_time = F.col("is_header") | (F.col("modified_date") >= ts_lit(complete_to - WAIT_TIME))
            rows = rows.filter(in_time).unionByName(self.spark.read.parquet(batch_path(self.waiting, last)))
        latest = [r["at"] for r in rows.groupBy("is_header").agg(F.max("modified_date").alias("at")).collect() if r["at"]]
        if len(latest) == 2:
            complete_to = max(complete_to, min(latest) - DISORDER_TIME)
        headers, lines = headers_and_lines(rows)
        over = ts_lit(complete_to - WAIT_TIME)
        write_table(settled_sales(headers, lines.filter(F.col("modified_date") < over)), batch_path(self.settled, batch_id))
        needed = F.when(F.col("is_header"), ts_lit(complete_to - 2 * WAIT_TIME)).otherwise(over)
        write_table(rows.filter(F.col("modified_date") >= needed), batch_path(self.waiting, batch_id))
        mark = self.spark.createDataFrame([(complete_to,)], "complete_to timestamp_ntz")
        write_table(mark.coalesce(1), batch_path(self.marks, batch_id))
