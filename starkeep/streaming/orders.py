"""The order feed as a stream.

Both order tables arrive in one stream (``order_events``), whose micro-batches a sink stores:

- ``line_header_pairs`` joins every de-duplicated line with every header revision of its order. A sink
  that keeps the highest revision per line holds each line under its order's latest header; a later
  revision replaces a fact instead of adding a second one.
- ``product_line_deltas`` compares the lines that a batch touched with what they were before it, and
  gives the change of each product's count of online lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEADER_COLS = ("sales_order_id", "revision_number", "customer_id", "order_date", "online_order_flag", "modified_date")
LINE_COLS = ("sales_order_id", "sales_order_detail_id", "product_id", "order_qty", "line_total", "modified_date")


def order_events(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Header revisions and lines as one stream, so that one micro-batch and one checkpoint cover both."""
    h = header.select(F.lit(True).alias("is_header"), *HEADER_COLS)
    d = detail.select(F.lit(False).alias("is_header"), *LINE_COLS)
    return h.unionByName(d, allowMissingColumns=True)


def headers_and_lines(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The header revisions and the lines among ``order_events``."""
    return events.filter("is_header").select(*HEADER_COLS), events.filter("NOT is_header").select(*LINE_COLS)


def line_header_pairs(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Every (line, header revision) pair of an order, each once; repeated deliveries are dropped first."""
    lines = detail.select(
        "sales_order_id", "sales_order_detail_id", "product_id", F.col("order_qty").alias("quantity"),
        F.col("line_total").cast("decimal(20,6)").alias("line_total"), F.col("modified_date").alias("line_arrival"),
    ).dropDuplicates(["sales_order_detail_id"])
    headers = header.select(
        "sales_order_id", "revision_number", "customer_id", "order_date",
        F.coalesce(F.col("online_order_flag"), F.lit(False)).alias("online"),
        F.col("modified_date").alias("header_arrival"),
    ).dropDuplicates(["sales_order_id", "revision_number"])
    return lines.join(headers, "sales_order_id").select(
        "sales_order_detail_id", "sales_order_id", "revision_number", "customer_id", "order_date", "product_id",
        "quantity", "line_total", "online", F.greatest("line_arrival", "header_arrival").alias("arrived_at"),
    )


def latest_line_versions(versions: DataFrame, order: list[str]) -> DataFrame:
    """The last written version of every line (highest ``order`` tuple)."""
    cols = [c for c in versions.columns if c != "sales_order_detail_id"]
    latest = F.max_by(F.struct(*cols), F.struct(*order))
    return versions.groupBy("sales_order_detail_id").agg(latest.alias("_v")).select(
        "sales_order_detail_id", *[F.col(f"_v.{c}").alias(c) for c in cols]
    )


def product_line_deltas(versions: DataFrame, batch_id: int) -> DataFrame:
    """What batch ``batch_id`` changed in each product's count (``lines``) of online lines.

    ``versions`` has the lines of all batches up to this one, each with the order's highest revision of its
    batch. Only lines that this batch touched are looked up in the earlier ones.
    """
    new = versions.filter(F.col("batch_id") == batch_id)
    old = versions.filter(F.col("batch_id") < batch_id).join(new, "sales_order_detail_id", "left_semi")
    earlier = F.when(F.col("batch_id") < batch_id, F.col("revision_number"))
    lines = new.unionByName(old).groupBy("sales_order_detail_id").agg(
        F.first("product_id").alias("product_id"),
        F.max_by("online", "revision_number").alias("now"), F.max_by("online", earlier).alias("before"))
    count = lambda flag: F.coalesce(F.col(flag), F.lit(False)).cast("long")
    return lines.groupBy("product_id").agg(F.sum(count("now") - count("before")).alias("lines"))
