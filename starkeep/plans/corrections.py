"""Bring loaded sales in line with later order revisions, without touching what is loaded.

A loaded line can become wrong: its order is cancelled, turns out not to be an online order, or gets
another customer or day. A correction run compares the lines of such orders with what
the fact table says about them so far, and appends its differences as one more batch of the
fact table: a ``reversal`` row takes a wrong sale back, a ``replacement`` row states it anew. All rows of
a line therefore add up to its present sale, or to zero.

- ``f_sales/correction_no=k``: the rows that correction run k appended
- ``f_sales_rejects/correction_no=k``: replacements without a customer version or calendar day
- ``correction_control/correction_no=k``: written last; a run without it counts as not done
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkeep.operators.joins import join_small
from starkeep.operators.keys import assign_surrogate_keys
from starkeep.plans.layout import Layout, last_sales_id, read_partitions
from starkeep.plans.loads import fact_violations, open_warehouse, resolve_sales_keys
from starkeep.sources.storage import conform_schema, empty_frame, materialize, publish_rows, write_table
from starkeep.sources.tables import Sources, online
from starkeep.specs import CUSTOMER, FACT_SCHEMA, PRODUCT

CANCELLED = 6

CORRECTION_SCHEMA = T.StructType([*FACT_SCHEMA.fields, T.StructField("kind", T.StringType())])
MEASURES = ("quantity", "line_total")


def correction_runs(spark: SparkSession, layout: Layout) -> list[int]:
    """Numbers of the finished correction runs."""
    try:
        control = spark.read.parquet(os.path.join(layout.root, "correction_control"))
    except AnalysisException:
        return []
    return sorted(int(r["correction_no"]) for r in control.select("correction_no").collect())


def corrections(spark: SparkSession, layout: Layout) -> DataFrame:
    """The rows of all finished correction runs, with their ``correction_no``."""
    rows = read_partitions(spark, os.path.join(layout.root, "f_sales"), "correction_no", correction_runs(spark, layout))
    return empty_frame(spark, T.StructType(CORRECTION_SCHEMA.fields).add("correction_no", "int")) if rows is None else rows


def revised_orders(header: DataFrame) -> DataFrame:
    """The latest revision of each order that may differ from what was loaded of it.

    An order with a single revision is loaded as it is, so it can only be wrong by being cancelled.
    """
    columns = ("customer_id", "order_date", "online_order_flag", "status")
    latest = [F.max_by(c, "revision_number").alias(c) for c in columns]
    orders = header.groupBy("sales_order_id").agg(
        *latest, (F.min("revision_number") < F.max("revision_number")).alias("revised")
    )
    return orders.filter(F.col("revised") | (F.col("status") == CANCELLED)).select(
        "sales_order_id",
        (online(orders) & ~F.col("status").eqNullSafe(F.lit(CANCELLED))).alias("sells"),
        F.col("customer_id").alias("new_customer_id"),
        "order_date",
    )


def _stated_sales(spark: SparkSession, layout: Layout, lines: DataFrame, calendar: DataFrame) -> DataFrame:
    """What the warehouse last said about each of ``lines``: its sale, and whether it is ``booked``.

    ``sold`` is false after a reversal alone. A rejected replacement is sold but not booked.
    """
    wh, base = open_warehouse(spark, layout.root), os.path.join(layout.root, "f_sales")
    days = calendar.select(F.col("dimension_date_id").cast("int").alias("date_id"), F.col("date").alias("order_day"))
    facts = join_small(wh.facts(), lines, "sales_order_detail_id").join(F.broadcast(days), "date_id", "left")
    keys = ("customer_key", "product_key", "date_id", "customer_id", "product_id", "order_day", *MEASURES)
    statements = facts.select("sales_order_detail_id", F.lit(0).alias("at"), F.lit(True).alias("sold"), F.lit(True).alias("booked"), *keys)
    if runs := correction_runs(spark, layout):
        later = read_partitions(spark, base, "correction_no", runs).join(F.broadcast(days), "date_id", "left")
        states = F.col("kind") == "replacement"
        # A reversal has its sale's measures with the sign turned.
        later = later.withColumns({c: F.when(states, F.col(c)).otherwise(-F.col(c)).cast(later.schema[c].dataType) for c in MEASURES})
        statements = statements.unionByName(
            later.select("sales_order_detail_id", (2 * F.col("correction_no") + states.cast("int")).alias("at"),
                         states.alias("sold"), states.alias("booked"), *keys)
        ).unionByName(
            read_partitions(spark, os.path.join(layout.root, "f_sales_rejects"), "correction_no", runs)
            .select("sales_order_detail_id", (2 * F.col("correction_no") + 1).alias("at"),
                    F.lit(True).alias("sold"), F.lit(False).alias("booked"), *keys)
        )
        statements = join_small(statements, lines.select("sales_order_detail_id"), "sales_order_detail_id", "left_semi")
    last = F.max_by(F.struct("sold", "booked", *keys), "at").alias("last")
    return statements.groupBy("sales_order_detail_id").agg(last).select("sales_order_detail_id", "last.*")


def correct_sales(spark: SparkSession, sources: Sources, root: str) -> int | None:
    """Append one batch of corrections; returns its number, or None where nothing is wrong.

    A replacement keeps the product version, quantity and total of the sale, and takes the open version of the
    revised order's customer. Without one, or without a calendar day, it goes to the rejects, and the
    reversal stands alone. An interrupted run is redone whole.
    """
    layout, wh = Layout(root), open_warehouse(spark, root)
    number = max(correction_runs(spark, layout), default=0) + 1
    calendar, customers, products = wh.calendar(), wh.dimension(CUSTOMER), wh.dimension(PRODUCT)
    orders = materialize(revised_orders(sources.header), layout.work(f"revised-orders-{number}"))
    lines = join_small(sources.detail.select("sales_order_id", "sales_order_detail_id"), orders.select("sales_order_id"),
                       "sales_order_id", "left_semi").distinct()
    lines = materialize(join_small(lines, orders, "sales_order_id"), layout.work(f"revised-lines-{number}"))
    stated = _stated_sales(spark, layout, lines.select("sales_order_detail_id"), calendar)
    both = stated.join(lines, "sales_order_detail_id")
    same = F.col("customer_id").eqNullSafe(F.col("new_customer_id")) & F.col("order_day").eqNullSafe(F.to_date("order_date"))
    right = (F.col("sold") == F.col("sells")) & (~F.col("sells") | same)
    wrong = materialize(both.filter(~right), layout.work(f"wrong-sales-{number}"))
    if wrong.isEmpty():
        return None

    replaced = wrong.filter("sells").select(
        "sales_order_detail_id", F.col("new_customer_id").alias("customer_id"), "product_id", "product_key", "order_date",
        F.to_date("order_date").alias("order_day"), *MEASURES,
    )
    replaced = materialize(resolve_sales_keys(replaced, customers, products, calendar, current_only=True),
                           layout.work(f"replacements-{number}"))
    rejected = replaced.filter(F.col("reason").isNotNull())
    write_table(rejected, os.path.join(root, "f_sales_rejects", f"correction_no={number}"))
    reversals = wrong.filter("booked").withColumns({c: (-F.col(c)).cast(wrong.schema[c].dataType) for c in MEASURES})
    columns = [c for c in FACT_SCHEMA.names if c != "sales_id"]
    rows = reversals.select(*columns, F.lit("reversal").alias("kind")).unionByName(
        replaced.filter(F.col("reason").isNull()).select(*columns, F.lit("replacement").alias("kind")))
    used = last_sales_id(spark, layout)
    keyed = assign_surrogate_keys(rows, "sales_id", ["sales_order_detail_id", F.col("kind").desc()],
                                  layout.work(f"corrections-{number}"), start_after=used)
    published, failing = publish_rows(conform_schema(keyed, CORRECTION_SCHEMA),
                                      os.path.join(root, "f_sales", f"correction_no={number}"),
                                      fact_violations(keyed, customers, products, calendar, used))
    if not published:
        raise RuntimeError(f"correction {number}: {failing} rows break the fact table's rules")
    written = spark.read.parquet(os.path.join(root, "f_sales", f"correction_no={number}"))
    control = written.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.max("sales_id"), F.lit(used)).alias("max_sales_id"))
    write_table(control.coalesce(1), os.path.join(root, "correction_control", f"correction_no={number}"))
    return number
