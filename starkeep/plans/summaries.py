"""Summaries that every batch of the fact table adds its own share to.

A batch is what one load or one correction run appended. Its share is computed from its rows alone, once, and
stored beside those of the other batches; reading merges the shares. So a load costs what its own
rows cost, however many facts there are.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkeep.plans.layout import Layout, fact_batches
from starkeep.sources.storage import is_committed, write_table

#: Logarithm of the registers of a distinct-count sketch: unions are off by 0.4 % in the mean.
SKETCH_SIZE = 16


def monthly_totals(rows: DataFrame) -> DataFrame:
    """Lines, quantity and exact total of each month and product; reversals count against their sale."""
    sign = F.when(F.col("kind") == "reversal", -1).otherwise(1) if "kind" in rows.columns else F.lit(1)
    return rows.groupBy("month", "product_id").agg(
        F.sum(sign).cast("long").alias("lines"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("line_total").cast("decimal(38,6)").alias("line_total"),
    )


def monthly_buyers(rows: DataFrame) -> DataFrame:
    """A sketch of the distinct customers of each month."""
    return rows.groupBy("month").agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_SIZE)).alias("buyers"))


def update_summary(spark: SparkSession, layout: Layout, name: str, summarise: Callable[[DataFrame], DataFrame],
                   with_corrections: bool = True) -> DataFrame:
    """Store the missing shares of the summary ``name`` and return all of them with their ``batch``.

    Batches are numbered from 0 in the order in which they reached the fact table. ``summarise`` gets
    the rows of one batch with the ``month`` of their day. A stored share is never computed again.
    """
    calendar = spark.read.parquet(layout.calendar)
    months = calendar.select(F.col("dimension_date_id").cast("int").alias("date_id"), F.trunc("date", "month").alias("month"))
    shares = []
    for number, batch in enumerate(b for b in fact_batches(spark, layout) if with_corrections or b.startswith("load_no=")):
        path = os.path.join(layout.root, "summaries", name, batch)
        if not is_committed(spark, path):
            rows = spark.read.parquet(os.path.join(layout.root, "f_sales", batch))
            write_table(summarise(rows.join(F.broadcast(months), "date_id")), path)
        shares.append(spark.read.parquet(path).withColumn("batch", F.lit(number)))
    found = shares[0]
    for share in shares[1:]:
        found = found.unionByName(share)
    return found


def running_totals(shares: DataFrame) -> DataFrame:
    """The totals of each month and product after every batch that has rows of them."""
    so_far = Window.partitionBy("month", "product_id").orderBy("batch").rowsBetween(Window.unboundedPreceding, 0)
    return shares.select(
        "batch", "month", "product_id",
        F.sum("lines").over(so_far).alias("lines"),
        F.sum("quantity").over(so_far).alias("quantity"),
        F.sum("line_total").over(so_far).cast("decimal(38,6)").alias("line_total"),
    )


def buyers_in_spans(shares: DataFrame, calendar: DataFrame) -> DataFrame:
    """Estimated distinct customers of every span of whole months of the calendar.

    Sketches are merged by month first; each span then extends the one that is a month shorter.
    """
    merged = shares.groupBy("month").agg(F.hll_union_agg("buyers").alias("buyers"))
    months = calendar.select(F.trunc("date", "month").alias("month")).distinct().join(merged, "month", "left")
    firsts = months.select(F.col("month").alias("first_month"))
    # One row for each pair of months: the calendar's length, not that of the facts, decides how many.
    spans = months.join(F.broadcast(firsts), F.col("first_month") <= F.col("month"))
    so_far = Window.partitionBy("first_month").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    estimate = F.hll_sketch_estimate(F.hll_union_agg("buyers").over(so_far))
    return spans.select(
        "first_month", F.col("month").alias("last_month"), F.coalesce(estimate.cast("double"), F.lit(0.0)).alias("buyers_estimate")
    )
