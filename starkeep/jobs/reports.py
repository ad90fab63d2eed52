"""Report jobs over the warehouse and over the raw order feed.

Fact-level reports aggregate the facts by surrogate key first (partial
aggregation before the shuffle) and only then join the small per-key result to
the dimension, so the fact table is never joined row by row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkeep.functions.columns import end_lit
from starkeep.jobs import common
from starkeep.jobs.sales import _plain
from starkeep.operators.extract import lines_of_orders
from starkeep.operators.joins import join_small
from starkeep.operators.keys import rows_with_keys
from starkeep.operators.reports import bought_together, count_by_group, rank_by_count, top_sellers as rank_versions
from starkeep.sources.storage import materialize, new_work_folder
from starkeep.sources.tables import online, orders_as_of
from starkeep.specs import PRODUCT


def top_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product versions by number of fact lines, most first."""
    wh = common.warehouse(spark, source_dir)
    return rank_versions(wh.facts(), wh.dimension(PRODUCT)).select(
        F.col(PRODUCT.key).alias("product_key"), "product_id", "valid_from", "name", "lines"
    )


def top_sellers_plain_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products by number of online order lines over the star without history."""
    star = _plain(spark, source_dir)
    return rank_versions(star.facts, star.products).select(
        F.col(PRODUCT.key).alias("product_key"), "product_id", "name", "lines"
    )


def top_sellers_by_business_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products ranked by lines over all their versions, named by their newest version."""
    wh = common.warehouse(spark, source_dir)
    dim = wh.dimension(PRODUCT)
    per_key = count_by_group(wh.facts(), ["product_key"], "lines")
    per_product = per_key.join(dim.select(F.col(PRODUCT.key).alias("product_key"), "product_id"),
                               "product_key").groupBy("product_id").agg(F.sum("lines").alias("lines"))
    newest = dim.groupBy("product_id").agg(F.max_by("name", F.struct("valid_from", PRODUCT.key)).alias("name"))
    ranked = rank_by_count(per_product.join(newest, "product_id"), "lines")
    return ranked.select("product_id", "name", F.col("lines").cast("long"), F.col("rank").cast("int"))


def monthly_sales_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Online sales per calendar month: lines, units, exact money and distinct customers."""
    wh = common.warehouse(spark, source_dir)
    cal = wh.calendar().select(F.col("dimension_date_id").alias("date_id"), "date", "month_name")
    facts = wh.facts().join(F.broadcast(cal), "date_id")
    return facts.groupBy(F.year("date").cast("int").alias("year"), F.month("date").cast("int").alias("month")).agg(
        F.first("month_name").alias("month_name"),
        F.count(F.lit(1)).cast("long").alias("lines"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("line_total").cast("decimal(38,6)").alias("line_total"),
        F.countDistinct("customer_id").cast("long").alias("customers"),
    )


def sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales totals for every combination of year, month, weekday and product; NULL means all values.

    Facts are first summed per day, product and customer, so the sixteen groupings expand those sums
    and not the facts.
    """
    wh = common.warehouse(spark, source_dir)
    sums = wh.facts().groupBy("date_id", "product_id", "customer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"), F.sum("line_total").alias("line_total"))
    cal = wh.calendar().select(
        F.col("dimension_date_id").alias("date_id"), F.year("date").alias("year"), F.month("date").alias("month"), "day_name")
    return sums.join(F.broadcast(cal), "date_id").cube("year", "month", "day_name", "product_id").agg(
        F.sum("lines").alias("lines"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("line_total").cast("decimal(38,6)").alias("line_total"),
        F.countDistinct("customer_id").alias("customers"),
    )


def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers buy again, by the month of their first purchase and the months since then.

    Facts are summed per customer and month first; all later steps work on these sums.
    """
    wh = common.warehouse(spark, source_dir)
    cal = wh.calendar().select(
        F.col("dimension_date_id").alias("date_id"), F.trunc("date", "month").alias("month"))
    bought = wh.facts().join(F.broadcast(cal), "date_id").groupBy("customer_id", "month").agg(
        F.sum("line_total").alias("line_total"))
    first = F.min("month").over(Window.partitionBy("customer_id"))
    later = F.months_between("month", "cohort_month").cast("int").alias("months_later")
    cohorts = bought.withColumn("cohort_month", first).groupBy("cohort_month", later).agg(
        F.count(F.lit(1)).alias("customers"), F.sum("line_total").cast("decimal(38,6)").alias("line_total"))
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("cohort_month"))
    return cohorts.select("cohort_month", "months_later", size.alias("cohort_customers"), "customers", "line_total")


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products that customers buy in the same online order, over all loaded sales.

    Facts don't carry their order, so it comes from the order lines; one that was delivered twice
    adds nothing to its order's set of products.
    """
    lines = common.sources(spark, source_dir).detail.select("sales_order_detail_id", "sales_order_id")
    facts = common.warehouse(spark, source_dir).facts().select("sales_order_detail_id", "product_id")
    products = F.array_sort(F.collect_set("product_id")).alias("products")
    baskets = facts.join(lines, "sales_order_detail_id").groupBy("sales_order_id").agg(products).groupBy("products").agg(
        F.count(F.lit(1)).alias("orders"))
    return bought_together(materialize(baskets, new_work_folder(spark, "baskets")))


def sales_by_current_product_name(spark: SparkSession, source_dir: str) -> DataFrame:
    """All loaded sales restated under each product's current name ('closed' without one)."""
    wh = common.warehouse(spark, source_dir)
    dim = wh.dimension(PRODUCT)
    per_key = wh.facts().groupBy("product_key").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("quantity"),
        F.sum("line_total").alias("line_total"),
    )
    current = dim.filter(F.col("valid_to") == end_lit()).groupBy("product_id").agg(
        F.max_by("name", F.col("valid_from")).alias("current_name"))
    keyed = per_key.join(dim.select(F.col(PRODUCT.key).alias("product_key"), "product_id"), "product_key")
    named = keyed.join(current, "product_id", "left").withColumn(
        "current_name", F.coalesce("current_name", F.lit("closed")))
    return named.groupBy("current_name").agg(
        F.sum("lines").cast("long").alias("lines"),
        F.sum("quantity").cast("long").alias("quantity"),
        F.sum("line_total").cast("decimal(38,6)").alias("line_total"),
    )


def sales_of_changed_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loaded facts whose product was renamed by the last refresh, each fact once."""
    wh = common.warehouse(spark, source_dir)
    changed = wh.changes(PRODUCT, wh.last_load).filter(F.col("change_class") == "changed").select("product_id")
    versions = wh.dimension(PRODUCT).select(
        F.col(PRODUCT.key).alias("product_key"), F.col("product_id").alias("_version_product"),
        F.col("name").alias("product_name"))
    versions = rows_with_keys(versions, changed.withColumnRenamed("product_id", "_version_product"), "_version_product")
    facts = join_small(wh.facts(), versions, "product_key", "inner")
    return facts.select("sales_order_detail_id", "load_no",
                        F.col("_version_product").alias("product_id"), "product_name")


def _feed_online_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line of the whole feed whose order's latest revision is online."""
    src = common.sources(spark, source_dir)
    orders = orders_as_of(src.header)
    orders = orders.filter(online(orders))
    return lines_of_orders(src.detail, orders, src.header, cols=("product_id",))


def approx_top_sellers(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Products carrying at least ``share`` of all online lines, with their line counts.

    The number of products is bounded, so counting every product with partial
    aggregation costs one pass over the lines and a tiny shuffle; the counts
    are then exact, which is within any error bound.
    """
    counts = count_by_group(_feed_online_lines(spark, source_dir), ["product_id"], "lines_estimate")
    total = counts.agg(F.sum("lines_estimate")).first()[0] or 0
    return counts.filter(F.col("lines_estimate") >= F.lit(share * total)).select(
        "product_id", F.col("lines_estimate").cast("long"))


def approx_distinct_buyers_per_month(spark: SparkSession, source_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog estimate of distinct online customers per calendar month of order."""
    lines = _feed_online_lines(spark, source_dir).filter(F.col("order_date").isNotNull())
    return lines.groupBy(
        F.year("order_date").cast("int").alias("year"), F.month("order_date").cast("int").alias("month")
    ).agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("buyers_estimate"))
