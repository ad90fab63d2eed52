"""Report operators: grouped counts, the top-sellers ranking and dense ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkeep.operators.joins import join_small
from starkeep.specs import PRODUCT


def count_by_group(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """``COUNT(*)`` per group; the count is combined map-side before the shuffle."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias(name))


def top_sellers(facts: DataFrame, products: DataFrame, key: str = PRODUCT.key) -> DataFrame:
    """Every sold product version with its number of fact lines (not units or money).

    Sorted by lines descending, then surrogate key; versions of one product are
    separate rows.
    """
    per_key = count_by_group(facts, ["product_key"], "lines")
    joined = per_key.join(products, per_key["product_key"] == products[key], "inner")
    return joined.drop("product_key").orderBy(F.desc("lines"), F.asc(key))


def rank_by_count(df: DataFrame, count_col: str) -> DataFrame:
    """``rank`` = 1 + number of rows with a larger count; ties share a rank.

    The ranking runs over the histogram of distinct count values, which is far
    smaller than the rows; the ranks are then joined back by count value.
    """
    hist = df.groupBy(count_col).agg(F.count(F.lit(1)).alias("_rows"))
    above = Window.orderBy(F.desc(count_col)).rowsBetween(Window.unboundedPreceding, -1)
    ranks = hist.select(count_col, (F.coalesce(F.sum("_rows").over(above), F.lit(0)) + 1).alias("rank"))
    return join_small(df, ranks, count_col, "inner")


def bought_together(baskets: DataFrame) -> DataFrame:
    """Pairs of products that share orders: how many, and how much more often than chance (lift).

    ``baskets`` has one row per distinct set of products: ``products``, a sorted array without
    repeats, and ``orders``, the number of orders with exactly that set. So pairs are made once
    for each set, however many orders have it.
    """
    total = baskets.agg(F.sum("orders")).first()[0] or 0
    having = baskets.select(F.explode("products").alias("product"), "orders").groupBy("product").agg(F.sum("orders").alias("having"))
    first = baskets.select(F.posexplode("products").alias("at", "product_a"), "products", "orders")
    later = F.slice("products", F.col("at") + 2, F.size("products"))
    pairs = first.select("product_a", F.explode(later).alias("product_b"), "orders").groupBy("product_a", "product_b").agg(
        F.sum("orders").alias("orders"))
    for product in ("product_a", "product_b"):
        pairs = pairs.join(having.select(F.col("product").alias(product), F.col("having").alias(f"having_{product}")), product)
    lift = F.col("orders").cast("double") * F.lit(float(total)) / (F.col("having_product_a").cast("double") * F.col("having_product_b"))
    return pairs.select("product_a", "product_b", "orders", lift.alias("lift"))
