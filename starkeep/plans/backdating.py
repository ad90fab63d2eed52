"""Date product names by when the source gave them, not by when a load noticed.

The dimension opens a version when a load sees a new name. The source says in ``modified_date`` since when the name
holds, so sales between the two moments carry the name before. Restating splits each product's history at the
source's dates and appends, for each sale that carries a wrong name, the period that it belongs to. Versions and
facts stay as they were loaded.

- ``product_periods/run=k``: the periods of all products, as run k found them
- ``f_sales_periods/run=k``: the sales that run k moved to another period; written last
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkeep.functions.columns import end_lit
from starkeep.operators.joins import join_small
from starkeep.plans.layout import read_partitions
from starkeep.plans.loads import Warehouse
from starkeep.sources.storage import is_committed, materialize, write_table
from starkeep.specs import PRODUCT


def name_periods(statements: DataFrame) -> DataFrame:
    """The longest periods with one name of each product: ``valid_from`` is included, ``valid_to`` isn't.

    A row of ``statements`` (extract_no, product_id, name, modified_date) says that its name holds from its
    date on; of those in force, the one of the latest extract counts. The last period is open.
    """
    by_date = Window.partitionBy("product_id").orderBy("modified_date")
    # Rows with one date take effect together, so the frame goes by value and not by row.
    in_force = F.max_by("name", "extract_no").over(by_date.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    named = statements.select("product_id", F.col("modified_date").alias("valid_from"), in_force.alias("name")).distinct()
    by_start = Window.partitionBy("product_id").orderBy("valid_from")
    changes = named.withColumn("before", F.lag("name").over(by_start)).filter("before IS NULL OR before != name").drop("before")
    return changes.withColumn("valid_to", F.coalesce(F.lead("valid_from").over(by_start), end_lit()))


def sales_with_periods(facts: DataFrame, periods: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each fact with the ``period_from`` and ``period_name`` of its product on its day; days before all periods get the first.

    A product's periods are one small array, so the facts are joined once to each product and not to its periods.
    """
    listed = periods.groupBy("product_id").agg(F.array_sort(F.collect_list(F.struct("valid_from", "name"))).alias("periods"))
    days = calendar.select(F.col("dimension_date_id").cast("int").alias("date_id"), F.col("date").cast("timestamp_ntz").alias("day"))
    dated = join_small(facts.join(F.broadcast(days), "date_id"), listed, "product_id", bound=periods)
    started = F.filter("periods", lambda p: p.valid_from <= F.col("day"))
    period = F.when(F.size(started) > 0, F.element_at(started, -1)).otherwise(F.col("periods")[0])
    return dated.withColumn("period", period).select(
        *facts.columns, F.col("period.valid_from").alias("period_from"), F.col("period.name").alias("period_name"))


def restatements(spark: SparkSession, root: str) -> list[int]:
    """Numbers of the finished runs."""
    runs, number = [], 1
    while is_committed(spark, os.path.join(root, "f_sales_periods", f"run={number}")):
        runs.append(number)
        number += 1
    return runs


def restate_product_names(spark: SparkSession, wh: Warehouse, statements: DataFrame) -> int | None:
    """Store the periods of all products and the sales that they move; returns the run, or None if nothing changed.

    A sale is moved when its version has another name than its period, or when an earlier run moved it elsewhere.
    """
    root = wh.layout.root
    done = restatements(spark, root)
    number = len(done) + 1
    periods = materialize(name_periods(statements), os.path.join(root, "product_periods", f"run={number}"))
    names = wh.dimension(PRODUCT).select(F.col(PRODUCT.key).alias("product_key"), F.col("name").alias("loaded_name"))
    facts = wh.facts().select("sales_id", "product_id", "product_key", "date_id")
    named = join_small(sales_with_periods(facts, periods, wh.calendar()), names, "product_key", bound=names)
    wrong = F.col("period_name") != F.col("loaded_name")
    if done:
        moves = read_partitions(spark, os.path.join(root, "f_sales_periods"), "run", done)
        last = moves.groupBy("sales_id").agg(F.max_by("period_from", "run").alias("moved_to"))
        named = named.join(last, "sales_id", "left")
        wrong = F.when(F.col("moved_to").isNull(), wrong).otherwise(F.col("moved_to") != F.col("period_from"))
    moved = named.filter(wrong).select("sales_id", "product_id", "period_from", "period_name")
    moved = materialize(moved, os.path.join(root, "_work", f"moved-sales-{number}"))
    if done and moved.isEmpty():
        return None
    write_table(moved, os.path.join(root, "f_sales_periods", f"run={number}"))
    return number
