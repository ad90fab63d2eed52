"""Exactly-once sinks for the streaming jobs.

Every sink is a ``foreachBatch`` function that writes micro-batch ``n`` to its
own ``batch_id=n`` folder, replacing whatever a failed attempt of the same
batch left there.  Together with the query checkpoint this makes a restarted
query write each batch exactly once.  Readers combine the batch folders:
latest version per key for upsert tables, last batch for snapshots.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.operators.extract import cleanse_products, one_row_per_key
from starkeep.operators.joins import join_small
from starkeep.plans.loads import resolve_sales_keys
from starkeep.plans.merge import MergedDimensionTable
from starkeep.sources.storage import materialize, write_table
from starkeep.specs import PRODUCT
from starkeep.streaming.orders import headers_and_lines, latest_line_versions, line_header_pairs, product_line_deltas

FACT_COLS = ["sales_order_detail_id", "customer_id", "product_id", "order_date", "quantity", "line_total"]


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch_id={batch_id}")


def read_batches(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.parquet(root)
    except AnalysisException:
        return None


class StoredFeed:
    """The order feed as it arrived, stored by micro-batch.

    Lines and headers of an order may arrive in any order and any time apart, so all rows have to stay
    within reach. In files they are joined by ordinary shuffles, whatever their number; streaming state would
    hold them in the executors' memory. Each batch reads the stored columns once.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def new_pairs(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Store a batch of ``order_events``; returns the line and header pairs that it completes."""
        write_table(batch, batch_path(self.root, batch_id))
        stored = self.spark.read.parquet(self.root)
        headers, lines = headers_and_lines(stored.filter(F.col("batch_id") == batch_id))
        if not batch_id:
            return line_header_pairs(headers, lines)
        known, _ = headers_and_lines(stored.filter(F.col("batch_id") <= batch_id))
        _, earlier = headers_and_lines(stored.filter(F.col("batch_id") < batch_id))
        return line_header_pairs(known, lines).unionByName(line_header_pairs(headers, earlier))


class FactUpsertSink:
    """Turns line versions into facts, rejects or retractions, keyed to open dimension versions.

    The version of a line with the highest header revision wins, whatever
    order the versions arrive in.

    A version is a fact candidate when its order is online and its customer
    and product are among the given keys.  Candidates with all keys become
    ``fact`` rows, the others ``reject`` rows with a reason; versions that stop
    being candidates become ``gone`` rows that hide an earlier fact.
    """

    def __init__(self, root: str, customers: DataFrame, products: DataFrame, calendar: DataFrame,
                 customer_keys: DataFrame, product_keys: DataFrame):
        self.root = root
        self.customers = customers
        self.products = products
        self.calendar = calendar
        self.customer_keys = customer_keys.select("customer_id").distinct().withColumn("_ck", F.lit(True))
        self.product_keys = product_keys.select("product_id").distinct().withColumn("_pk", F.lit(True))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # Stored once, as the joins below read the batch again to find its frequent keys.
        batch = materialize(batch, batch_path(f"{self.root}-arrived", batch_id))
        resolved = resolve_sales_keys(batch, self.customers, self.products, self.calendar, current_only=True)
        resolved = join_small(resolved, self.customer_keys, "customer_id", "left", keys_from=batch)
        resolved = join_small(resolved, self.product_keys, "product_id", "left", keys_from=batch)
        candidate = F.col("online") & F.col("_ck").isNotNull() & F.col("_pk").isNotNull()
        resolved = resolved.withColumn("_candidate", F.coalesce(candidate, F.lit(False)))
        status = F.when(~F.col("_candidate"), "gone").when(F.col("reason").isNull(), "fact").otherwise("reject")
        out = resolved.select(
            *FACT_COLS, "revision_number", "customer_key", "product_key", "date_id",
            F.when(F.col("_candidate"), F.col("reason")).alias("reason"), status.alias("status"),
        )
        write_table(out, batch_path(self.root, batch_id))

    def latest(self, spark: SparkSession) -> DataFrame | None:
        versions = read_batches(spark, self.root)
        if versions is None:
            return None
        return latest_line_versions(versions, ["revision_number", "batch_id"])


class BatchSink:
    """Keeps the rows of every batch."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_table(batch, batch_path(self.root, batch_id))


class SnapshotSink:
    """Writes each batch's complete result as a snapshot; the last batch is current."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        write_table(batch, batch_path(self.root, batch_id))

    def current(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """The last snapshot, or the last one older than batch ``before``."""
        snapshots = read_batches(spark, self.root)
        if snapshots is None:
            return None
        if before is not None:
            snapshots = snapshots.filter(F.col("batch_id") < before)
        last = snapshots.agg(F.max("batch_id")).first()[0]
        return snapshots.filter(F.col("batch_id") == F.lit(last)).drop("batch_id")


class LineCountSink:
    """Keeps a running count of online lines per product; each batch adds what it changed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.feed = StoredFeed(spark, os.path.join(root, "feed"))
        self.versions = os.path.join(root, "versions")
        self.counts = SnapshotSink(os.path.join(root, "counts"))

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        pairs = self.feed.new_pairs(batch, batch_id).select("sales_order_detail_id", "product_id", "revision_number", "online")
        write_table(latest_line_versions(pairs, ["revision_number"]), batch_path(self.versions, batch_id))
        counts = product_line_deltas(self.spark.read.parquet(self.versions), batch_id)
        earlier = self.counts.current(self.spark, before=batch_id)
        if earlier is not None:
            counts = counts.unionByName(earlier)
        self.counts(counts.groupBy("product_id").agg(F.sum("lines").alias("lines")), batch_id)


class ExtractMergeSink:
    """Applies every whole extract in a micro-batch to a merged type-2 dimension table.

    Extracts are applied in ``extract_no`` order, each exactly once: an extract
    whose merge is already committed is skipped, so a replayed batch or a
    restarted query resumes after the last applied extract.
    """

    def __init__(self, table: MergedDimensionTable, work_root: str,
                 to_source: Callable[[DataFrame], DataFrame] | None = None):
        self.table = table
        self.work_root = work_root
        self.to_source = to_source or cleansed_products

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        landed = materialize(batch, batch_path(self.work_root, batch_id))
        extracts = landed.groupBy("extract_no").agg(F.min("extracted_at").alias("at")).collect()
        for row in sorted(extracts, key=lambda r: r["extract_no"]):
            rows = landed.filter(F.col("extract_no") == F.lit(row["extract_no"]))
            self.table.merge(int(row["extract_no"]), self.to_source(rows), row["at"])


def cleansed_products(rows: DataFrame) -> DataFrame:
    """Product rows of one extract as a dimension source: one per product, NULL name as N/A."""
    return cleanse_products(one_row_per_key(rows.select(*PRODUCT.source_columns), "product_id", "product_extract"))
