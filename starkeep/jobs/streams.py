"""Streaming jobs over the order feed and the product extracts.

Each job reads its source tables as file streams, processes them with an
``availableNow`` trigger (everything that has arrived, in micro-batches) and
then starts the same query again from its checkpoint, as a restart would: the
second run finds nothing new and writes nothing twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.constants import CALENDAR_END, CALENDAR_START
from starkeep.jobs import common
from starkeep.operators.changes import latest_versions
from starkeep.operators.extract import cleanse_customers, one_row_per_key
from starkeep.operators.joins import join_small
from starkeep.operators.keys import lookup_date_key
from starkeep.plans.layout import Layout
from starkeep.plans.loads import ensure_calendar
from starkeep.plans.merge import MergedDimensionTable
from starkeep.sources.storage import materialize, new_work_folder, write_table
from starkeep.sources.tables import SOURCE_SCHEMAS, extract_rows, stream_source
from starkeep.specs import CUSTOMER, PRODUCT
from starkeep.streaming.orders import latest_line_versions, order_events
from starkeep.streaming.settlement import SettlementSink, end_marker
from starkeep.streaming.sinks import ExtractMergeSink, FactUpsertSink, LineCountSink, StoredFeed, read_batches

RESTARTS = 2

STREAM_FACT_SCHEMA = (
    "sales_order_detail_id bigint, customer_id bigint, product_id bigint, product_name string, "
    "date_id int, quantity int, line_total decimal(20,6)"
)
HELD_SCHEMA = (
    "sales_order_detail_id bigint, revision_number int, customer_id bigint, product_id bigint, "
    "order_date timestamp_ntz, quantity int, line_total decimal(20,6)"
)
LATE_MEMBER_SCHEMA = (
    "sales_order_detail_id bigint, customer_id bigint, product_id bigint, customer_key bigint, "
    "product_key bigint, date_id int, quantity int, line_total decimal(20,6), released_by string, "
    "status string"
)


def _run(stream: DataFrame, sink, checkpoint: str) -> None:
    query = (
        stream.writeStream
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _order_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Both order tables as one stream."""
    return order_events(stream_source(spark, source_dir, "order_header"), stream_source(spark, source_dir, "order_detail"))


def stream_order_lines_to_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stream the order feed into facts keyed to the open versions of the latest dimensions.

    Unkeyed lines are kept as ``reject`` rows of the same sink.
    """
    root = new_work_folder(spark, "stream-facts")
    last = common.last_extract(spark, source_dir)
    src = common.sources(spark, source_dir)
    customers = common.dimension_after(spark, source_dir, CUSTOMER, last)
    products = common.dimension_after(spark, source_dir, PRODUCT, last)
    calendar = ensure_calendar(spark, Layout(root), CALENDAR_START, CALENDAR_END)
    sink = FactUpsertSink(os.path.join(root, "versions"), customers, products, calendar,
                          extract_rows(src.customer, last), extract_rows(src.product, last))
    feed = StoredFeed(spark, os.path.join(root, "feed"))
    for _ in range(RESTARTS):
        _run(_order_feed(spark, source_dir), lambda batch, n: sink(feed.new_pairs(batch, n), n), os.path.join(root, "checkpoint"))
    latest = sink.latest(spark)
    if latest is None:
        return spark.createDataFrame([], STREAM_FACT_SCHEMA)
    names = products.select(F.col(PRODUCT.key).alias("_pk"), F.col("name").alias("product_name"))
    facts = latest.filter(F.col("status") == "fact")
    return join_small(facts, names, F.col("product_key") == F.col("_pk"), "left").select(
        "sales_order_detail_id", "customer_id", "product_id", "product_name", "date_id", "quantity", "line_total"
    )


def stream_top_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running count of online lines per product of the latest extract, as the feed streams in."""
    root = new_work_folder(spark, "stream-top")
    last = common.last_extract(spark, source_dir)
    keys = extract_rows(common.sources(spark, source_dir).product, last).select("product_id").distinct()
    sink = LineCountSink(spark, root)
    for _ in range(RESTARTS):
        _run(_order_feed(spark, source_dir), sink, os.path.join(root, "checkpoint"))
    current = sink.counts.current(spark)
    if current is None:
        return spark.createDataFrame([], "product_id bigint, lines bigint")
    return current.filter(F.col("lines") > 0).join(keys, "product_id", "left_semi")


def stream_product_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type-2 product dimension maintained from extracts arriving as a stream."""
    root = new_work_folder(spark, "stream-products")
    table = MergedDimensionTable(spark, os.path.join(root, PRODUCT.table), PRODUCT)
    sink = ExtractMergeSink(table, os.path.join(root, "landing"))
    for _ in range(RESTARTS):
        _run(stream_source(spark, source_dir, "product_extract"), sink, os.path.join(root, "checkpoint"))
    return table.read()


class _HoldingFacts:
    """Keys order lines as their customer and product members appear.

    Lines whose members are not there yet are held; every later batch of
    lines and every dimension merge re-tries the held lines.  A line resolves
    to the latest version of each member.  The order feed and the held lines are kept in files.
    """

    def __init__(self, spark: SparkSession, root: str, customers: MergedDimensionTable,
                 products: MergedDimensionTable, calendar: DataFrame):
        self.spark = spark
        self.root = root
        self.customers = customers
        self.products = products
        self.calendar = calendar
        self.feed = StoredFeed(spark, os.path.join(root, "feed"))

    def _last_step(self) -> tuple[DataFrame | None, int | None]:
        """The held lines of all steps, and the last step that loaded or held any line."""
        held = read_batches(self.spark, os.path.join(self.root, "held"))
        stored = [df for df in (held, read_batches(self.spark, os.path.join(self.root, "facts"))) if df is not None]
        steps = [df.agg(F.max("step")).first()[0] for df in stored]
        return held, max((int(step) for step in steps if step is not None), default=None)

    def _held(self) -> DataFrame | None:
        held, last = self._last_step()
        if held is None or last is None:
            return None
        return held.filter(F.col("step") == F.lit(last)).drop("step")

    def _next_step(self) -> int:
        _, last = self._last_step()
        return 0 if last is None else last + 1

    def resolve(self, lines: DataFrame | None, trigger: str) -> None:
        """Key ``lines`` together with the held ones; write what resolves, hold the rest."""
        step = self._next_step()
        pending = self._held()
        if lines is None:
            lines = pending
        elif pending is not None:
            lines = lines.unionByName(pending)
        if lines is None:
            return
        work = os.path.join(self.root, "_work", f"step={step}")
        lines = materialize(latest_line_versions(lines, ["revision_number"]), os.path.join(work, "lines"))
        cust = latest_versions(self.customers.read(), CUSTOMER).select(
            "customer_id", F.col(CUSTOMER.key).alias("customer_key"))
        prod = latest_versions(self.products.read(), PRODUCT).select(
            "product_id", F.col(PRODUCT.key).alias("product_key"))
        keyed = join_small(lines, cust, "customer_id", "left")
        keyed = join_small(keyed, prod, "product_id", "left", keys_from=lines)
        keyed = materialize(lookup_date_key(keyed, self.calendar), os.path.join(work, "keyed"))
        ready = F.col("customer_key").isNotNull() & F.col("product_key").isNotNull()
        write_table(keyed.filter(ready).withColumn("released_by", F.lit(trigger)),
                    os.path.join(self.root, "facts", f"step={step}"))
        write_table(keyed.filter(~ready).select(*lines.columns),
                    os.path.join(self.root, "held", f"step={step}"))

    def lines_sink(self, batch: DataFrame, batch_id: int) -> None:
        latest = latest_line_versions(self.feed.new_pairs(batch, batch_id), ["revision_number"])
        online = latest.filter(F.col("online")).select(
            "sales_order_detail_id", "revision_number", "customer_id", "product_id", "order_date",
            "quantity", "line_total")
        self.resolve(online, "line")

    def release(self) -> None:
        """Re-try the held lines after a dimension changed."""
        if self._held() is not None:
            self.resolve(None, "dimension")


def stream_facts_with_late_dimension_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines stream in before their customers and products; each is loaded once both appear.

    The order feed is consumed first, so every line is held; then the product
    and customer extracts stream in, and each merge releases the lines whose
    members now exist.  Output: every online line with its keys and status
    ``loaded``, or ``held`` with NULL keys if a member never appears.
    """
    root = new_work_folder(spark, "stream-late")
    src = common.sources(spark, source_dir)
    products = MergedDimensionTable(spark, os.path.join(root, PRODUCT.table), PRODUCT)
    customers = MergedDimensionTable(spark, os.path.join(root, CUSTOMER.table), CUSTOMER)
    calendar = ensure_calendar(spark, Layout(root), CALENDAR_START, CALENDAR_END)
    holding = _HoldingFacts(spark, root, customers, products, calendar)

    _run(_order_feed(spark, source_dir), holding.lines_sink, os.path.join(root, "checkpoint-lines"))

    product_sink = ExtractMergeSink(products, os.path.join(root, "landing-products"))

    def on_products(batch: DataFrame, batch_id: int) -> None:
        product_sink(batch, batch_id)
        holding.release()

    _run(stream_source(spark, source_dir, "product_extract"), on_products, os.path.join(root, "checkpoint-products"))

    def customer_rows(rows: DataFrame) -> DataFrame:
        k = rows.select("extract_no").first()[0]
        people = extract_rows(src.person, k)
        joined = rows.join(people, rows["person_id"] == people["business_entity_id"], "inner").select(
            rows["customer_id"], *[people[c] for c in CUSTOMER.tracked])
        return cleanse_customers(one_row_per_key(joined, "customer_id", "customer_extract"))

    customer_sink = ExtractMergeSink(customers, os.path.join(root, "landing-customers"), customer_rows)

    def on_customers(batch: DataFrame, batch_id: int) -> None:
        customer_sink(batch, batch_id)
        holding.release()

    _run(stream_source(spark, source_dir, "customer_extract"), on_customers,
         os.path.join(root, "checkpoint-customers"))

    facts = read_batches(spark, os.path.join(root, "facts"))
    if facts is None:
        return spark.createDataFrame([], LATE_MEMBER_SCHEMA)
    # A line re-emitted under a later header revision is loaded again; the highest revision wins.
    facts = latest_line_versions(facts, ["revision_number", "step"])
    held = holding._held()
    if held is None:
        held = spark.createDataFrame([], HELD_SCHEMA)
    held = held.join(facts.select("sales_order_detail_id"), "sales_order_detail_id", "left_anti")
    loaded = facts.select("sales_order_detail_id", "customer_id", "product_id", "customer_key", "product_key",
                          "date_id", "quantity", "line_total", "released_by", F.lit("loaded").alias("status"))
    waiting = held.select("sales_order_detail_id", "customer_id", "product_id",
                          F.lit(None).cast("long").alias("customer_key"), F.lit(None).cast("long").alias("product_key"),
                          F.lit(None).cast("int").alias("date_id"), "quantity", "line_total",
                          F.lit(None).cast("string").alias("released_by"), F.lit("held").alias("status"))
    return loaded.unionByName(waiting)


def stream_settled_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every order line once, decided 30 days after its arrival by the orders that arrived around it.

    When the feed has been read, a marker with a later arrival time follows it in a run that goes on from
    the checkpoint; it lets the waiting lines' time run out.
    """
    root = new_work_folder(spark, "settled-sales")
    tables, markers = ("order_header", "order_detail"), os.path.join(root, "markers")
    sink = SettlementSink(spark, root)
    for run in range(RESTARTS):
        if run:
            for table in tables:
                end_marker(spark, f"{markers}/{table}", run, SOURCE_SCHEMAS[table])
        else:
            for table in tables:
                write_table(spark.createDataFrame([], SOURCE_SCHEMAS[table]), f"{markers}/{table}/run=0")
        feeds = [
            stream_source(spark, source_dir, table).union(
                spark.readStream.schema(SOURCE_SCHEMAS[table]).option("recursiveFileLookup", True).parquet(f"{markers}/{table}"))
            for table in tables
        ]
        _run(order_events(*feeds), sink, os.path.join(root, "checkpoint"))
    return read_batches(spark, sink.settled).drop("batch_id")
