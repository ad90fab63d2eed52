"""Sales jobs: extraction from the order feed, key lookups, loads and their audits.

Load k covers orders dated in (T(k-1), Tk], where Tk is the time of extract k
(load 0 covers everything up to T0), and sees the feed as it stood at Tk.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkeep.constants import CALENDAR_END, CALENDAR_START
from starkeep.functions.columns import narrow_types, ts_lit
from starkeep.jobs import common
from starkeep.operators.extract import extract_sales, lines_of_orders
from starkeep.operators.extract import filter_online_orders as online_orders
from starkeep.operators.joins import join_small
from starkeep.operators.keys import (
    assign_surrogate_keys,
    lookup_current_key,
    lookup_date_key as date_key_of,
    lookup_key,
    rows_with_keys,
    star_join,
)
from starkeep.plans.layout import Layout, read_partitions
from starkeep.plans.loads import (
    customer_accounts,
    ensure_calendar,
    fact_violations,
    open_warehouse,
    resolve_sales_keys,
    run_due_loads,
    run_warehouse_cycle as run_cycle,
    sales_candidates,
)
from starkeep.plans.plain import load_plain_star as plain_star
from starkeep.sources.storage import conform_schema, new_work_folder, publish_rows, stage_rows
from starkeep.sources.tables import extract_rows, online, orders_as_of
from starkeep.specs import CUSTOMER, FACT_SCHEMA, PRODUCT

SALES_LINE = ["sales_order_detail_id", "customer_id", "product_id", "order_date", "quantity", "line_total"]


def _t(spark, source_dir, k) -> dt.datetime:
    return common.schedule(spark, source_dir)[k]


def _last(spark, source_dir) -> int:
    return common.last_extract(spark, source_dir)


def _online_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """All online lines as the source stood at the latest extract, any order date."""
    src = common.sources(spark, source_dir)
    k = _last(spark, source_dir)
    return extract_sales(
        src.header, src.detail, customer_accounts(src, k),
        extract_rows(src.product, k).select("product_id"), as_of=_t(spark, source_dir, k),
    )


def _candidates(spark: SparkSession, source_dir: str, k: int) -> DataFrame:
    src = common.sources(spark, source_dir)
    previous = common.previous(spark, source_dir, k)
    mark = None if previous is None else _t(spark, source_dir, previous)
    return sales_candidates(src, k, _t(spark, source_dir, k), mark)


def _all_candidates(spark: SparkSession, source_dir: str) -> DataFrame:
    parts = [
        _candidates(spark, source_dir, k).withColumn("load_no", F.lit(k).cast("int"))
        for k in common.extracts(spark, source_dir)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------- extraction


def filter_online_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Online orders (latest revision) as the feed stood at the latest extract."""
    src = common.sources(spark, source_dir)
    return online_orders(src.header, _t(spark, source_dir, _last(spark, source_dir)))


def extract_online_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Online lines with business keys as the source stood at the latest extract."""
    return _online_sales(spark, source_dir).select(*SALES_LINE)


def extract_sales_since(spark: SparkSession, source_dir: str) -> DataFrame:
    """Online lines dated after the mark of the second-to-last load, up to its load time."""
    k = common.previous(spark, source_dir, _last(spark, source_dir))
    return _candidates(spark, source_dir, k).select(*SALES_LINE)


def narrow_sales_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales measures in the narrower stored types: truncated integer, 4-byte float, day."""
    sales = _online_sales(spark, source_dir).select(
        "sales_order_detail_id",
        F.col("line_total").alias("line_total_int"),
        F.col("line_total").alias("line_total_real"),
        F.col("order_date").alias("order_day"),
    )
    return narrow_types(sales, {"line_total_int": "bigint", "line_total_real": "float", "order_day": "date"})


def stage_sales_batch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage the last two batches in turn; the staging table keeps only the last one."""
    last = _last(spark, source_dir)
    path = os.path.join(new_work_folder(spark, "stage"), "stage_f_sales")
    stage_rows(_candidates(spark, source_dir, common.previous(spark, source_dir, last)).select(*SALES_LINE), path)
    return stage_rows(_candidates(spark, source_dir, last).select(*SALES_LINE), path)


# --------------------------------------------------------------------------- lookups


def lookup_date_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar key of each online line's order day."""
    root = new_work_folder(spark, "calendar")
    calendar = ensure_calendar(spark, Layout(root), CALENDAR_START, CALENDAR_END)
    return date_key_of(_online_sales(spark, source_dir), calendar).select(
        "sales_order_detail_id", "order_date", "date_id"
    )


def lookup_product_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product key of each online line in the initial product dimension, ignoring validity."""
    dim = common.dimension_after(spark, source_dir, PRODUCT, 0)
    out = lookup_key(_online_sales(spark, source_dir), dim, ("product_id", "product_id"), PRODUCT.key,
                     "product_key", attrs={"matched_name": "name"}, keys_from=common.sources(spark, source_dir).detail)
    return out.select("sales_order_detail_id", "product_id", "product_key",
                      F.col("product_key").isNotNull().alias("matched"), "matched_name")


def lookup_customer_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer key of each online line in the initial customer dimension, ignoring validity."""
    dim = common.dimension_after(spark, source_dir, CUSTOMER, 0)
    out = lookup_key(_online_sales(spark, source_dir), dim, ("customer_id", "customer_id"), CUSTOMER.key,
                     "customer_key", attrs={"matched_last_name": "last_name"},
                     keys_from=common.sources(spark, source_dir).header)
    return out.select("sales_order_detail_id", "customer_id", "customer_key",
                      F.col("customer_key").isNotNull().alias("matched"), "matched_last_name")


def lookup_current_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Open-version keys of the last staged batch's lines, with the matched names."""
    last = _last(spark, source_dir)
    batch = stage_sales_batch(spark, source_dir)
    customers = common.dimension_after(spark, source_dir, CUSTOMER, last)
    products = common.dimension_after(spark, source_dir, PRODUCT, last)
    out = lookup_current_key(batch, customers, ("customer_id", "customer_id"), CUSTOMER.key, "customer_key",
                             attrs={"last_name": "last_name"})
    out = lookup_current_key(out, products, ("product_id", "product_id"), PRODUCT.key, "product_key",
                             attrs={"product_name": "name"}, keys_from=batch)
    return out.select("sales_order_detail_id", "customer_key", "product_key", "product_name", "last_name")


def lookup_key_at_order_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product version valid at each online line's order date.

    Each product's versions are gathered into one small array row (a product
    has one version per change at most), so the lines are matched against
    their versions with a broadcast or hash join and an array filter, without
    a range join or a shuffle of the lines.
    """
    dim = common.dimension_after(spark, source_dir, PRODUCT, _last(spark, source_dir))
    versions = dim.groupBy(F.col("product_id").alias("_vp")).agg(
        F.collect_list(F.struct("valid_from", "name", "valid_to")).alias("_versions")
    )
    lines = _online_sales(spark, source_dir)
    joined = join_small(lines, versions, "product_id", "left", small_key="_vp", bound=dim,
                        keys_from=common.sources(spark, source_dir).detail)
    covering = F.filter(
        F.coalesce(F.col("_versions"), F.array()),
        lambda v: (v["valid_from"] <= F.col("order_date")) & (F.col("order_date") <= v["valid_to"]),
    )
    best = F.array_max(covering)
    return joined.select(
        "sales_order_detail_id", "product_id", "order_date",
        best["valid_from"].alias("version_valid_from"), best["name"].alias("version_name"),
    )


# --------------------------------------------------------------------------- loads


def _facts_view(wh_facts: DataFrame, customers: DataFrame, products: DataFrame, calendar: DataFrame) -> DataFrame:
    """Facts joined through their surrogate keys; a key naming no row shows as NULL."""
    p = products.select(F.col(PRODUCT.key).alias("_pk"), F.col("product_id").alias("_p_id"),
                        F.col("name").alias("product_name"))
    c = customers.select(F.col(CUSTOMER.key).alias("_ck"), F.col("customer_id").alias("_c_id"), "last_name")
    d = calendar.select(F.col("dimension_date_id").alias("_dk"), F.col("date").alias("order_day"),
                        "month_name", "day_name")
    out = join_small(wh_facts, p, "product_key", "left", small_key="_pk")
    out = join_small(out, c, "customer_key", "left", small_key="_ck", keys_from=wh_facts)
    out = out.join(F.broadcast(d), F.col("date_id") == F.col("_dk"), "left")
    return out.select(
        "sales_order_detail_id", "load_no",
        F.col("_c_id").alias("customer_id"), F.col("_p_id").alias("product_id"),
        "product_name", "last_name", "order_day", "month_name", "day_name", "quantity", "line_total",
    )


def load_versioned_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Initial load from extract 0: dimensions, calendar, facts, rejects, then the mark."""
    wh = common.initial_warehouse(spark, source_dir)
    return wh.facts().filter(F.col("load_no") == 0).select(
        "sales_order_detail_id", "sales_id", "customer_key", "product_key", "date_id",
        "customer_id", "product_id", "quantity", "line_total",
    )


def load_sales_increments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Facts appended by the incremental loads after the initial one."""
    wh = common.warehouse(spark, source_dir)
    return wh.facts().filter(F.col("load_no") > 0).select(
        "load_no", "sales_order_detail_id", "sales_id", "customer_key", "product_key", "date_id",
        "customer_id", "product_id", "quantity", "line_total",
    )


def run_warehouse_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole job; every loaded fact shown through the versions its keys name."""
    wh = common.warehouse(spark, source_dir)
    return _facts_view(wh.facts(), wh.dimension(CUSTOMER), wh.dimension(PRODUCT), wh.calendar())


class _Interrupted(RuntimeError):
    pass


def resume_interrupted_cycle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stop the cycle after a load wrote its facts but before its control row, then restart it."""
    root = new_work_folder(spark, "resume")
    src = common.sources(spark, source_dir)
    stop_at = (max(1, _last(spark, source_dir) - 1), "facts")

    def stop(load_no: int, step: str) -> None:
        if (load_no, step) == stop_at:
            raise _Interrupted(f"stopped after {step} of load {load_no}")

    try:
        run_cycle(spark, src, root, on_step=stop)
    except _Interrupted:
        pass
    wh = run_cycle(spark, src, root)
    return _facts_view(wh.facts(), wh.dimension(CUSTOMER), wh.dimension(PRODUCT), wh.calendar())


def _plain(spark: SparkSession, source_dir: str):
    k = _last(spark, source_dir)
    root = os.path.join(common.warehouse_root(spark, source_dir), f"plain-{k}")
    return plain_star(spark, common.sources(spark, source_dir), root, k, _t(spark, source_dir, k))


def load_plain_star(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full load without history from the latest extract; loaded lines with product names."""
    star = _plain(spark, source_dir)
    names = star.products.select(F.col(PRODUCT.key).alias("_pk"), F.col("name").alias("product_name"))
    return join_small(star.facts, names, "product_key", "left", small_key="_pk").select(
        "sales_order_detail_id", "customer_id", "product_id", "product_name", "date_id", "quantity", "line_total"
    )


def star_join_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plain-star facts made readable through their three dimensions."""
    star = _plain(spark, source_dir)
    p = star.products.select(F.col(PRODUCT.key).alias("_pk"), F.col("name").alias("product_name"))
    c = star.customers.select(F.col(CUSTOMER.key).alias("_ck"), "first_name", "last_name")
    d = star.calendar.select(F.col("dimension_date_id").alias("_dk"), F.col("date").alias("calendar_date"),
                             "month_name")
    out = join_small(star.facts, p, "product_key", small_key="_pk")
    out = join_small(out, c, "customer_key", small_key="_ck", keys_from=star.facts)
    out = star_join(out, F.broadcast(d), "date_id", "_dk")
    return out.select("sales_order_detail_id", "first_name", "last_name", "product_name", "calendar_date",
                      "month_name", "quantity", "line_total")


# --------------------------------------------------------------------------- audits


def sales_load_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Candidate lines each load could not key, with the first missing key."""
    wh = common.warehouse(spark, source_dir)
    return wh.rejects().select("load_no", "sales_order_detail_id", "customer_id", "product_id",
                               "order_date", "reason")


def load_control_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """One control row per completed load: its mark and line counts."""
    wh = common.warehouse(spark, source_dir)
    return wh.control().select("load_no", "mark", "loaded_lines", "rejected_lines")


def reconcile_sales_loads(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per load: candidates recounted from the source against loaded and rejected lines."""
    wh = common.warehouse(spark, source_dir)
    candidates = _all_candidates(spark, source_dir).groupBy("load_no").agg(
        F.count(F.lit(1)).alias("candidate_lines"))
    loaded = wh.facts().groupBy("load_no").agg(
        F.count(F.lit(1)).alias("loaded_lines"),
        F.sum("quantity").cast("long").alias("loaded_quantity"),
        F.sum("line_total").cast("decimal(38,6)").alias("loaded_line_total"),
    )
    rejected = wh.rejects().groupBy("load_no").agg(F.count(F.lit(1)).alias("rejected_lines"))
    out = candidates.join(loaded, "load_no", "full_outer").join(rejected, "load_no", "full_outer")
    return out.select(
        F.col("load_no").cast("int"),
        F.coalesce("candidate_lines", F.lit(0)).cast("long").alias("candidate_lines"),
        F.coalesce("loaded_lines", F.lit(0)).cast("long").alias("loaded_lines"),
        F.coalesce("rejected_lines", F.lit(0)).cast("long").alias("rejected_lines"),
        F.coalesce("loaded_quantity", F.lit(0)).cast("long").alias("loaded_quantity"),
        F.coalesce("loaded_line_total", F.lit(0).cast("decimal(38,6)")).alias("loaded_line_total"),
    )


def _final_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every line of the whole feed with its final header, arrival times and load window."""
    src = common.sources(spark, source_dir)
    sched = common.schedule(spark, source_dir)
    latest = [F.max_by(c, "revision_number").alias(c) for c in ("customer_id", "order_date", "online_order_flag")]
    orders = src.header.groupBy("sales_order_id").agg(*latest, F.min("modified_date").alias("header_arrival"))
    orders = orders.filter(online(orders))
    lines = src.detail.groupBy("sales_order_detail_id").agg(
        F.first("sales_order_id").alias("sales_order_id"), F.first("product_id").alias("product_id"),
        F.min("modified_date").alias("line_arrival"),
    )
    window = None
    for k in sorted(sched):
        cond = F.col("order_date") <= ts_lit(sched[k])
        window = F.when(cond, F.lit(k)) if window is None else window.when(cond, F.lit(k))
    sales = join_small(lines, orders, "sales_order_id", bound=src.header)
    sales = sales.withColumn("load_no", window.cast("int"))
    return sales.filter(F.col("load_no").isNotNull())


def _in_extract(sales: DataFrame, src) -> DataFrame:
    """Lines whose customer and product are in the extract of their load."""
    cust = src.customer.select(F.col("extract_no").alias("load_no"), "customer_id").distinct()
    prod = src.product.select(F.col("extract_no").alias("load_no"), "product_id").distinct()
    sales = join_small(sales, cust, ["load_no", "customer_id"], "left_semi", bound=src.customer)
    return join_small(sales, prod, ["load_no", "product_id"], "left_semi", bound=src.product)


def late_arriving_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Online lines no load picks up: in a load's window, but not yet in the feed at its time."""
    src = common.sources(spark, source_dir)
    sched = common.schedule(spark, source_dir)
    sales = _in_extract(_final_lines(spark, source_dir), src)
    load_time = None
    for k in sorted(sched):
        load_time = (F.when(F.col("load_no") == k, ts_lit(sched[k])) if load_time is None
                     else load_time.when(F.col("load_no") == k, ts_lit(sched[k])))
    late = (F.col("header_arrival") > load_time) | (F.col("line_arrival") > load_time)
    return sales.filter(late).select(
        "sales_order_detail_id", "load_no", "order_date",
        F.greatest("line_arrival", "header_arrival").alias("arrived_at"),
    )


def sales_batch_window_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines per load window as seen at load time and as seen in the final feed."""
    src = common.sources(spark, source_dir)
    at_load = _all_candidates(spark, source_dir).groupBy("load_no").agg(F.count(F.lit(1)).alias("seen_at_load"))
    final = _in_extract(_final_lines(spark, source_dir), src).groupBy("load_no").agg(
        F.count(F.lit(1)).alias("seen_in_final"))
    loads = spark.createDataFrame([(k,) for k in common.extracts(spark, source_dir)], "load_no int")
    return loads.join(at_load, "load_no", "left").join(final, "load_no", "left").select(
        "load_no",
        F.coalesce("seen_at_load", F.lit(0)).cast("long").alias("seen_at_load"),
        F.coalesce("seen_in_final", F.lit(0)).cast("long").alias("seen_in_final"),
    )


def discontinued_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines incremental loads rejected for want of a product key, of products with a sell end."""
    src = common.sources(spark, source_dir)
    wh = common.warehouse(spark, source_dir)
    ended = src.product.filter(F.col("sell_end_date").isNotNull()).select(
        F.col("extract_no").alias("load_no"), "product_id").distinct()
    rejects = wh.rejects().filter((F.col("load_no") > 0) & (F.col("reason") == "product"))
    return rejects.join(ended, ["load_no", "product_id"], "left_semi").groupBy("load_no", "product_id").agg(
        F.count(F.lit(1)).alias("lines"))


def customers_without_person(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest customer accounts lacking a person, with their online line counts."""
    src = common.sources(spark, source_dir)
    k = _last(spark, source_dir)
    accounts = extract_rows(src.customer, k).select("customer_id", "person_id")
    people = extract_rows(src.person, k).select(F.col("business_entity_id").alias("person_id"))
    lonely = accounts.join(people, "person_id", "left_anti")
    lines = _online_sales(spark, source_dir).groupBy("customer_id").agg(F.count(F.lit(1)).alias("online_lines"))
    return lonely.join(lines, "customer_id", "left").select(
        "customer_id", "person_id", F.coalesce("online_lines", F.lit(0)).cast("long").alias("online_lines"))


def publish_checked_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Incremental loads in the mode that rejects nothing: publish a batch only if all its rows pass.

    Each batch keeps its unkeyed lines (NULL keys), is checked against the
    fact table's rules, and is appended whole or not at all.
    """
    wh = common.warehouse(spark, source_dir)
    target = os.path.join(new_work_folder(spark, "publish"), "f_sales")
    calendar = wh.calendar()
    rows = []
    first, *later = common.extracts(spark, source_dir)
    start_after = int(wh.loads[first]["max_sales_id"])
    for k in later:
        customers, products = wh.dimension(CUSTOMER, k), wh.dimension(PRODUCT, k)
        lines = stage_rows(_candidates(spark, source_dir, k), new_work_folder(spark, f"publish-lines-{k}"))
        resolved = resolve_sales_keys(lines, customers, products, calendar, current_only=True)
        batch = assign_surrogate_keys(resolved, "sales_id", ["sales_order_detail_id"],
                                      new_work_folder(spark, f"publish-keys-{k}"), start_after=start_after)
        published, failing = publish_rows(
            conform_schema(batch, FACT_SCHEMA), target,
            fact_violations(batch, customers, products, calendar, start_after), mode="append",
        )
        appended = batch.count() if published else 0
        start_after += appended
        rows.append((k, published, appended, failing))
    schema = T.StructType([
        T.StructField("load_no", T.IntegerType()), T.StructField("published", T.BooleanType()),
        T.StructField("rows_appended", T.LongType()), T.StructField("failing_rows", T.LongType()),
    ])
    return spark.createDataFrame(rows, schema)


def backfill_late_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the late-arriving online lines that no regular load picked up, as one correction batch.

    The lines of ``late_arriving_sales`` are keyed like an incremental load
    after the last refresh (open versions, calendar day), get sales ids above
    every id of the warehouse, and are written with their rejects to a
    correction table of their own; the warehouse's loads stay as they are.
    Output: every late line once, ``loaded`` with its keys or ``rejected``
    with the missing key.
    """
    wh = common.warehouse(spark, source_dir)
    src = common.sources(spark, source_dir)
    late = late_arriving_sales(spark, source_dir).select("sales_order_detail_id", "load_no")
    lines = rows_with_keys(src.detail, late.select("sales_order_detail_id"), "sales_order_detail_id")
    batch = lines_of_orders(lines, orders_as_of(src.header), src.header)
    batch = batch.join(late, "sales_order_detail_id").select(
        "sales_order_detail_id", "load_no", "customer_id", "product_id", "order_date",
        F.col("order_qty").alias("quantity"), F.col("line_total").cast("decimal(20,6)").alias("line_total"),
    )
    customers, products = wh.dimension(CUSTOMER), wh.dimension(PRODUCT)
    root = new_work_folder(spark, "backfill")
    resolved = stage_rows(resolve_sales_keys(batch, customers, products, wh.calendar(), current_only=True),
                          os.path.join(root, "stage_f_sales"))
    start_after = max(int(row["max_sales_id"]) for row in wh.loads.values())
    keyed = assign_surrogate_keys(resolved.filter(F.col("reason").isNull()), "sales_id",
                                  ["sales_order_detail_id"], os.path.join(root, "keys"), start_after=start_after)
    published, failing = publish_rows(
        conform_schema(keyed, FACT_SCHEMA), os.path.join(root, "f_sales_corrections"),
        fact_violations(keyed, customers, products, wh.calendar(), start_after),
    )
    if not published:
        raise RuntimeError(f"backfill: {failing} rows break the fact table's rules")
    rejected = resolved.filter(F.col("reason").isNotNull()).withColumn("sales_id", F.lit(None).cast("long"))
    cols = ["sales_order_detail_id", "load_no", "sales_id", "customer_key", "product_key", "date_id",
            "customer_id", "product_id", "quantity", "line_total"]
    return keyed.select(*cols, F.lit("loaded").alias("status"), F.lit(None).cast("string").alias("reason")) \
        .unionByName(rejected.select(*cols, F.lit("rejected").alias("status"), "reason"))


RUN_TIMES = (dt.datetime(2013, 1, 31, 12), dt.datetime(2013, 2, 28, 12), dt.datetime(2014, 7, 1, 12))


def run_scheduled_loads(spark: SparkSession, source_dir: str, run_times: Sequence[dt.datetime] = RUN_TIMES) -> DataFrame:
    """Runs of the warehouse job at given times over one stored warehouse, with what each load did.

    A run takes nothing from the one before but the stored warehouse and its load mark.
    """
    root = new_work_folder(spark, "scheduled-warehouse")
    runs = [(load, number) for number, at in enumerate(run_times, 1)
            for load in run_due_loads(spark, common.sources(spark, source_dir), root, at)]
    wh = open_warehouse(spark, root)
    totals = wh.facts().groupBy("load_no").agg(F.sum("line_total").alias("total"))
    versions = lambda spec: read_partitions(spark, f"{root}/{spec.table}", "extract_no", list(wh.loads)).groupBy(
        F.col("extract_no").alias("load_no")).agg(F.count(F.lit(1)).alias(f"{spec.name}_versions"))
    loads = (
        wh.control()
        .join(spark.createDataFrame(runs, "load_no int, run_no int"), "load_no")
        .join(totals, "load_no", "left")
        .join(versions(PRODUCT), "load_no", "left")
        .join(versions(CUSTOMER), "load_no", "left")
    )
    return loads.select(
        "run_no", "load_no",
        F.lag("mark").over(Window.orderBy("load_no")).alias("mark_before"),  # one row a load
        F.col("mark").alias("mark_after"), "loaded_lines", "rejected_lines",
        F.coalesce("total", F.lit(0)).cast("decimal(38,6)").alias("loaded_line_total"),
        *(F.coalesce(f"{spec.name}_versions", F.lit(0)).cast("long").alias(f"{spec.name}_versions") for spec in (PRODUCT, CUSTOMER)),
    )
