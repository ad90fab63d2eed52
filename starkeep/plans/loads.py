"""End-to-end loads of the versioned sales star.

``run_warehouse_cycle`` runs the initial load from extract 0 and then, for
each later extract, refreshes the product and customer dimensions and appends
the sales that arrived since the load mark.  Each load ends with its control
row; a restarted cycle skips loads that have one and redoes a partly written
load whole, so the result equals an uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.constants import CALENDAR_END, CALENDAR_START
from starkeep.functions.columns import date_lit
from starkeep.operators.calendar import date_dimension
from starkeep.operators.changes import classify_members
from starkeep.operators.extract import (
    cleanse_customers,
    cleanse_products,
    extract_customers,
    extract_sales,
    one_row_per_key,
)
from starkeep.operators.history import apply_changes
from starkeep.operators.joins import fits_broadcast, join_small, partitions_if_large
from starkeep.operators.keys import assign_surrogate_keys, lookup_date_key, lookup_key
from starkeep.plans.layout import Layout, completed_loads, last_sales_id, read_partitions, write_control_row
from starkeep.sources.storage import (
    append_table,
    conform_schema,
    empty_frame,
    is_committed,
    materialize,
    publish_rows,
    read_table,
    try_read_table,
    write_table,
)
from starkeep.sources.tables import Sources, extract_rows
from starkeep.specs import CUSTOMER, FACT_REQUIRED, FACT_SCHEMA, PRODUCT, DimensionSpec

SALES_COLS = ("sales_order_detail_id", "customer_id", "product_id", "order_date", "quantity", "line_total")
REJECT_COLS = ("sales_order_detail_id", "customer_id", "product_id", "order_date", "reason")


class UnresolvedSalesError(RuntimeError):
    """Raised when a batch has lines without dimension keys and rejects are not allowed."""


# --------------------------------------------------------------------------- sources


def product_source(sources: Sources, extract_no: int) -> DataFrame:
    """Cleansed product rows of one extract, one per product_id."""
    rows = extract_rows(sources.product, extract_no).select(*PRODUCT.source_columns)
    return cleanse_products(one_row_per_key(rows, "product_id", "product_extract"))


def customer_source(sources: Sources, extract_no: int) -> DataFrame:
    """Cleansed customer rows (account joined to person) of one extract, one per customer_id."""
    rows = extract_customers(sources.customer, sources.person, extract_no)
    return cleanse_customers(one_row_per_key(rows, "customer_id", "customer_extract"))


def customer_accounts(sources: Sources, extract_no: int) -> DataFrame:
    """Customer ids present in one extract, with or without a person."""
    return extract_rows(sources.customer, extract_no).select("customer_id")


def dimension_inputs(sources: Sources, spec: DimensionSpec, extract_no: int) -> tuple[DataFrame, DataFrame | None]:
    if spec.name == "product":
        return product_source(sources, extract_no), None
    return customer_source(sources, extract_no), customer_accounts(sources, extract_no)


def sales_candidates(
    sources: Sources, extract_no: int, as_of: dt.datetime, last_mark: dt.datetime | None
) -> DataFrame:
    """Online lines of load ``extract_no``: orders dated in (last_mark, as_of] as seen at as_of,
    whose customer and product are in that extract."""
    return extract_sales(
        sources.header,
        sources.detail,
        customer_accounts(sources, extract_no),
        extract_rows(sources.product, extract_no).select("product_id"),
        as_of=as_of,
        after=last_mark,
        until=as_of,
    )


# --------------------------------------------------------------------------- dimensions


def refresh_dimension(
    spark: SparkSession,
    layout: Layout,
    spec: DimensionSpec,
    extract_no: int,
    source: DataFrame,
    present_keys: DataFrame | None,
    as_of: dt.datetime,
    previous_extract: int | None,
) -> DataFrame:
    """Apply one extract to the snapshot of the previous one and write snapshot ``extract_no``.

    The first extract (``previous_extract`` None) is applied to an empty
    dimension, so every member is new.  Rerunning the same extract rewrites
    the same snapshot.
    """
    if previous_extract is None:
        previous = empty_frame(spark, spec.schema)
    else:
        previous = read_table(spark, layout.dimension(spec, previous_extract))
    classified = classify_members(previous, source, spec, as_of, present_keys)
    classified = materialize(classified, layout.changes(spec, extract_no))
    work = layout.work(f"{spec.table}-{extract_no}")
    nxt = apply_changes(previous, classified, spec, as_of, work)
    write_table(conform_schema(nxt, spec.schema), layout.dimension(spec, extract_no))
    return read_table(spark, layout.dimension(spec, extract_no))


def build_dimension_history(
    spark: SparkSession,
    sources: Sources,
    layout: Layout,
    spec: DimensionSpec,
    upto: int,
    schedule: dict[int, dt.datetime],
) -> DataFrame:
    """Snapshots of one dimension for every extract up to ``upto``, each written once; returns the last."""
    out, previous = None, None
    for k in sorted(e for e in schedule if e <= upto):
        existing = try_read_table(spark, layout.dimension(spec, k))
        if existing is None or try_read_table(spark, layout.changes(spec, k)) is None:
            source, present = dimension_inputs(sources, spec, k)
            existing = refresh_dimension(spark, layout, spec, k, source, present, schedule[k], previous)
        out, previous = existing, k
    return out


def previous_extract(schedule: dict[int, dt.datetime], extract_no: int) -> int | None:
    """The extract before ``extract_no`` in the schedule, None for the first."""
    earlier = [e for e in schedule if e < extract_no]
    return max(earlier) if earlier else None


def ensure_calendar(spark: SparkSession, layout: Layout, start: dt.date, end: dt.date) -> DataFrame:
    """The stored calendar.  If it ends before ``end``, the missing days are added; stored days keep their keys."""
    existing = try_read_table(spark, layout.calendar)
    if existing is None:
        write_table(date_dimension(spark, start, end), layout.calendar)
        return read_table(spark, layout.calendar)
    first, last = existing.agg(F.min("date"), F.max("date")).first()
    if last is not None and last < end:
        append_table(date_dimension(spark, first, end).filter(F.col("date") > date_lit(last)), layout.calendar)
        return read_table(spark, layout.calendar)
    return existing


# --------------------------------------------------------------------------- facts


def resolve_sales_keys(
    candidates: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    current_only: bool,
    small: dict[str, bool] | None = None,
) -> DataFrame:
    """Add customer, product and date keys and the first reason a line cannot be keyed.

    ``candidates`` should be stored rows: with large dimensions they are read more than once.
    ``small`` holds size checks already made: dimension name -> fits a broadcast.
    """
    small = small or {}
    keyed = lookup_key(candidates, customers, ("customer_id", "customer_id"), CUSTOMER.key,
                       "customer_key", current_only=current_only, small_enough=small.get("customer"),
                       keys_from=candidates)
    keyed = lookup_key(keyed, products, ("product_id", "product_id"), PRODUCT.key,
                       "product_key", current_only=current_only, small_enough=small.get("product"),
                       keys_from=candidates)
    keyed = lookup_date_key(keyed, calendar)
    reason = (
        F.when(F.col("customer_key").isNull(), F.lit("customer"))
        .when(F.col("product_key").isNull(), F.lit("product"))
        .when(F.col("date_id").isNull(), F.lit("date"))
    )
    return keyed.withColumn("reason", reason)


def fact_violations(facts: DataFrame, customers: DataFrame, products: DataFrame,
                    calendar: DataFrame, existing_max_id: int = 0) -> DataFrame:
    """Batch rows that break the fact table's rules, each once.

    Rules: no NULL key or measure, every key names a dimension row, sales_id
    unique and above the ids already published.  Distinct keys are looked up and ids
    counted alone; the rows are joined to unknown keys and repeated ids only if there are any.
    """
    flagged, broken = facts, F.lit(False)
    ids, partitions = facts.select("sales_id"), partitions_if_large(facts)
    if partitions:
        ids = ids.repartition(partitions, "sales_id")
    suspects = {"sales_id": ids.groupBy("sales_id").count().filter("count > 1")}
    # Members grow with the tables, so their keys are merged and never broadcast; the calendar's days are few.
    for fk, dim, key, join in (
        ("customer_key", customers, CUSTOMER.key, "merge"),
        ("product_key", products, PRODUCT.key, "merge"),
        ("date_id", calendar, "dimension_date_id", "broadcast"),
    ):
        used = facts.select(fk).filter(F.col(fk).isNotNull()).distinct()
        suspects[fk] = used.join(dim.select(F.col(key).alias(fk)).hint(join), fk, "left_anti")
    for c, found in suspects.items():
        if not found.isEmpty():
            found = found.select(F.col(c).alias(f"_bad_{c}"))
            flagged = join_small(flagged, found, c, "left", small_key=f"_bad_{c}", keys_from=facts)
            broken = broken | F.col(f"_bad_{c}").isNotNull()
    for c in FACT_REQUIRED:
        broken = broken | F.col(c).isNull()
    broken = broken | (F.col("sales_id") <= F.lit(existing_max_id))
    return flagged.filter(broken).select(*facts.columns)


@dataclass
class LoadResult:
    load_no: int
    loaded: int
    rejected: int
    max_sales_id: int
    published: bool = True
    failing_rows: int = 0


def load_sales(
    spark: SparkSession,
    layout: Layout,
    load_no: int,
    candidates: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    calendar: DataFrame,
    current_only: bool,
    start_after: int,
    on_unresolved: str = "reject",
) -> LoadResult:
    """Stage one batch, key it, check it and append it as fact partition ``load_no``.

    With ``on_unresolved="reject"`` lines without a key go to the reject side
    table; with ``"error"`` any such line fails the load before anything is
    written to the fact table.
    """
    # The staging table holds the batch with business and surrogate keys side by side.
    small = {"customer": fits_broadcast(customers), "product": fits_broadcast(products)}
    if not all(small.values()):
        candidates = materialize(candidates, layout.work(f"unkeyed-{load_no}"))
    resolved = materialize(
        resolve_sales_keys(candidates, customers, products, calendar, current_only, small), layout.stage
    )
    rejects = resolved.filter(F.col("reason").isNotNull()).select(*REJECT_COLS)
    good = resolved.filter(F.col("reason").isNull())
    n_rejected = rejects.count()
    if n_rejected and on_unresolved == "error":
        raise UnresolvedSalesError(f"load {load_no}: {n_rejected} lines without dimension keys")
    write_table(rejects, layout.rejects(load_no))

    keyed = assign_surrogate_keys(
        good, "sales_id", ["sales_order_detail_id"], layout.work(f"facts-{load_no}"), start_after=start_after,
        num_partitions=partitions_if_large(good),
    ).select(*FACT_SCHEMA.names)
    violations = fact_violations(keyed, customers, products, calendar, start_after)
    published, failing = publish_rows(conform_schema(keyed, FACT_SCHEMA), layout.facts(load_no), violations)
    if not published:
        raise UnresolvedSalesError(f"load {load_no}: {failing} fact rows break the table rules")
    written = read_table(spark, layout.facts(load_no))
    stats = written.agg(F.count(F.lit(1)).alias("n"), F.max("sales_id").alias("m")).first()
    n_loaded = int(stats["n"])
    max_id = int(stats["m"]) if stats["m"] is not None else start_after
    return LoadResult(load_no, n_loaded, n_rejected, max_id)


def with_pending_sales(spark: SparkSession, layout: Layout, load_no: int, previous_load: int, candidates: DataFrame) -> DataFrame:
    """The candidates of a load and the lines that earlier loads couldn't key, each line once.

    A waiting line that is a candidate again takes the candidate's values. Lines that are loaded already are left
    out; they are found by a scan of the facts' line ids.
    """
    fresh = materialize(candidates, layout.work(f"candidates-{load_no}"))
    pending = read_table(spark, layout.pending(previous_load))
    pending = join_small(pending, fresh.select("sales_order_detail_id"), "sales_order_detail_id", "left_anti")
    due = fresh.unionByName(pending.select(*fresh.columns))
    loads = [k for k in completed_loads(spark, layout) if k <= previous_load]
    facts = read_partitions(spark, f"{layout.root}/f_sales", "load_no", loads).select("sales_order_detail_id")
    few = fits_broadcast(due)
    if few:
        facts = join_small(facts, due.select("sales_order_detail_id"), "sales_order_detail_id", "left_semi", small_enough=few)
    return join_small(due, facts, "sales_order_detail_id", "left_anti", small_enough=few, keys_from=fresh)


# --------------------------------------------------------------------------- the cycle


@dataclass
class Warehouse:
    """Handle on a written warehouse: the tables of its completed loads."""

    spark: SparkSession
    layout: Layout
    loads: dict[int, dict]

    @property
    def last_load(self) -> int:
        return max(self.loads)

    def dimension(self, spec: DimensionSpec, extract_no: int | None = None) -> DataFrame:
        k = self.last_load if extract_no is None else extract_no
        return read_table(self.spark, self.layout.dimension(spec, k))

    def changes(self, spec: DimensionSpec, extract_no: int) -> DataFrame:
        return read_table(self.spark, self.layout.changes(spec, extract_no))

    def calendar(self) -> DataFrame:
        return read_table(self.spark, self.layout.calendar)

    def facts(self) -> DataFrame:
        return read_partitions(self.spark, f"{self.layout.root}/f_sales", "load_no", list(self.loads))

    def rejects(self) -> DataFrame:
        return read_partitions(self.spark, f"{self.layout.root}/f_sales_rejects", "load_no", list(self.loads))

    def control(self) -> DataFrame:
        return read_partitions(self.spark, f"{self.layout.root}/load_control", "load_no", list(self.loads))


StepHook = Callable[[int, str], None]


def refresh_product_dimension(spark: SparkSession, sources: Sources, root: str, extract_no: int,
                              as_of: dt.datetime, previous: int | None) -> DataFrame:
    """Apply product extract ``extract_no`` to the snapshot of extract ``previous`` and write the next one."""
    source, present = dimension_inputs(sources, PRODUCT, extract_no)
    return refresh_dimension(spark, Layout(root), PRODUCT, extract_no, source, present, as_of, previous)


def refresh_customer_dimension(spark: SparkSession, sources: Sources, root: str, extract_no: int,
                               as_of: dt.datetime, previous: int | None) -> DataFrame:
    """Apply customer extract ``extract_no`` to the snapshot of extract ``previous`` and write the next one.

    A customer whose account is still in the extract but whose person row is
    missing keeps its versions; only a missing account closes it.
    """
    source, present = dimension_inputs(sources, CUSTOMER, extract_no)
    return refresh_dimension(spark, Layout(root), CUSTOMER, extract_no, source, present, as_of, previous)


def load_sales_increment(
    spark: SparkSession,
    sources: Sources,
    root: str,
    load_no: int,
    as_of: dt.datetime,
    previous_load: int | None,
    calendar_range: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
    on_unresolved: str = "reject",
    on_step: StepHook | None = None,
    retry_rejected: bool = False,
) -> LoadResult:
    """Load ``load_no``: sales after the previous load's mark up to ``as_of``, then its control row.

    The first load (``previous_load`` None) is the initial load (everything
    up to ``as_of``, keys by business key); later loads start at the mark of
    ``previous_load`` and key to the open versions of the dimension snapshots
    of the same extract, which must already be written.  A load that already
    has its control row is not redone.  With ``retry_rejected`` the lines that earlier loads
    rejected are tried again, and those that still have no keys wait for the next load.
    """
    layout = Layout(root)
    done = completed_loads(spark, layout)
    if load_no in done:
        row = done[load_no]
        return LoadResult(load_no, int(row["loaded_lines"]), int(row["rejected_lines"]), int(row["max_sales_id"]))
    previous = None if previous_load is None else done.get(previous_load)
    if previous_load is not None and previous is None:
        raise RuntimeError(f"load {load_no} needs load {previous_load} to be complete")
    candidates = sales_candidates(sources, load_no, as_of, previous["mark"] if previous else None)
    if retry_rejected and previous:
        candidates = with_pending_sales(spark, layout, load_no, previous_load, candidates)
    result = load_sales(
        spark,
        layout,
        load_no,
        candidates,
        read_table(spark, layout.dimension(CUSTOMER, load_no)),
        read_table(spark, layout.dimension(PRODUCT, load_no)),
        ensure_calendar(spark, layout, *calendar_range),
        current_only=previous_load is not None,
        start_after=last_sales_id(spark, layout) if previous else 0,
        on_unresolved=on_unresolved,
    )
    if retry_rejected:
        waiting = read_table(spark, layout.stage).filter(F.col("reason").isNotNull())
        write_table(waiting.select(*SALES_COLS), layout.pending(load_no))
    if on_step:
        on_step(load_no, "facts")
    write_control_row(spark, layout, load_no, as_of, result.loaded, result.rejected, result.max_sales_id)
    if on_step:
        on_step(load_no, "control")
    return result


def run_warehouse_cycle(
    spark: SparkSession,
    sources: Sources,
    root: str,
    calendar_range: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
    last_load: int | None = None,
    on_step: StepHook | None = None,
    on_unresolved: str = "reject",
    retry_rejected: bool = False,
) -> Warehouse:
    """Initial load at extract 0, then refresh both dimensions and load sales per extract.

    Loads that already have a control row are skipped, and so are dimension
    snapshots that are already written: frames read from them stay valid.  An
    interrupted load writes its facts anew.  ``on_step(load_no, step)`` is called after each step.
    """
    schedule = sources.schedule()
    last = max(schedule) if last_load is None else last_load
    done = completed_loads(spark, Layout(root))
    for k in sorted(e for e in schedule if e <= last):
        if k in done:
            continue
        previous = previous_extract(schedule, k)
        layout = Layout(root)
        if not is_committed(spark, layout.dimension(PRODUCT, k)):
            refresh_product_dimension(spark, sources, root, k, schedule[k], previous)
        if on_step:
            on_step(k, "product")
        if not is_committed(spark, layout.dimension(CUSTOMER, k)):
            refresh_customer_dimension(spark, sources, root, k, schedule[k], previous)
        if on_step:
            on_step(k, "customer")
        load_sales_increment(spark, sources, root, k, schedule[k], previous, calendar_range, on_unresolved, on_step,
                             retry_rejected)
    return open_warehouse(spark, root)


def run_due_loads(spark: SparkSession, sources: Sources, root: str, now: dt.datetime) -> list[int]:
    """Apply the extracts taken after the stored load mark and up to ``now``, oldest first; returns their numbers.

    All that a run needs from earlier ones is stored in ``root``, so each run can be a new
    application. A run with nothing due writes nothing.
    """
    marks = [row["mark"] for row in completed_loads(spark, Layout(root)).values()]
    due = sorted(k for k, at in sources.schedule().items() if at <= now and (not marks or at > max(marks)))
    if due:
        run_warehouse_cycle(spark, sources, root, last_load=due[-1])
    return due


def load_versioned_star(spark: SparkSession, sources: Sources, root: str,
                        calendar_range: tuple[dt.date, dt.date] = (CALENDAR_START, CALENDAR_END),
                        on_unresolved: str = "reject") -> Warehouse:
    """Initial load from the first extract: both dimensions, the calendar, facts, rejects, then the mark."""
    first = min(sources.schedule())
    return run_warehouse_cycle(spark, sources, root, calendar_range, last_load=first, on_unresolved=on_unresolved)


def open_warehouse(spark: SparkSession, root: str) -> Warehouse:
    layout = Layout(root)
    return Warehouse(spark, layout, completed_loads(spark, layout))
