"""Dimension jobs: extraction, cleansing, change detection and type-2 history.

"Latest extract" is the highest ``extract_no``; change detection compares it
with the dimension built from all earlier extracts.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starkeep.functions.columns import end_lit, ts_lit
from starkeep.functions.text import nfc
from starkeep.jobs import common
from starkeep.operators.changes import current_versions as open_versions
from starkeep.operators.changes import detect_changed, detect_deleted, detect_new
from starkeep.operators.changes import key_difference as keys_only_in
from starkeep.operators.changes import row_difference as rows_only_in
from starkeep.operators.extract import (
    cleanse_customers,
    extract_customers as customers_with_person,
    extract_products as products_with_validity,
)
from starkeep.operators.history import (
    expire_deleted_members as close_deleted,
    insert_new_members as first_versions,
    version_changed_members as reversion,
)
from starkeep.operators.keys import assign_surrogate_keys as dense_keys
from starkeep.plans.layout import Layout
from starkeep.plans.loads import build_dimension_history, product_source
from starkeep.plans.merge import MergedDimensionTable
from starkeep.sources.storage import new_work_folder, read_table
from starkeep.sources.tables import extract_rows
from starkeep.specs import CUSTOMER, PRODUCT, DimensionSpec

CUSTOMER_NAMES = ["customer_id", "title", "first_name", "middle_name", "last_name"]
PRODUCT_VERSION = ["dimension_product_id", "product_id", "name", "valid_from", "valid_to"]
CUSTOMER_VERSION = ["dimension_customer_id", *CUSTOMER_NAMES, "valid_from", "valid_to"]


def _changes(spark: SparkSession, source_dir: str, spec: DimensionSpec, extract_no: int) -> DataFrame:
    """Members classified when extract ``extract_no`` was applied."""
    common.dimension_after(spark, source_dir, spec, extract_no)
    layout = Layout(common.warehouse_root(spark, source_dir))
    return read_table(spark, layout.changes(spec, extract_no))


def _last(spark, source_dir) -> int:
    return common.last_extract(spark, source_dir)


# --------------------------------------------------------------------------- extraction


def extract_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products of the latest extract with their sell period as validity; NULLs kept."""
    src = common.sources(spark, source_dir)
    return products_with_validity(src.product, _last(spark, source_dir))


def extract_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers of the latest extract that have a person, with the raw name parts."""
    src = common.sources(spark, source_dir)
    return customers_with_person(src.customer, src.person, _last(spark, source_dir))


def fill_text_defaults(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest customers with missing titles and middle names as N/A."""
    return cleanse_customers(extract_customers(spark, source_dir))


def key_difference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product keys in only one of the last two extracts, with the side they are on."""
    src = common.sources(spark, source_dir)
    k = _last(spark, source_dir)
    p = common.previous(spark, source_dir, k)
    before = extract_rows(src.product, p)
    after = extract_rows(src.product, k)
    return keys_only_in(before, after, "product_id").withColumn("side", F.lit(f"only_{p}")).unionByName(
        keys_only_in(after, before, "product_id").withColumn("side", F.lit(f"only_{k}"))
    )


def row_difference(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer name rows of the latest extract that the previous extract lacks."""
    src = common.sources(spark, source_dir)
    k = _last(spark, source_dir)
    return rows_only_in(
        customers_with_person(src.customer, src.person, k),
        customers_with_person(src.customer, src.person, common.previous(spark, source_dir, k)),
    )


# --------------------------------------------------------------------------- change detection


def detect_new_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products of the latest extract that no earlier extract had, with their first validity."""
    c = _changes(spark, source_dir, PRODUCT, _last(spark, source_dir))
    return detect_new(c).select(
        "product_id", "name", F.col("new_valid_from").alias("valid_from"), F.col("new_valid_to").alias("valid_to")
    )


def detect_deleted_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products whose open latest version has no row in the latest extract."""
    c = _changes(spark, source_dir, PRODUCT, _last(spark, source_dir))
    return detect_deleted(c).select("product_id", F.col("old_name").alias("name"))


def detect_changed_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known products whose cleansed name differs exactly from their latest version's."""
    c = _changes(spark, source_dir, PRODUCT, _last(spark, source_dir))
    return detect_changed(c).select(
        "product_id", "old_name", F.col("name").alias("new_name")
    )


def detect_new_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers with a person in the latest extract that the dimension has never seen."""
    c = _changes(spark, source_dir, CUSTOMER, _last(spark, source_dir))
    return detect_new(c).select(*CUSTOMER_NAMES)


def detect_deleted_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customers whose open latest version has no account in the latest extract."""
    c = _changes(spark, source_dir, CUSTOMER, _last(spark, source_dir))
    return detect_deleted(c).select("customer_id")


def detect_changed_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Known customers whose cleansed name parts differ exactly from their latest version's."""
    c = _changes(spark, source_dir, CUSTOMER, _last(spark, source_dir))
    return detect_changed(c).select(*CUSTOMER_NAMES)


def classify_dimension_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every product touched by each refresh after the initial load, with its class."""
    last = _last(spark, source_dir)
    common.dimension_after(spark, source_dir, PRODUCT, last)
    layout = Layout(common.warehouse_root(spark, source_dir))
    parts = [
        read_table(spark, layout.changes(PRODUCT, k)).select(
            F.lit(k).cast("int").alias("extract_no"), "product_id", "change_class"
        )
        for k in common.extracts(spark, source_dir)[1:]
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dimension_change_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per dimension and extract: members per change class, rows and open rows afterwards."""
    last = _last(spark, source_dir)
    layout = Layout(common.warehouse_root(spark, source_dir))
    parts = []
    for spec in (CUSTOMER, PRODUCT):
        common.dimension_after(spark, source_dir, spec, last)
        for k in common.extracts(spark, source_dir):
            tag = [F.lit(spec.name).alias("dimension"), F.lit(k).cast("int").alias("extract_no")]
            parts.append(read_table(spark, layout.changes(spec, k)).select(
                *tag, "change_class", F.lit(None).cast("timestamp_ntz").alias("valid_to")))
            parts.append(read_table(spark, layout.dimension(spec, k)).select(
                *tag, F.lit(None).cast("string").alias("change_class"), "valid_to"))
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    is_version = F.col("change_class").isNull()
    return rows.groupBy("dimension", "extract_no").agg(
        *[
            F.count(F.when(F.col("change_class") == c, 1)).cast("long").alias(f"{c}_members")
            for c in ("new", "deleted", "changed", "returned")
        ],
        F.count(F.when(is_version, 1)).cast("long").alias("rows_after"),
        F.count(F.when(is_version & (F.col("valid_to") == end_lit()), 1)).cast("long").alias("open_rows_after"),
    )


# --------------------------------------------------------------------------- history steps


def _step_inputs(spark: SparkSession, source_dir: str, spec: DimensionSpec):
    last = _last(spark, source_dir)
    dim = common.dimension_after(spark, source_dir, spec, common.previous(spark, source_dir, last))
    classified = _changes(spark, source_dir, spec, last)
    return dim, classified, common.schedule(spark, source_dir)[last]


def insert_new_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """First versions that the latest extract adds to the product dimension."""
    dim, classified, as_of = _step_inputs(spark, source_dir, PRODUCT)
    return first_versions(dim, classified, PRODUCT, as_of, new_work_folder(spark, "insert"))


def expire_deleted_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension after closing products missing from the latest extract."""
    dim, classified, as_of = _step_inputs(spark, source_dir, PRODUCT)
    return close_deleted(dim, classified, PRODUCT, as_of)


def version_changed_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension after re-versioning renamed and returned products."""
    dim, classified, as_of = _step_inputs(spark, source_dir, PRODUCT)
    return reversion(dim, classified, PRODUCT, as_of, new_work_folder(spark, "reversion"))


# --------------------------------------------------------------------------- history


def refresh_product_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The product dimension after applying every extract in order."""
    return common.dimension_after(spark, source_dir, PRODUCT, _last(spark, source_dir)).select(*PRODUCT_VERSION)


def refresh_customer_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The customer dimension after applying every extract in order."""
    return common.dimension_after(spark, source_dir, CUSTOMER, _last(spark, source_dir)).select(*CUSTOMER_VERSION)


def refresh_product_dimension_gap_free(spark: SparkSession, source_dir: str) -> DataFrame:
    """Product history with half-open intervals: a closed version ends when its successor starts."""
    spec = PRODUCT.with_close_offset(dt.timedelta(0))
    root = os.path.join(common.warehouse_root(spark, source_dir), "gap_free")
    dim = build_dimension_history(
        spark, common.sources(spark, source_dir), Layout(root), spec,
        _last(spark, source_dir), common.schedule(spark, source_dir),
    )
    return dim.select(*PRODUCT_VERSION)


def current_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The open version of every product."""
    dim = refresh_product_dimension(spark, source_dir)
    return open_versions(dim).select("product_id", "name", "valid_from")


def customer_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every customer's versions, numbered oldest first, with an open flag."""
    dim = refresh_customer_dimension(spark, source_dir)
    w = Window.partitionBy("customer_id").orderBy("valid_from", "dimension_customer_id")
    return dim.select(
        "customer_id",
        F.row_number().over(w).cast("int").alias("version_no"),
        "title", "first_name", "middle_name", "last_name", "valid_from", "valid_to",
        (F.col("valid_to") == end_lit()).alias("is_open"),
    )


def dimension_as_of(spark: SparkSession, source_dir: str,
                    moment: dt.datetime = dt.datetime(2013, 6, 15)) -> DataFrame:
    """The customer versions valid at ``moment`` (both interval ends included)."""
    dim = refresh_customer_dimension(spark, source_dir)
    t = ts_lit(moment)
    return dim.filter((F.col("valid_from") <= t) & (t <= F.col("valid_to"))).select(
        *CUSTOMER_NAMES, "valid_from"
    )


def assign_surrogate_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense product keys ordered by first extract, then product id."""
    src = common.sources(spark, source_dir)
    firsts = src.product.groupBy("product_id").agg(F.min("extract_no").cast("int").alias("first_extract_no"))
    keyed = dense_keys(firsts, "surrogate_key", ["first_extract_no", "product_id"],
                       new_work_folder(spark, "keys"))
    return keyed.select("product_id", "first_extract_no", "surrogate_key")


def merge_product_dimension_table(spark: SparkSession, source_dir: str) -> DataFrame:
    """A stored product dimension merged in place with every extract in order.

    Each merge is applied twice; the second application finds it committed
    and changes nothing.
    """
    src = common.sources(spark, source_dir)
    sched = common.schedule(spark, source_dir)
    table = MergedDimensionTable(spark, os.path.join(new_work_folder(spark, "merge"), PRODUCT.table), PRODUCT)
    for k in sorted(sched):
        for _attempt in range(2):
            table.merge(k, product_source(src, k), sched[k])
    return table.read()


def compact_merged_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """The merged product dimension, compacted before and after its last merge."""
    src = common.sources(spark, source_dir)
    sched = common.schedule(spark, source_dir)
    table = MergedDimensionTable(spark, os.path.join(new_work_folder(spark, "merge"), PRODUCT.table), PRODUCT)
    *earlier, last = sorted(sched)
    for k in earlier:
        table.merge(k, product_source(src, k), sched[k])
    table.compact()
    table.merge(last, product_source(src, last), sched[last])
    table.compact()
    return table.read()


CHANGE_KINDS = ("case_only", "trailing_space_only", "unicode_form_only", "other")


def name_change_kinds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members re-versioned by each refresh, by kind of change.

    A change is ``case_only`` when every changed column differs only in
    letter case, ``trailing_space_only`` when only in trailing spaces,
    ``unicode_form_only`` when the values are equal after Unicode NFC
    normalization, else ``other``.  Shows how many versions come from cosmetic
    edits in the source.  Only changed members are normalized, and the
    normalization runs Arrow-batched.
    """
    parts = []
    for spec in (CUSTOMER, PRODUCT):
        for k in common.extracts(spark, source_dir)[1:]:
            changed = _changes(spark, source_dir, spec, k).filter(F.col("change_class") == "changed")
            tests = {
                "case_only": lambda c: F.lower(c),
                "trailing_space_only": lambda c: F.rtrim(c),
                "unicode_form_only": lambda c: nfc(c),
            }
            kind = F.lit("other")
            for name in reversed(list(tests)):
                same = F.lit(True)
                for col in spec.tracked:
                    old, new = F.col(f"old_{col}"), F.col(col)
                    same = same & (old.eqNullSafe(new) | tests[name](old).eqNullSafe(tests[name](new)))
                kind = F.when(same, F.lit(name)).otherwise(kind)
            parts.append(changed.select(
                F.lit(spec.name).alias("dimension"), F.lit(k).cast("int").alias("extract_no"),
                kind.alias("change_kind")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.groupBy("dimension", "extract_no", "change_kind").agg(
        F.count(F.lit(1)).cast("long").alias("members"))


def product_catalogue_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """The periods in which each product was in the catalogue, one row for each unbroken run of extracts.

    ``gone_by`` is the time of the first extract without the product, null while it is still there.
    """
    times = sorted(common.schedule(spark, source_dir).items())
    extracts = spark.createDataFrame(
        [(at, no, taken, following) for at, ((no, taken), following) in
         enumerate(zip(times, [*(t for _, t in times[1:]), None], strict=True))],
        "place int, extract_no int, taken timestamp_ntz, following timestamp_ntz",
    )
    seen = common.sources(spark, source_dir).product.select("extract_no", "product_id").distinct()
    by_extract = Window.partitionBy("product_id").orderBy("place")
    runs = seen.join(F.broadcast(extracts), "extract_no").withColumn("run", F.col("place") - F.row_number().over(by_extract))
    return runs.groupBy("product_id", "run").agg(
        F.min("extract_no").alias("first_extract"),
        F.max("extract_no").alias("last_extract"),
        F.min("taken").alias("seen_from"),
        F.max_by("following", "place").alias("gone_by"),
    ).drop("run")
