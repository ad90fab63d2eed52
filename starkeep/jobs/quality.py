"""Data-quality jobs over the raw sources and over the finished dimensions."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.jobs import common
from starkeep.operators.checks import (
    check_foreign_key,
    check_history,
    check_not_null as nulls_in,
    check_primary_key,
    check_string_length,
    missing_references,
)
from starkeep.operators.joins import join_small
from starkeep.sources.storage import new_work_folder, read_table, write_table
from starkeep.specs import CUSTOMER, PRODUCT

# Per source table: its own row key, whether extract_no / revision_number
# belong to the reported key, the columns that must not be NULL and the text
# width limits of the warehouse columns they feed.
SOURCE_RULES = {
    "product_extract": dict(
        key="product_id", extract=True, revision=False,
        required=["product_id"], limits={"name": 50},
    ),
    "person_extract": dict(
        key="business_entity_id", extract=True, revision=False,
        required=["business_entity_id", "first_name", "last_name"],
        limits={"title": 10, "first_name": 50, "middle_name": 50, "last_name": 50},
    ),
    "customer_extract": dict(
        key="customer_id", extract=True, revision=False, required=["customer_id"], limits={},
    ),
    "order_header": dict(
        key="sales_order_id", extract=False, revision=True,
        required=["sales_order_id", "customer_id", "order_date"], limits={},
    ),
    "order_detail": dict(
        key="sales_order_detail_id", extract=False, revision=False,
        required=["sales_order_id", "sales_order_detail_id", "order_qty", "product_id"], limits={},
    ),
}

REPORT_KEY = ["table_name", "extract_no", "row_key", "revision_number"]


def _row_key(df: DataFrame, table: str) -> list:
    rule = SOURCE_RULES[table]
    return [
        F.lit(table).alias("table_name"),
        (F.col("extract_no") if rule["extract"] else F.lit(None)).cast("int").alias("extract_no"),
        F.col(rule["key"]).cast("long").alias("row_key"),
        (F.col("revision_number") if rule["revision"] else F.lit(None)).cast("int").alias("revision_number"),
    ]


def validate_source_extracts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every (row, column, rule) of the sources that breaks a warehouse column rule.

    Rules are ``null`` for a required column and ``too_long`` for text wider
    than the warehouse column it feeds.  The offending rows are also written
    whole to a quarantine table.
    """
    src = common.sources(spark, source_dir)
    quarantine = new_work_folder(spark, "quarantine")
    parts = []
    for table, rule in SOURCE_RULES.items():
        df = src.table(table)
        ids = _row_key(df, table)
        checks = [F.when(F.col(c).isNull(), F.struct(F.lit(c).alias("column_name"), F.lit("null").alias("rule")))
                  for c in rule["required"]]
        checks += [
            F.when(F.length(F.rtrim(c)) > n, F.struct(F.lit(c).alias("column_name"), F.lit("too_long").alias("rule")))
            for c, n in rule["limits"].items()
        ]
        flagged = df.withColumn("_problems", F.filter(F.array(*checks), lambda x: x.isNotNull()))
        # A plain filter on the columns reaches the scan, where no text limit stands in the way.
        broken = [F.col(c).isNull() for c in rule["required"]] + [F.length(F.rtrim(c)) > n for c, n in rule["limits"].items()]
        bad = flagged.filter(reduce(Column.__or__, broken))
        write_table(bad.drop("_problems"), os.path.join(quarantine, table))
        parts.append(
            read_table(spark, os.path.join(quarantine, table))
            .select(*ids, F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("_p"))
            .select(*REPORT_KEY, "_p.column_name", "_p.rule")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def check_primary_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared source keys held by more than one row, identical repeats included."""
    src = common.sources(spark, source_dir)
    parts = []
    for table, rule in SOURCE_RULES.items():
        keys = (["extract_no"] if rule["extract"] else []) + [rule["key"]]
        repeated = check_primary_key(src.table(table), keys)
        parts.append(repeated.select(
            F.lit(table).alias("table_name"),
            (F.col("extract_no") if rule["extract"] else F.lit(None)).cast("int").alias("extract_no"),
            F.col(rule["key"]).cast("long").alias("key_value"),
            F.col("rows").cast("long"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """References between the source tables that point to no row, with referring row counts."""
    src = common.sources(spark, source_dir)

    def report(lost: DataFrame, table: str, column: str) -> DataFrame:
        return lost.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                           F.col(column).cast("long").alias("key_value"), "rows")

    detail, header = src.detail, src.header
    parts = [
        report(missing_references(detail, "sales_order_id", header, "sales_order_id"), "order_detail", "sales_order_id"),
        report(missing_references(detail, "product_id", src.product, "product_id"), "order_detail", "product_id"),
        report(missing_references(header, "customer_id", src.customer, "customer_id"), "order_header", "customer_id"),
    ]
    people = src.person.select(F.col("extract_no").alias("_pe"), F.col("business_entity_id").alias("_pb")).distinct()
    customers = src.customer.filter(F.col("person_id").isNotNull())
    lonely = customers.join(
        people, (F.col("extract_no") == F.col("_pe")) & (F.col("person_id") == F.col("_pb")), "left_anti")
    lonely = lonely.groupBy("person_id").agg(F.count(F.lit(1)).alias("rows"))
    parts.append(report(lonely, "customer_extract", "person_id"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_repeated_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows the raw feeds deliver more than once, with their number of copies.

    One copy of each repeated row goes to a quarantine table.
    """
    src = common.sources(spark, source_dir)
    quarantine = new_work_folder(spark, "repeated")
    parts = []
    for table in ("product_extract", "order_header", "order_detail"):
        df = src.table(table)
        # Only rows whose hash repeats are grouped whole, so long texts of the others stay where they are.
        hashed = df.withColumn("_hash", F.xxhash64(*df.columns))
        again = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select("_hash")
        repeated = (
            join_small(hashed, again, "_hash", "left_semi")
            .groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
        )
        write_table(repeated, os.path.join(quarantine, table))
        parts.append(read_table(spark, os.path.join(quarantine, table)).select(
            *_row_key(df, table), F.col("copies").cast("long")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_order_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order lines whose order or product exists nowhere in the sources."""
    src = common.sources(spark, source_dir)
    lines = src.detail.select("sales_order_detail_id", "sales_order_id", "product_id").distinct()
    no_order = check_foreign_key(lines, "sales_order_id", src.header, "sales_order_id").select(
        "sales_order_detail_id", F.lit("no_order").alias("problem"))
    no_product = check_foreign_key(lines, "product_id", src.product, "product_id").select(
        "sales_order_detail_id", F.lit("no_product").alias("problem"))
    return no_order.unionByName(no_product).distinct()


def order_revision_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders delivered in more than one revision, with status and time of the first and last."""
    src = common.sources(spark, source_dir)
    rev = F.struct("revision_number", "status", "modified_date")
    g = src.header.groupBy("sales_order_id").agg(F.min(rev).alias("_first"), F.max(rev).alias("_last"))
    return g.filter(F.col("_first.revision_number") != F.col("_last.revision_number")).select(
        "sales_order_id",
        F.col("_first.revision_number").alias("first_revision"),
        F.col("_last.revision_number").alias("last_revision"),
        F.col("_first.status").alias("first_status"),
        F.col("_last.status").alias("last_status"),
        F.col("_first.modified_date").alias("first_modified"),
        F.col("_last.modified_date").alias("last_modified"),
    )


def _final_dimensions(spark: SparkSession, source_dir: str):
    wh = common.warehouse(spark, source_dir)
    return [("d_customer", CUSTOMER, wh.dimension(CUSTOMER)), ("d_product", PRODUCT, wh.dimension(PRODUCT))]


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension versions holding NULL in a column the warehouse requires."""
    parts = []
    for table, spec, dim in _final_dimensions(spark, source_dir):
        found = nulls_in(dim, [*spec.tracked, "valid_from", "valid_to"], [spec.business_key, "valid_from"])
        parts.append(found.select(F.lit(table).alias("table_name"),
                                  F.col(spec.business_key).alias("business_key"), "valid_from", "column_name"))
    return parts[0].unionByName(parts[1])


def check_string_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dimension text values wider than the declared columns, with their length."""
    parts = []
    for table, spec, dim in _final_dimensions(spark, source_dir):
        found = check_string_length(dim, spec.text_limits, [spec.business_key, "valid_from"])
        parts.append(found.select(F.lit(table).alias("table_name"),
                                  F.col(spec.business_key).alias("business_key"),
                                  "valid_from", "column_name", "length"))
    return parts[0].unionByName(parts[1])


def check_dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Members of either dimension breaking a type-2 history law."""
    parts = []
    for table, spec, dim in _final_dimensions(spark, source_dir):
        parts.append(check_history(dim, spec).select(
            F.lit(table).alias("table_name"), F.col(spec.business_key).alias("business_key"), "problem"))
    return parts[0].unionByName(parts[1])
