"""Declared schemas of the source tables and readers for them.

Three sources are *extracts*: full copies of a source table taken at fixed
times and told apart by ``extract_no``.  The two order tables are one running
*feed*: ``modified_date`` is when a row reached the feed, so the source as it
stood at time T is the rows with ``modified_date <= T``.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkeep.functions.columns import ts_lit

_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(19, 4)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "product_extract": T.StructType(
        [
            T.StructField("extract_no", T.IntegerType()),
            T.StructField("extracted_at", _TS),
            T.StructField("product_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("product_number", T.StringType()),
            T.StructField("color", T.StringType()),
            T.StructField("list_price", _MONEY),
            T.StructField("sell_start_date", _TS),
            T.StructField("sell_end_date", _TS),
            T.StructField("modified_date", _TS),
        ]
    ),
    "person_extract": T.StructType(
        [
            T.StructField("extract_no", T.IntegerType()),
            T.StructField("extracted_at", _TS),
            T.StructField("business_entity_id", T.LongType()),
            T.StructField("person_type", T.StringType()),
            T.StructField("title", T.StringType()),
            T.StructField("first_name", T.StringType()),
            T.StructField("middle_name", T.StringType()),
            T.StructField("last_name", T.StringType()),
            T.StructField("suffix", T.StringType()),
            T.StructField("email_promotion", T.IntegerType()),
            T.StructField("modified_date", _TS),
        ]
    ),
    "customer_extract": T.StructType(
        [
            T.StructField("extract_no", T.IntegerType()),
            T.StructField("extracted_at", _TS),
            T.StructField("customer_id", T.LongType()),
            T.StructField("person_id", T.LongType()),
            T.StructField("store_id", T.LongType()),
            T.StructField("territory_id", T.IntegerType()),
            T.StructField("account_number", T.StringType()),
            T.StructField("modified_date", _TS),
        ]
    ),
    "order_header": T.StructType(
        [
            T.StructField("sales_order_id", T.LongType()),
            T.StructField("revision_number", T.IntegerType()),
            T.StructField("order_date", _TS),
            T.StructField("due_date", _TS),
            T.StructField("ship_date", _TS),
            T.StructField("status", T.IntegerType()),
            T.StructField("online_order_flag", T.BooleanType()),
            T.StructField("purchase_order_number", T.StringType()),
            T.StructField("customer_id", T.LongType()),
            T.StructField("territory_id", T.IntegerType()),
            T.StructField("sub_total", _MONEY),
            T.StructField("tax_amt", _MONEY),
            T.StructField("freight", _MONEY),
            T.StructField("total_due", _MONEY),
            T.StructField("comment", T.StringType()),
            T.StructField("modified_date", _TS),
        ]
    ),
    "order_detail": T.StructType(
        [
            T.StructField("sales_order_id", T.LongType()),
            T.StructField("sales_order_detail_id", T.LongType()),
            T.StructField("carrier_tracking_number", T.StringType()),
            T.StructField("order_qty", T.IntegerType()),
            T.StructField("product_id", T.LongType()),
            T.StructField("special_offer_id", T.IntegerType()),
            T.StructField("unit_price", _MONEY),
            T.StructField("unit_price_discount", _MONEY),
            T.StructField("line_total", T.DecimalType(38, 6)),
            T.StructField("modified_date", _TS),
        ]
    ),
}

EXTRACT_TABLES = ("product_extract", "person_extract", "customer_extract")


class Sources:
    """The five source tables of one source folder, read with their declared schemas."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    @property
    def product(self) -> DataFrame:
        return self.table("product_extract")

    @property
    def person(self) -> DataFrame:
        return self.table("person_extract")

    @property
    def customer(self) -> DataFrame:
        return self.table("customer_extract")

    @property
    def header(self) -> DataFrame:
        return self.table("order_header")

    @property
    def detail(self) -> DataFrame:
        return self.table("order_detail")

    def schedule(self) -> dict[int, dt.datetime]:
        """extract_no -> extracted_at, read from the extract tables.

        The result has one entry per extract, so it is tiny and safe to collect.
        """
        parts = [
            self.table(t).select("extract_no", "extracted_at") for t in EXTRACT_TABLES
        ]
        union = parts[0].unionByName(parts[1]).unionByName(parts[2])
        rows = union.groupBy("extract_no").agg(F.min("extracted_at").alias("at")).collect()
        return {int(r["extract_no"]): r["at"] for r in rows}


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table with its declared schema (no inference)."""
    path = os.path.join(source_dir, f"{name}.parquet")
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path)


def extract_rows(df: DataFrame, extract_no: int) -> DataFrame:
    """Rows of one extract; the filter is pushed into the Parquet scan."""
    return df.filter(F.col("extract_no") == F.lit(extract_no))


def arrived_by(df: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    """Feed rows that had arrived at ``as_of`` (all rows when ``as_of`` is None)."""
    if as_of is None:
        return df
    return df.filter(F.col("modified_date") <= ts_lit(as_of))


def orders_as_of(
    header: DataFrame,
    as_of: dt.datetime | None = None,
    cols: Iterable[str] = ("customer_id", "order_date", "online_order_flag"),
) -> DataFrame:
    """One row per order: its highest revision that had arrived at ``as_of``.

    Repeated deliveries of a revision are identical, so any copy of the highest
    revision serves.  The aggregate runs partially before the shuffle, and columns
    taken one by one let it hash rather than sort.
    """
    latest = [F.max_by(c, "revision_number").alias(c) for c in cols]
    return arrived_by(header, as_of).groupBy("sales_order_id").agg(*latest)


def online(df: DataFrame) -> Column:
    """Online orders only; a NULL flag is not online."""
    return F.coalesce(F.col("online_order_flag"), F.lit(False))


def stream_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A source table read as a stream, from every file or folder ``<name>*.parquet`` in ``source_dir``.

    All files that are there when a micro-batch starts are read in it, so an extract that
    is delivered in several files arrives whole.  A missing table is an error.
    """
    path = os.path.join(source_dir, f"{name}*.parquet")
    schema = spark.read.schema(SOURCE_SCHEMAS[name]).parquet(path).schema
    return spark.readStream.schema(schema).parquet(path)
