"""Folder layout of a warehouse and its load-control table.

Every step of a load writes only its own folders, so a retried step simply
overwrites what a failed attempt left behind:

- ``d_product/extract_no=k``, ``d_customer/extract_no=k``: dimension snapshot after extract k
- ``changes/<dimension>/extract_no=k``: members classified by refresh k
- ``d_date``: the calendar
- ``stage_f_sales``: the candidate lines of the latest batch (replaced per batch)
- ``f_sales/load_no=k``: facts appended by load k
- ``f_sales_rejects/load_no=k``: candidate lines load k could not key
- ``f_sales_pending/load_no=k``: lines still waiting to load after load k, kept by loads that retry them
- ``load_control/load_no=k``: written last; a load without it counts as not done
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkeep.sources.storage import write_table
from starkeep.specs import DimensionSpec

CONTROL_SCHEMA = T.StructType(
    [
        T.StructField("load_no", T.IntegerType()),
        T.StructField("mark", T.TimestampNTZType()),
        T.StructField("loaded_lines", T.LongType()),
        T.StructField("rejected_lines", T.LongType()),
        T.StructField("max_sales_id", T.LongType()),
    ]
)


@dataclass(frozen=True)
class Layout:
    root: str

    def dimension(self, spec: DimensionSpec, extract_no: int) -> str:
        return os.path.join(self.root, spec.table, f"extract_no={extract_no}")

    def changes(self, spec: DimensionSpec, extract_no: int) -> str:
        return os.path.join(self.root, "changes", spec.name, f"extract_no={extract_no}")

    @property
    def calendar(self) -> str:
        return os.path.join(self.root, "d_date")

    @property
    def stage(self) -> str:
        return os.path.join(self.root, "stage_f_sales")

    def facts(self, load_no: int) -> str:
        return os.path.join(self.root, "f_sales", f"load_no={load_no}")

    def rejects(self, load_no: int) -> str:
        return os.path.join(self.root, "f_sales_rejects", f"load_no={load_no}")

    def pending(self, load_no: int) -> str:
        return os.path.join(self.root, "f_sales_pending", f"load_no={load_no}")

    def control(self, load_no: int) -> str:
        return os.path.join(self.root, "load_control", f"load_no={load_no}")

    def work(self, name: str) -> str:
        return os.path.join(self.root, "_work", name)


def completed_loads(spark: SparkSession, layout: Layout) -> dict[int, dict]:
    """Control rows of finished loads, by load number (one small row each)."""
    try:
        table = spark.read.parquet(os.path.join(layout.root, "load_control"))
    except AnalysisException:
        return {}
    return {int(r["load_no"]): r.asDict() for r in table.collect()}


def write_control_row(
    spark: SparkSession,
    layout: Layout,
    load_no: int,
    mark: dt.datetime,
    loaded: int,
    rejected: int,
    max_sales_id: int,
) -> None:
    """Record a finished load; this is the last write of every load."""
    row = spark.createDataFrame(
        [(load_no, mark, loaded, rejected, max_sales_id)], CONTROL_SCHEMA
    ).drop("load_no")
    write_table(row.coalesce(1), layout.control(load_no))


def fact_batches(spark: SparkSession, layout: Layout) -> list[str]:
    """Partitions of the fact table that finished loads and correction runs wrote, in the order of their ids."""
    batches = []
    for kind, folder in (("load_no", "load_control"), ("correction_no", "correction_control")):
        try:
            control = spark.read.parquet(os.path.join(layout.root, folder))
        except AnalysisException:
            continue
        batches += [(r["max_sales_id"], kind == "correction_no", r[kind], f"{kind}={r[kind]}") for r in control.collect()]
    return [batch[-1] for batch in sorted(batches)]


def last_sales_id(spark: SparkSession, layout: Layout) -> int:
    """The highest sales id that a finished load or correction run gave out, 0 before the first."""
    highest = 0
    for folder in ("load_control", "correction_control"):
        try:
            found = spark.read.parquet(os.path.join(layout.root, folder)).agg(F.max("max_sales_id")).first()[0]
        except AnalysisException:
            continue
        highest = max(highest, int(found or 0))
    return highest


def read_partitions(spark: SparkSession, base: str, name: str, numbers: list[int]) -> DataFrame | None:
    """Union of ``base/name=k`` partitions for the given k, with ``name`` as a column."""
    if not numbers:
        return None
    paths = [os.path.join(base, f"{name}={k}") for k in sorted(numbers)]
    return spark.read.option("basePath", base).parquet(*paths).withColumn(name, F.col(name).cast("int"))
