"""Shared plumbing of the jobs: sources, the extract schedule and the warehouse.

A job names a source folder; the warehouse built from it lives in the folder that
``spark.starkeep.warehouseDir`` names, or else below the cluster's shared folder, in
one folder per Spark application and source.
Because the cycle is restartable, a second job in the same application finds
the loads already completed and only reads them.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import threading

from pyspark.sql import DataFrame, SparkSession

from starkeep.plans.corrections import correct_sales
from starkeep.plans.layout import Layout
from starkeep.plans.loads import (
    Warehouse,
    build_dimension_history,
    load_versioned_star,
    previous_extract,
    run_warehouse_cycle,
)
from starkeep.sources.storage import shared_folder
from starkeep.sources.tables import Sources
from starkeep.specs import DimensionSpec

# Jobs of one application share a warehouse folder; one builder at a time.
_BUILD = threading.RLock()


def sources(spark: SparkSession, source_dir: str) -> Sources:
    """The source tables of ``source_dir`` with their declared schemas."""
    return Sources(spark, source_dir)


def application_id(spark: SparkSession) -> str:
    """The running application's id (also without direct access to the SparkContext)."""
    try:
        return spark.sparkContext.applicationId
    except Exception:
        return spark.conf.get("spark.app.id", "application")


def schedule(spark: SparkSession, source_dir: str) -> dict[int, dt.datetime]:
    """extract_no -> extracted_at, as the source stands now."""
    return sources(spark, source_dir).schedule()


def warehouse_root(spark: SparkSession, source_dir: str) -> str:
    """The warehouse folder of this source.

    ``spark.starkeep.warehouseDir`` names a lasting place for it, where a new application goes on
    from the last completed load. Without it, the folder is this application's own, below the shared folder.
    """
    digest = hashlib.sha1(os.path.abspath(source_dir).encode()).hexdigest()[:12]
    if lasting := spark.conf.get("spark.starkeep.warehouseDir", None):
        return os.path.join(lasting, f"warehouse-{digest}")
    app = application_id(spark)
    return os.path.join(shared_folder(spark), "starkeep", f"warehouse-{app}-{digest}")


def initial_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse after the initial load only (or more, if later loads already ran)."""
    with _BUILD:
        return load_versioned_star(spark, sources(spark, source_dir), warehouse_root(spark, source_dir))


def warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse after the full cycle (initial load plus every extract)."""
    with _BUILD:
        return run_warehouse_cycle(spark, sources(spark, source_dir), warehouse_root(spark, source_dir))


def corrected_warehouse(spark: SparkSession, source_dir: str) -> Warehouse:
    """The warehouse after the full cycle, with corrections appended for orders revised since."""
    with _BUILD:
        wh = warehouse(spark, source_dir)
        correct_sales(spark, sources(spark, source_dir), wh.layout.root)
        return wh


def dimension_after(spark: SparkSession, source_dir: str, spec: DimensionSpec, extract_no: int) -> DataFrame:
    """The dimension snapshot after applying extracts 0..extract_no."""
    with _BUILD:
        return _history(spark, source_dir, spec, extract_no)


def _history(spark: SparkSession, source_dir: str, spec: DimensionSpec, extract_no: int) -> DataFrame:
    return build_dimension_history(
        spark,
        sources(spark, source_dir),
        Layout(warehouse_root(spark, source_dir)),
        spec,
        extract_no,
        schedule(spark, source_dir),
    )


def extracts(spark: SparkSession, source_dir: str) -> list[int]:
    """Extract numbers in order."""
    return sorted(schedule(spark, source_dir))


def previous(spark: SparkSession, source_dir: str, extract_no: int) -> int | None:
    """The extract before ``extract_no``, None for the first."""
    return previous_extract(schedule(spark, source_dir), extract_no)


def last_extract(spark: SparkSession, source_dir: str) -> int:
    """Number of the latest extract."""
    return max(schedule(spark, source_dir))
