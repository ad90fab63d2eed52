"""Where warehouse tables live and how they are written and read back.

Tables are Parquet folders.  A folder is never overwritten while it is being
read: every dimension snapshot, fact partition and staging batch goes to its own
path, and a retry of the same step overwrites only that path.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate data: ``spark.checkpoint.dir``.

    Every executor must be able to read what another one wrote there, so a
    machine-local temporary folder is never used instead.
    """
    folder = None
    try:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        folder = None
    if not folder:
        try:
            folder = spark.sparkContext.getCheckpointDir()
        except Exception:
            folder = None
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares"
        )
    return folder


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder below the shared folder."""
    return os.path.join(shared_folder(spark), "starkeep", f"{purpose}-{uuid.uuid4().hex[:12]}")


def write_table(df: DataFrame, path: str) -> None:
    """Replace the table at ``path`` with ``df``."""
    df.write.mode("overwrite").parquet(path)


def append_table(df: DataFrame, path: str) -> None:
    df.write.mode("append").parquet(path)


def read_table(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    try:
        spark.read.text(os.path.join(path, "_SUCCESS"))
        return True
    except AnalysisException:
        return False


def try_read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when no write to it has finished."""
    if not is_committed(spark, path):
        return None
    return spark.read.parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, cutting its lineage.

    Used where later steps must see exactly the same rows (for example after a
    sampled range partitioning) and where a lost executor must not force a
    recomputation from the sources.
    """
    write_table(df, path)
    return df.sparkSession.read.parquet(path)


def stage_rows(df: DataFrame, path: str) -> DataFrame:
    """Store a batch in a staging table, replacing the previous batch."""
    return materialize(df, path)


def empty_frame(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Shape rows to a declared table: its columns, by name and in its order, cast to its types.

    Declared columns the frame lacks become NULL; extra columns are dropped.
    """
    cols = [
        (F.col(f.name) if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ]
    return df.select(*cols)


def publish_rows(df: DataFrame, path: str, violations: DataFrame, mode: str = "overwrite") -> tuple[bool, int]:
    """Write ``df`` to ``path`` only if ``violations`` (its rule-breaking rows) is empty.

    Returns (published, number of rule-breaking rows).  With ``mode="overwrite"``
    the path is the batch's own partition, so a retry replaces a failed attempt;
    ``mode="append"`` adds to a shared table folder.
    """
    failing = violations.count()
    if failing:
        return False, failing
    df.write.mode(mode).parquet(path)
    return True, 0
