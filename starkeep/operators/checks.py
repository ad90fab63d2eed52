"""Integrity checks that return the offending rows.

Parquet tables enforce neither NOT NULL nor keys, so the warehouse checks its
rules as Spark jobs before it publishes, and reports what breaks them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starkeep.functions.columns import end_lit, text_length
from starkeep.operators.joins import join_small
from starkeep.specs import DimensionSpec


def check_not_null(df: DataFrame, cols: Sequence[str], id_cols: Sequence[str]) -> DataFrame:
    """One row per (row, column) holding NULL in a required column: id columns plus ``column_name``."""
    flagged = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols])
    return (
        df.select(*id_cols, F.explode(F.filter(flagged, lambda x: x.isNotNull())).alias("column_name"))
    )


def check_primary_key(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with ``rows``; NULL keys count as one value."""
    return (
        df.groupBy(*cols).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)
    )


def check_foreign_key(df: DataFrame, fk: str, dim: DataFrame, key: str) -> DataFrame:
    """Rows whose non-NULL ``fk`` names no row of ``dim``.

    Each referring value is looked up once, so a value that many rows hold
    doesn't burden one task; the rows are then joined to the few lost values.
    """
    lost = missing_references(df, fk, dim, key)
    return join_small(df, lost.select(fk), fk, "left_semi")


def missing_references(df: DataFrame, fk: str, dim: DataFrame, key: str) -> DataFrame:
    """Non-NULL values of ``fk`` that name no row of ``dim``, with the number of ``rows`` that hold them."""
    values = df.filter(F.col(fk).isNotNull()).groupBy(fk).agg(F.count(F.lit(1)).alias("rows"))
    keys = dim.select(F.col(key).alias("_fk_target")).distinct()
    return values.join(keys, F.col(fk) == F.col("_fk_target"), "left_anti")


def check_string_length(df: DataFrame, limits: Mapping[str, int], id_cols: Sequence[str]) -> DataFrame:
    """One row per (row, column) whose text is longer than its limit, with that ``length``.

    Length counts Unicode code points after removing trailing spaces.
    """
    over = F.array(
        *[
            F.when(text_length(c) > F.lit(n), F.struct(F.lit(c).alias("column_name"), text_length(c).alias("length")))
            for c, n in limits.items()
        ]
    )
    return df.select(*id_cols, F.explode(F.filter(over, lambda x: x.isNotNull())).alias("_v")).select(
        *id_cols, "_v.column_name", F.col("_v.length").cast("int").alias("length")
    )


def check_history(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Members breaking the type-2 laws: one row per (business key, problem).

    - ``two_open``: more than one version with valid_to = END
    - ``inverted``: a version ending before it starts
    - ``overlap``: two versions whose closed intervals share a moment
    - ``key_repeat``: a surrogate key used by more than one version
    """
    bk, key = spec.business_key, spec.key
    per_member = dim.groupBy(bk).agg(
        F.sum(F.when(F.col("valid_to") == end_lit(), 1).otherwise(0)).alias("_open"),
        F.max(F.when(F.col("valid_to") < F.col("valid_from"), 1).otherwise(0)).alias("_inv"),
    )
    two_open = per_member.filter(F.col("_open") > 1).select(bk, F.lit("two_open").alias("problem"))
    inverted = per_member.filter(F.col("_inv") == 1).select(bk, F.lit("inverted").alias("problem"))

    # Sorted by start, a version overlaps an earlier one when it starts no later
    # than the latest end seen so far.  Inverted intervals hold no moment.
    proper = dim.filter(F.col("valid_to") >= F.col("valid_from"))
    w = Window.partitionBy(bk).orderBy("valid_from", key).rowsBetween(Window.unboundedPreceding, -1)
    overlap = (
        proper.withColumn("_prev_end", F.max("valid_to").over(w))
        .filter(F.col("valid_from") <= F.col("_prev_end"))
        .select(bk, F.lit("overlap").alias("problem"))
    )
    repeated = dim.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > 1)
    key_repeat = dim.join(repeated, key, "left_semi").select(bk, F.lit("key_repeat").alias("problem"))
    return two_open.unionByName(inverted).unionByName(overlap).unionByName(key_repeat).distinct()
