"""Surrogate keys: dense assignment and business-key lookups.

``assign_surrogate_keys`` numbers rows 1..n (plus an offset) in a fixed order
without moving all rows into one partition: the rows are range-partitioned and
sorted on the order columns, each row gets its position inside its partition,
the result is written out so the sampled partition boundaries stay fixed, and
the running row counts of the partitions (one small row per partition) give
each partition its starting key.
"""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.constants import BROADCAST_ROW_LIMIT
from starkeep.functions.columns import end_lit
from starkeep.operators.joins import fits_broadcast, join_small, join_splitting_hot_keys
from starkeep.sources.storage import materialize


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def assign_surrogate_keys(
    df: DataFrame,
    key: str,
    order_by: Sequence[str | Column],
    work_path: str,
    start_after: int = 0,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` = start_after + 1, 2, ... following ``order_by``.

    Ties in ``order_by`` get distinct keys in an unspecified order, so give a
    unique order when the keys must be repeatable.  ``work_path`` is a folder in
    the shared storage that holds the numbered rows.
    """
    order = _cols(order_by)
    # Without an explicit count, adaptive execution may merge adjacent ranges
    # of a small input into fewer partitions; the order is kept either way.
    by_range = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ranged = (
        by_range
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
    )
    staged = materialize(ranged, os.path.join(work_path, "ranged"))
    # One row per partition: the number of rows it holds and its first row id.
    stats = sorted(
        staged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("n"), F.min("_row").alias("first"))
        .collect(),
        key=lambda r: r["_part"],
    )
    offsets, running = [], start_after
    for r in stats:
        offsets.append((r["_part"], running + 1 - r["first"]))
        running += r["n"]
    offsets = df.sparkSession.createDataFrame(offsets, "_part int, _offset long")
    return (
        staged.join(F.broadcast(offsets), "_part")
        .withColumn(key, F.col("_offset") + F.col("_row"))
        .drop("_part", "_row", "_offset")
    )


def max_key(df: DataFrame, key: str) -> int:
    """Largest surrogate key in use, 0 for an empty table."""
    value = df.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def lookup_key(
    facts: DataFrame,
    dim: DataFrame,
    on: tuple[str, str],
    key: str,
    out: str,
    attrs: Mapping[str, str] | None = None,
    current_only: bool = False,
    max_rows: int = BROADCAST_ROW_LIMIT,
    small_enough: bool | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Swap a business key for a surrogate key.

    ``on`` is (fact column, dimension column).  No match gives NULL; a business
    key with several candidate versions fails the job instead of multiplying
    facts.  A fact whose ``out`` column is already filled keeps its value.
    With ``current_only`` only open versions (valid_to = END) are candidates,
    that is the version current at load time.  ``attrs`` maps output names to
    dimension columns copied from the matched version.  ``small_enough``
    passes a size check the caller already made on ``dim``, and ``keys_from`` a stored
    table to seek hot business keys in (see ``join_small``).
    """
    fact_col, dim_col = on
    attrs = dict(attrs or {})
    side = dim.filter(F.col("valid_to") == end_lit()) if current_only else dim
    side = side.groupBy(F.col(dim_col).alias("_lk_bk")).agg(
        F.count(F.lit(1)).alias("_lk_n"),
        F.max(
            F.struct(F.col(key).alias(out), *[F.col(src).alias(dst) for dst, src in attrs.items()])
        ).alias("_lk_v"),
    )
    if small_enough is None:
        small_enough = fits_broadcast(dim, max_rows)
    if small_enough:
        joined = facts.join(F.broadcast(side), F.col(fact_col) == F.col("_lk_bk"), "left")
    else:
        joined = join_splitting_hot_keys(facts, side, fact_col, "left", small_key="_lk_bk", keys_from=keys_from)
    guard = F.when(
        F.col("_lk_n") > 1,
        F.raise_error(F.concat(F.lit(f"ambiguous {dim_col} "), F.col("_lk_bk").cast("string"))),
    )
    found = guard.otherwise(F.col(f"_lk_v.{out}"))
    target = F.coalesce(F.col(out), found) if out in facts.columns else found
    return joined.withColumns(
        {out: target, **{dst: F.col(f"_lk_v.{dst}") for dst in attrs}}
    ).drop("_lk_bk", "_lk_n", "_lk_v")


def lookup_current_key(facts: DataFrame, dim: DataFrame, on: tuple[str, str], key: str, out: str,
                       attrs: Mapping[str, str] | None = None, keys_from: DataFrame | None = None) -> DataFrame:
    """``lookup_key`` against the open versions only."""
    return lookup_key(facts, dim, on, key, out, attrs, current_only=True, keys_from=keys_from)


def lookup_date_key(facts: DataFrame, calendar: DataFrame, date_col: str = "order_date",
                    out: str = "date_id") -> DataFrame:
    """Calendar key of the day of ``date_col``, whatever its time of day.

    The calendar has one row per day of a bounded range, so it is broadcast. Days are compared
    as numbers, whose hash table takes a fraction of the memory.
    """
    cal = F.broadcast(calendar.select(F.unix_date("date").cast("long").alias("_cal_day"),
                                      F.col("dimension_date_id").alias("_cal_id")))
    joined = facts.join(cal, F.unix_date(F.to_date(F.col(date_col))).cast("long") == F.col("_cal_day"), "left")
    return joined.withColumn(out, F.col("_cal_id").cast("int")).drop("_cal_day", "_cal_id")


def star_join(facts: DataFrame, dim: DataFrame, fk: str, key: str, how: str = "inner") -> DataFrame:
    """Add dimension attributes to facts through a surrogate key."""
    return facts.join(dim, facts[fk] == dim[key], how)


def rows_with_keys(df: DataFrame, keys: DataFrame, on: str | list[str]) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``keys``, never multiplied (a semi join).

    ``keys`` is broadcast when its counted size allows.
    """
    return join_small(df, keys, on, "left_semi")
