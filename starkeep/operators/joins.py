"""Joins whose small side is broadcast only after its size was counted."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starkeep.constants import BROADCAST_ROW_LIMIT, HOT_KEY_MIN_ROWS, HOT_KEY_SAMPLE, ROWS_PER_PARTITION, SPREAD_MIN_ROWS

#: Keys that the search for hot ones counts at a time.
TRACKED_KEYS = 100_000


def fits_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """Count the rows of ``df`` (stopping just past the limit) and compare them with ``max_rows``."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(
    big: DataFrame,
    small: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
    max_rows: int = BROADCAST_ROW_LIMIT,
    bound: DataFrame | None = None,
    small_enough: bool | None = None,
    small_key: str | None = None,
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``big`` to ``small``, broadcasting ``small`` when its row count is proven small.

    Broadcasting keeps a hot key on the big side (one product on a tenth of all
    order lines, say) from landing in one shuffle partition.  Past the limit the
    join shuffles both sides and adaptive execution splits skewed partitions.
    ``bound`` is a cheaper frame with at least as many rows as ``small`` (the
    input of an aggregate, say); counting it proves the size without running
    the aggregate twice.  A caller that already counted passes ``small_enough``.
    Past the limit, a join on one column name splits off the hottest keys
    (see ``join_splitting_hot_keys``); ``small`` then holds one row per key.
    ``small_key`` names that column in ``small`` if it has another name there.
    The search for hot keys runs ``big``. Where that is costly, ``keys_from`` is a stored table
    in which they are about as frequent, such as the one that the column comes from.
    """
    if small_enough is None:
        small_enough = fits_broadcast(small if bound is None else bound, max_rows)
    if small_enough:
        return big.join(F.broadcast(small), F.col(on) == F.col(small_key) if small_key else on, how)
    if isinstance(on, str):
        return join_splitting_hot_keys(big, small, on, how, small_key, keys_from=keys_from)
    return big.join(small, on, how)


def partitions_for(df: DataFrame, rows: float) -> int:
    """Shuffle partitions for ``rows`` rows: the session's number, or more so that none holds too many rows."""
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / ROWS_PER_PARTITION))


def partitions_if_large(df: DataFrame) -> int | None:
    """Partitions for the rows of a stored ``df``, which are counted; None where Spark's own number serves."""
    rows = df.count()
    return partitions_for(df, rows) if rows >= SPREAD_MIN_ROWS else None


def hot_keys(df: DataFrame, key: str, sample_fraction: float = HOT_KEY_SAMPLE,
             min_rows: int = HOT_KEY_MIN_ROWS) -> list:
    """Values of ``key`` that hold more rows than one shuffle partition should.

    Estimated from a sample in one pass without a shuffle of the rows: a key
    counts as hot when it holds at least ``min_rows`` rows and more than an
    average partition's share, so there are fewer hot keys than shuffle
    partitions.  The estimate only picks a join strategy; it never changes a result.
    """
    return hot_keys_and_rows(df, key, sample_fraction, min_rows)[0]


def hot_keys_and_rows(df: DataFrame, key: str, sample_fraction: float, min_rows: int) -> tuple[list, float]:
    """The ``hot_keys`` of ``df`` and, from the same sample, about how many rows it has."""
    sampled = df.select(F.col(key).alias("k")).sample(fraction=sample_fraction, seed=17)
    found = sampled.agg(F.expr(f"approx_top_k(k, {TRACKED_KEYS // 10}, {TRACKED_KEYS})").alias("top"),
                        F.count("k").alias("n"), F.count(F.lit(1)).alias("rows")).first()
    rows = found.rows / sample_fraction
    limit = max(min_rows * sample_fraction, found.n / partitions_for(df, rows))
    return [r["item"] for r in found.top if r["item"] is not None and r["count"] > limit], rows


def join_splitting_hot_keys(big: DataFrame, small: DataFrame, key: str, how: str = "inner",
                            small_key: str | None = None, sample_fraction: float = HOT_KEY_SAMPLE,
                            min_rows: int = HOT_KEY_MIN_ROWS, keys_from: DataFrame | None = None) -> DataFrame:
    """Shuffle join on ``key``, with the hottest keys of ``big`` split off.

    ``small`` must hold at most one row per key (a de-duplicated key set, the
    latest version per member, one header per order).  Rows of ``big`` with a
    hot key are joined to a broadcast of the few matching ``small`` rows, so a
    key holding a large share of ``big`` never lands in one task; all other
    rows take the ordinary shuffle join.  Hot keys are sought in ``keys_from``, by default ``big``.
    A large ``big`` is dealt to as many partitions as its rows need, so a task's memory doesn't grow with it.
    """
    small_key = small_key or key
    hot, rows = hot_keys_and_rows(big if keys_from is None else keys_from, key, sample_fraction, min_rows)
    cond = key if small_key == key else F.col(key) == F.col(small_key)

    def shuffled(left: DataFrame, right: DataFrame) -> DataFrame:
        if rows >= SPREAD_MIN_ROWS:
            # An aggregate on the right would deal both sides to the session's number, so the right one is dealt too.
            right = right.repartition(partitions_for(big, rows), small_key)
            # Spark runs a semi or anti join ahead of a repartition of its left side.
            if how not in ("left_semi", "left_anti"):
                left = left.repartition(partitions_for(big, rows), key)
        # Without the hint, Spark broadcasts key sets of some 600,000 rows, as it takes them for small.
        return left.join(right.hint("merge"), cond, how)

    if not hot:
        return shuffled(big, small)
    is_hot_big = F.coalesce(F.col(key).isin(hot), F.lit(False))
    is_hot_small = F.coalesce(F.col(small_key).isin(hot), F.lit(False))
    cold = shuffled(big.filter(~is_hot_big), small.filter(~is_hot_small))
    warm = big.filter(is_hot_big).join(F.broadcast(small.filter(is_hot_small)), cond, how)
    return cold.unionByName(warm)
