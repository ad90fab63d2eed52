"""Change detection between a source extract and a type-2 dimension.

One full outer join of the source with each member's latest version classifies
every touched member at once, instead of scanning the source once per class:

========  =====================  ===============================================
class     latest version         source row
========  =====================  ===============================================
new       none                   present
changed   any                    present, a tracked value differs (NULL = NULL)
returned  closed                 present, same values, not ended in the source
deleted   open                   key absent from the source
========  =====================  ===============================================

Members that match none of these are unchanged and are not listed.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.functions.columns import any_differs, end_lit, open_validity, stamp_load_time
from starkeep.specs import DimensionSpec

CHANGE_CLASSES = ("new", "changed", "returned", "deleted")


def key_difference(left: DataFrame, right: DataFrame, key: str | list[str]) -> DataFrame:
    """Distinct keys of ``left`` that ``right`` lacks (SQL ``EXCEPT``)."""
    keys = [key] if isinstance(key, str) else list(key)
    return left.select(*keys).subtract(right.select(*keys))


def row_difference(left: DataFrame, *others: DataFrame) -> DataFrame:
    """``left EXCEPT other1 EXCEPT other2 ...``: distinct rows, NULL equal to NULL."""
    out = left
    for other in others:
        out = out.subtract(other.select(*left.columns))
    return out


def latest_versions(dim: DataFrame, spec: DimensionSpec) -> DataFrame:
    """Each member's latest version: greatest valid_from, then greatest key."""
    latest = F.max(F.struct("valid_from", spec.key, "valid_to", *spec.tracked))
    cols = ["valid_from", spec.key, "valid_to", *spec.tracked]
    return (
        dim.groupBy(spec.business_key)
        .agg(latest.alias("_l"))
        .select(spec.business_key, *[F.col(f"_l.{c}").alias(c) for c in cols])
    )


def current_versions(dim: DataFrame) -> DataFrame:
    """Open versions: valid_to is END."""
    return dim.filter(F.col("valid_to") == end_lit())


def classify_members(
    dim: DataFrame,
    source: DataFrame,
    spec: DimensionSpec,
    as_of: dt.datetime,
    present_keys: DataFrame | None = None,
) -> DataFrame:
    """One row per member touched by applying ``source`` to ``dim`` at ``as_of``.

    ``source`` holds cleansed rows, one per business key, with the spec's
    source columns.  ``present_keys`` are the keys that count as still in the
    source for delete detection; by default the keys of ``source``.  A
    customer whose account is present but whose person is missing is in
    ``present_keys`` but not in ``source``: it is neither changed nor deleted.

    Columns: business key, ``change_class``, ``close_key`` (the open latest
    version to close, if any), the new tracked values, the latest version's
    values as ``old_<column>`` and the new version's ``valid_from``/``valid_to``.
    """
    bk = spec.business_key
    latest = latest_versions(dim, spec)
    latest = latest.select(bk, F.struct(*[c for c in latest.columns if c != bk]).alias("_l"))
    # A first version is valid as its source row says; without bounds of its own, from the load time on.
    never = F.lit(None).cast("timestamp_ntz")
    bounds = {"_from": spec.source_valid_from, "_to": spec.source_valid_to}
    source = source.withColumns({name: F.col(column) if column else never for name, column in bounds.items()})
    source = open_validity(source, as_of, *bounds)
    src = source.select(bk, F.struct(*[c for c in spec.source_columns if c != bk], *bounds).alias("_s"))
    joined = latest.join(src, bk, "full_outer")
    if present_keys is not None:
        present = present_keys.select(bk).distinct().withColumn("_present", F.lit(True))
        # Without the hint, Spark takes some million keys for small and sends them through its driver at each refresh.
        joined = joined.join(present.hint("merge"), bk, "left")
        is_present = F.col("_present").isNotNull() | F.col("_s").isNotNull()
    else:
        is_present = F.col("_s").isNotNull()

    has_latest = F.col("_l").isNotNull()
    has_src = F.col("_s").isNotNull()
    latest_open = F.col("_l.valid_to") == end_lit()
    differs = any_differs([F.col(f"_l.{c}") for c in spec.tracked], [F.col(f"_s.{c}") for c in spec.tracked])
    may_return = F.col(f"_s.{spec.ended_by}").isNull() if spec.ended_by else F.lit(True)

    change_class = (
        F.when(~has_latest & has_src, F.lit("new"))
        .when(has_latest & has_src & differs, F.lit("changed"))
        .when(has_latest & has_src & ~latest_open & may_return, F.lit("returned"))
        .when(has_latest & ~is_present & latest_open, F.lit("deleted"))
    )
    classified = joined.withColumn("change_class", change_class).filter(F.col("change_class").isNotNull())
    classified = stamp_load_time(classified, "_load_time", as_of)
    is_new = F.col("change_class") == "new"
    closes = F.col("change_class").isin("changed", "deleted") & latest_open
    return classified.select(
        bk,
        "change_class",
        F.when(closes, F.col(f"_l.{spec.key}")).alias("close_key"),
        *[F.col(f"_s.{c}").alias(c) for c in spec.tracked],
        *[F.col(f"_l.{c}").alias(f"old_{c}") for c in spec.tracked],
        F.when(is_new, F.col("_s._from")).when(has_src, F.col("_load_time")).alias("new_valid_from"),
        F.when(is_new, F.col("_s._to")).when(has_src, end_lit()).alias("new_valid_to"),
    )


def detect_new(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("change_class") == "new")


def detect_deleted(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("change_class") == "deleted")


def detect_changed(classified: DataFrame) -> DataFrame:
    return classified.filter(F.col("change_class") == "changed")
