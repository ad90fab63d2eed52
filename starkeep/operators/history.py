"""Type-2 history: insert first versions, close deleted members, re-version changes.

Each function takes the dimension as it is and returns a new DataFrame; old
versions are never removed and only ever get their ``valid_to`` set when they
are closed.  Closing sets ``valid_to = as_of - close_offset``.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.functions.columns import shift_days, ts_lit, update_where
from starkeep.operators.joins import join_small
from starkeep.operators.keys import assign_surrogate_keys, max_key
from starkeep.specs import DimensionSpec

INSERT_CLASSES = ("new", "changed", "returned")
CLOSE_CLASSES = ("changed", "deleted")


def expire_members(
    dim: DataFrame,
    classified: DataFrame,
    spec: DimensionSpec,
    as_of: dt.datetime,
    classes: Iterable[str] = CLOSE_CLASSES,
) -> DataFrame:
    """Soft delete: the open latest version of each listed member gets ``valid_to`` set.

    No row is added or removed, and earlier versions keep their intervals.
    """
    closes = (
        classified.filter(F.col("change_class").isin(*classes) & F.col("close_key").isNotNull())
        .select(F.col("close_key").alias(spec.key))
        .distinct()
        .withColumn("_close", F.lit(True))
    )
    closed_to = shift_days(ts_lit(as_of), -spec.close_offset.days)
    # Closes are one row per changed or deleted member, far fewer than the
    # versions, so they are broadcast when their counted size allows and the
    # dimension is not shuffled.
    joined = join_small(dim, closes, spec.key, "left")
    return update_where(joined, F.col("_close"), {"valid_to": closed_to}).select(*spec.columns)


def new_version_rows(classified: DataFrame, spec: DimensionSpec,
                     classes: Iterable[str] = INSERT_CLASSES) -> DataFrame:
    """Unkeyed rows for the versions a refresh adds, with their numbering order."""
    return classified.filter(F.col("change_class").isin(*classes)).select(
        F.when(F.col("change_class") == "new", 0).otherwise(1).alias("_insert_rank"),
        spec.business_key,
        *spec.tracked,
        F.col("new_valid_from").alias("valid_from"),
        F.col("new_valid_to").alias("valid_to"),
    )


def insert_members(
    rows: DataFrame, spec: DimensionSpec, work_path: str, start_after: int
) -> DataFrame:
    """Give new version rows surrogate keys above ``start_after``.

    First versions of new members are numbered first, then re-opened and
    changed members, each group by business key.
    """
    keyed = assign_surrogate_keys(
        rows, spec.key, ["_insert_rank", spec.business_key], work_path, start_after=start_after
    )
    return keyed.select(*spec.columns)


def apply_changes(
    dim: DataFrame,
    classified: DataFrame,
    spec: DimensionSpec,
    as_of: dt.datetime,
    work_path: str,
    classes: Iterable[str] = ("new", "changed", "returned", "deleted"),
) -> DataFrame:
    """The dimension after applying the classified changes of one refresh."""
    classes = tuple(classes)
    closed = expire_members(dim, classified, spec, as_of, [c for c in classes if c in CLOSE_CLASSES])
    rows = new_version_rows(classified, spec, [c for c in classes if c in INSERT_CLASSES])
    added = insert_members(rows, spec, os.path.join(work_path, "keys"), max_key(dim, spec.key))
    return closed.unionByName(added)


def insert_new_members(dim, classified, spec, as_of, work_path) -> DataFrame:
    """Only the first versions added for members never seen before."""
    rows = new_version_rows(classified, spec, ["new"])
    return insert_members(rows, spec, work_path, max_key(dim, spec.key))


def expire_deleted_members(dim, classified, spec, as_of) -> DataFrame:
    """The whole dimension after closing members that left the source."""
    return expire_members(dim, classified, spec, as_of, ["deleted"])


def version_changed_members(dim, classified, spec, as_of, work_path) -> DataFrame:
    """The whole dimension after re-versioning changed and returned members."""
    return apply_changes(dim, classified, spec, as_of, work_path, ["changed", "returned"])
