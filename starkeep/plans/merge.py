"""A stored type-2 dimension table updated in place by one merge per extract.

Parquet files cannot be updated, so the table keeps its changes as files:
``inserts/merge_no=k`` holds the versions merge k added and ``closes/merge_no=k``
the new ``valid_to`` of the versions it closed.  Reading the table applies the
closes to the inserted versions (merge on read).  A merge writes only its own
two partitions and then its commit row; readers use only committed merges, so
a failed merge leaves the table as it was, and repeating a committed merge is
a no-op.  A merge costs a write of its changes, not of the whole dimension.

Compacting writes the table as one snapshot, ``base/merge_no=k``, that stands for
all merges up to k; reads then need only that and the later changes.  It counts
from its commit row on, like a merge.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starkeep.operators.changes import classify_members
from starkeep.operators.history import insert_members, new_version_rows
from starkeep.operators.keys import max_key
from starkeep.plans.layout import read_partitions
from starkeep.sources.storage import empty_frame, materialize, read_table, write_table
from starkeep.specs import DimensionSpec

COMMIT_SCHEMA = T.StructType([T.StructField("merged_at", T.TimestampNTZType())])


class MergedDimensionTable:
    def __init__(self, spark: SparkSession, root: str, spec: DimensionSpec):
        self.spark = spark
        self.root = root
        self.spec = spec

    def _path(self, part: str, merge_no: int | None = None) -> str:
        base = os.path.join(self.root, part)
        return base if merge_no is None else os.path.join(base, f"merge_no={merge_no}")

    def committed(self, log: str = "_commits") -> list[int]:
        try:
            commits = self.spark.read.parquet(self._path(log))
        except AnalysisException:
            return []
        return sorted(int(r["merge_no"]) for r in commits.select("merge_no").collect())

    def compacted(self) -> int | None:
        """The last merge that the newest base snapshot holds."""
        return max(self.committed("_compactions"), default=None)

    def _commit(self, log: str, merge_no: int, at: dt.datetime) -> None:
        write_table(self.spark.createDataFrame([(at,)], COMMIT_SCHEMA).coalesce(1), self._path(log, merge_no))

    def read(self) -> DataFrame:
        """The table as of its last committed merge: one row per version."""
        done, base_no = self.committed(), self.compacted()
        if not done:
            return empty_frame(self.spark, self.spec.schema)
        key = self.spec.key
        base = None if base_no is None else read_table(self.spark, self._path("base", base_no))
        done = [k for k in done if base_no is None or k > base_no]
        if not done:
            return base.select(*self.spec.columns)
        versions = read_partitions(self.spark, self._path("inserts"), "merge_no", done).drop("merge_no")
        if base is not None:
            versions = base.unionByName(versions)
        closes = read_partitions(self.spark, self._path("closes"), "merge_no", done)
        closes = closes.groupBy(key).agg(F.max_by("valid_to", "merge_no").alias("_closed_to"))
        return (
            versions.join(closes, key, "left")
            .withColumn("valid_to", F.coalesce("_closed_to", "valid_to"))
            .select(*self.spec.columns)
        )

    def merge(self, merge_no: int, source: DataFrame, as_of: dt.datetime,
              present_keys: DataFrame | None = None) -> bool:
        """Apply one extract; returns False when this merge was already committed. Merge numbers ascend."""
        done = self.committed()
        if merge_no in done:
            return False
        if done and merge_no < done[-1]:
            raise ValueError(f"merge {merge_no} comes after merge {done[-1]}")
        current = self.read()
        work = os.path.join(self.root, "_work", f"merge_no={merge_no}")
        classified = materialize(
            classify_members(current, source, self.spec, as_of, present_keys), os.path.join(work, "changes")
        )
        closed_to = F.lit((as_of - self.spec.close_offset).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
        closes = classified.filter(F.col("close_key").isNotNull()).select(
            F.col("close_key").alias(self.spec.key), closed_to.alias("valid_to"))
        write_table(closes, self._path("closes", merge_no))
        added = insert_members(new_version_rows(classified, self.spec), self.spec, os.path.join(work, "keys"),
                               max_key(current, self.spec.key))
        write_table(added, self._path("inserts", merge_no))
        self._commit("_commits", merge_no, as_of)
        return True

    def compact(self) -> bool:
        """Store the table as one base snapshot; returns False when there is nothing to compact.

        Older files stay, as another reader may still need them.
        """
        done = self.committed()
        if not done or self.compacted() == done[-1]:
            return False
        write_table(self.read(), self._path("base", done[-1]))
        self._commit("_compactions", done[-1], dt.datetime.now())
        return True
