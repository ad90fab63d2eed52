"""Deal rows into shards by jump consistent hashing (Lamping and Veach, 2014).

A row's shard follows from its key and the number of shards alone. With one shard more, a
row either stays where it is or moves into the new shard, and no table of shards is kept.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from starkeep.llm.common import free_name, save

#: Multiplier of the 64-bit generator that the published algorithm draws its jumps from.
MULTIPLIER = np.uint64(2862933555777941757)

ADDED = ("shard", "slot", "grown_shard")


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, below ``shards``, of each 64-bit key."""
    state = keys.astype(np.uint64)
    shard, following = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = following[moving]
        state[moving] = state[moving] * MULTIPLIER + np.uint64(1)
        draw = ((state[moving] >> np.uint64(33)) + np.uint64(1)).astype(np.float64)
        following[moving] = ((shard[moving] + 1) * (2.0**31 / draw)).astype(np.int64)
        moving = moving[following[moving] < shards]
    return shard


def _positions(shard: np.ndarray, filled: np.ndarray) -> np.ndarray:
    """Each row's place among the rows of its shard, after the ``filled`` ones; counts them in."""
    order = np.argsort(shard, kind="stable")
    counts = np.bincount(shard, minlength=len(filled))
    place = np.empty(len(shard), np.int64)
    place[order] = np.arange(len(shard)) - np.repeat(np.cumsum(counts) - counts, counts)
    place += filled[shard]
    filled += counts
    return place


def assign_shards(rows: DataFrame, keys: Sequence[str], shards: int) -> DataFrame:
    """All ``rows`` with their ``shard``, their ``slot`` in it, and ``grown_shard``, theirs with one shard more.

    Slots run from 0 without gaps. Rows with equal ``keys`` share a shard, and so do those whose
    keys are all null; repeated rows keep a slot each. Columns of ``rows`` that have the name
    of an added one are replaced. No row is shuffled to be numbered: each task counts
    what it puts into every shard, and the sums of earlier tasks' counts shift its slots.
    """
    if shards < 1:
        raise ValueError("at least one shard is needed")
    hashed, part = free_name(rows, "key_hash"), free_name(rows, "part")
    given = rows.select(F.xxhash64(*keys).alias(hashed), *(c for c in rows.columns if c.lower() not in ADDED))
    schema = StructType(
        [*given.schema.fields[1:]]
    ).add(part, IntegerType()).add("shard", IntegerType()).add("slot", LongType()).add("grown_shard", IntegerType())

    def run(batches):
        task, filled = TaskContext.get().partitionId(), np.zeros(shards, np.int64)
        for batch in batches:
            key = batch.column(0).to_numpy()
            shard = jump(key, shards)
            added = (
                pa.array(np.full(len(key), task, np.int32)),
                pa.array(shard.astype(np.int32)),
                pa.array(_positions(shard, filled)),
                pa.array(jump(key, shards + 1).astype(np.int32)),
            )
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], *added], names=schema.names)

    dealt = save(given.mapInArrow(run, schema), "shards")
    before = Window.partitionBy("shard").orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    shift = free_name(dealt, "shift")
    shifts = dealt.groupBy(part, "shard").count().select(
        part, "shard", F.coalesce(F.sum("count").over(before), F.lit(0)).alias(shift)
    )
    return dealt.join(shifts, [part, "shard"]).select(
        *(F.col(c) if c != "slot" else (F.col("slot") + F.col(shift)).alias("slot") for c in schema.names if c != part)
    )
