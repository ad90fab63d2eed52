"""Helpers that the text operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starkeep.sources.storage import materialize, new_work_folder

#: Rows that a task turns into Python objects at a time.
ROWS_AT_ONCE = 512


def words_of(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8: runs of anything but ASCII white space. Null has none."""
    return (text or "").encode("utf-8", "surrogatepass").split()


def save(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and return the stored rows.

    Later steps then neither repeat its work nor depend on the executors that did it.
    """
    return materialize(df, new_work_folder(df.sparkSession, purpose))


def record_batch(schema: pa.Schema, columns: Sequence[Sequence]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip(columns, schema, strict=True)], schema=schema
    )


def map_rows(df: DataFrame, schema: str, work: Callable[..., Sequence[Sequence]]) -> DataFrame:
    """Turn rows into rows of ``schema``, a few hundred at a time.

    ``work`` takes a list for each column of ``df`` and returns one for each column of ``schema``.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches):
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(at, ROWS_AT_ONCE)
                yield record_batch(arrow, work(*(column.to_pylist() for column in part.columns)))

    return df.mapInArrow(run, schema)


def filter_rows(df: DataFrame, column: str, keep: Callable[[object], bool]) -> DataFrame:
    """The rows, with all their columns, whose value in ``column`` passes ``keep``."""
    at = df.columns.index(column)

    def run(batches):
        for batch in batches:
            yield batch.filter(pa.array([keep(value.as_py()) for value in batch.column(at)], pa.bool_()))

    return df.mapInArrow(run, df.schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def map_column(df: DataFrame, inputs: list[str], name: str, work: Callable[..., Sequence]) -> DataFrame:
    """``df`` with new values in its column ``name``: ``work`` makes them from lists of the ``inputs``."""
    at, places = df.columns.index(name), [df.columns.index(column) for column in inputs]

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                values = work(*(part.column(k).to_pylist() for k in places))
                yield part.set_column(at, part.schema.field(at), pa.array(values, part.schema.field(at).type))

    return df.mapInArrow(run, df.schema)


def in_batches(docs: DataFrame, size: int) -> tuple[GroupedData, int]:
    """``docs`` (doc_id, text) grouped by ``batch``, by a hash of doc_id, and the number of batches.

    Batches have about ``size`` bytes of text; rows that share a doc_id are in the same one.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = total // size + 1
    batch = F.pmod(F.xxhash64("doc_id"), F.lit(n)).cast("int").alias("batch")
    return docs.select(batch, "doc_id", "text").groupBy("batch"), n


def by_bucket(hashes: np.ndarray, buckets: int) -> Iterator[tuple[int, slice]]:
    """Where each bucket's part of the hashes is; they are sorted, and so are the buckets.

    Only buckets that get something are given, so the work follows the hashes, however many buckets there are.
    """
    bucket = (hashes // np.uint64((1 << 64) // buckets + 1)).astype(np.int64) if buckets > 1 else np.zeros(len(hashes), np.int64)
    cuts = [*np.flatnonzero(np.diff(bucket, prepend=-1)).tolist(), len(hashes)]
    return ((int(bucket[a]), slice(a, b)) for a, b in zip(cuts, cuts[1:], strict=False))
