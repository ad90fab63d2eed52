"""Near copies by SimHash: texts whose 64-bit fingerprints differ in at most three bits.

The fingerprint is cut into six blocks. Two that differ in three bits agree in at least
three whole blocks, so all close pairs meet when fingerprints are grouped by each choice
of three. Equal fingerprints count once. Within a group only as many links are kept as
hold its close fingerprints together, never all pairs; a crowded group is cut further by
the same rule, over the bits that it doesn't share yet.

A null text counts as empty. Texts without a word have fingerprint zero.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.llm.common import free_name, map_column, map_rows, save, words_of
from starkeep.llm.components import connected_components

SHINGLE_WORDS, MAX_BITS, BLOCKS, SEED = 3, 3, 6, 42
#: Distinct fingerprints that one task compares with each other; larger groups are cut further.
CROWD = 8192
#: Shingle hashes whose bits are counted at a time.
HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str | None) -> int:
    """A bit is 1 if it is set in over half the shingles' hashes. As a signed 64-bit number."""
    words = [word.lower() for word in words_of(text)]
    if not words:
        return 0
    joined, ends = b" ".join(words), np.cumsum([len(word) + 1 for word in words])
    starts = [0, *ends[:-1].tolist()]
    stops = (ends[SHINGLE_WORDS - 1 :] - 1).tolist() or [len(joined)]
    digests = b"".join([xxhash.xxh64_digest(joined[a:b], SEED) for a, b in zip(starts, stops, strict=False)])
    hashes = np.frombuffer(digests, np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), HASHES_AT_ONCE):
        ones += np.unpackbits(hashes[at : at + HASHES_AT_ONCE], axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def _blocks(bits: list[int], count: int) -> list[int]:
    """The bits as ``count`` masks of about equal size."""
    cuts = [len(bits) * i // count for i in range(count + 1)]
    return [sum(1 << bit for bit in bits[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def first_masks() -> list[int]:
    """What two close fingerprints can have in common: three of the six blocks."""
    return [sum(chosen) for chosen in combinations(_blocks(list(range(64)), BLOCKS), BLOCKS - MAX_BITS)]


def finer_masks(mask: int) -> list[int]:
    """The mask with each quarter of its missing bits; close fingerprints agree in one of them."""
    missing = [bit for bit in range(64) if not mask >> bit & 1]
    return [mask | block for block in _blocks(missing, MAX_BITS + 1)]


def spanning_links(fingerprints: list[int]) -> list[dict]:
    """Links between close fingerprints, one less than there are in each cluster of them."""
    left, links = np.array(fingerprints, np.int64), []
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            one = reached.pop()
            near = np.bitwise_count((left ^ one).view(np.uint64)) <= MAX_BITS
            links += [{"node": int(one), "other": int(other)} for other in left[near]]
            reached.extend(left[near])
            left = left[~near]
    return links


def close_links(fingerprints: DataFrame) -> DataFrame:
    """(node, other) between distinct ``fingerprint`` values; they hold together all that are linked."""
    shared = F.col("fingerprint").bitwiseAND(F.col("mask")).alias("shared")
    masks = first_masks()
    rows = fingerprints.select("fingerprint", F.explode(F.array(*(F.lit(_signed(m)) for m in masks))).alias("mask"))
    found = []
    while True:
        rows = rows.select("fingerprint", "mask", shared)
        crowded = save(rows.groupBy("mask", "shared").count().where(F.col("count") > CROWD).drop("count"), "crowds")
        some = not crowded.isEmpty()
        small = rows.join(F.broadcast(crowded), ["mask", "shared"], "left_anti") if some else rows
        groups = small.groupBy("mask", "shared").agg(F.collect_list("fingerprint").alias("members"))
        links = map_rows(
            groups.where(F.size("members") > 1).select("members"),
            "links array<struct<node:long,other:long>>",
            lambda members: [[spanning_links(group) for group in members]],
        )
        found.append(links.select(F.inline("links")))
        if not some:
            return reduce(DataFrame.union, found)
        finer = [(_signed(m), _signed(f)) for m in masks for f in finer_masks(m)]
        masks = [f for m in masks for f in finer_masks(m)]
        table = fingerprints.sparkSession.createDataFrame(finer, "mask long, finer long")
        rows = (
            rows.join(F.broadcast(crowded), ["mask", "shared"], "left_semi")
            .join(F.broadcast(table), "mask")
            .select("fingerprint", F.col("finer").alias("mask"))
        )


def clusters(rows: DataFrame) -> DataFrame:
    """(fingerprint, component, component_id) for each distinct fingerprint of ``rows`` (doc_id, fingerprint).

    ``component`` tells the groups apart. ``component_id`` is a group's least doc_id, which others may share.
    """
    distinct = save(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")), "fingerprints")
    named = connected_components(close_links(distinct)).withColumnRenamed("node", "fingerprint")
    distinct = distinct.join(named, "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    least = distinct.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return distinct.join(least, "component").select("fingerprint", "component", "component_id")


def group_near_copies(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) for each row of ``docs``.

    The fingerprint is in hexadecimal; component_id is the smallest doc_id that can be
    reached over links, the row's own included.
    """
    work = lambda ids, texts: [ids, [fingerprint(text) for text in texts]]
    rows = save(map_rows(docs.select("doc_id", "text"), "doc_id long, fingerprint long", work), "fingerprints")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return rows.join(clusters(rows), "fingerprint").select("doc_id", digits.alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each group of near copies, with all its columns: that with the least doc_id.

    Of rows that share that doc_id as well, one stays. Null ids come first.
    """
    row, bits = free_name(docs, "row"), free_name(docs, "bits")
    marked = docs.withColumn(row, F.monotonically_increasing_id()).withColumn(bits, F.lit(0).cast("long"))
    marked = save(map_column(marked, ["text"], bits, lambda texts: [fingerprint(text) for text in texts]), "marked")
    slim = marked.select(F.col(row).alias("row"), "doc_id", F.col(bits).alias("fingerprint"))
    first = F.min(F.struct("doc_id", "row")).getField("row")
    kept = slim.join(clusters(slim), "fingerprint").groupBy("component").agg(first.alias(row)).select(row)
    return marked.join(kept, row, "left_semi").select(*docs.columns)
