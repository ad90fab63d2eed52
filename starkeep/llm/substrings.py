"""Remove passages that occur earlier in the corpus, wherever they start and end.

Every word goes that lies in a window of 20 words whose sequence starts earlier too, by
doc_id and position. Comparing all windows would move several times the corpus, so
recompression first finds where repeats can be. In each round, runs of equal symbols and
then pairs of neighbours are replaced by new symbols. A symbol's name is a hash of what it
stands for, so all tasks name alike without asking, and equal passages get equal symbols
but for a few at their ends. Only windows whose inner symbols all occur twice or more in
the corpus are compared.

Documents are dealt out in batches. A batch sends its distinct symbols, and later its
windows, to buckets by hash, and each bucket answers every batch; a symbol counts once a
batch, so that a frequent one doesn't burden its bucket.

A null text has no words. Rows that share a doc_id count as parts of one document, by text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from starkeep.llm.common import by_bucket, in_batches, words_of

WINDOW, ROUNDS = 20, 3
BATCH_BYTES = 8 << 20

QUESTIONS = "bucket int, batch int, keys binary, places binary"
ANSWERS = "bucket int, batch int, found binary"
RESULT = "doc_id long, n_words long, n_removed long, kept string"


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ x >> np.uint64(32)


def hash_words(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, and the number of the text that each is in."""
    digests, counts = [], []
    for text in texts:
        words = words_of(text)
        digests.append(b"".join(map(xxhash.xxh64_digest, words)))
        counts.append(len(words))
    return np.frombuffer(b"".join(digests), np.uint64), np.repeat(np.arange(len(texts)), counts)


def compress(names: np.ndarray, kinds: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, ...]:
    """One round: (names, kinds, texts) of the new symbols, and which one each old symbol is in.

    What is joined depends on kinds, which leave out how long runs are: a passage may begin
    within a run, and what follows must be joined alike wherever the run began.
    """
    first = np.flatnonzero(np.r_[True, (kinds[1:] != kinds[:-1]) | (texts[1:] != texts[:-1])])
    run = np.zeros(len(names), np.int64)
    run[first[1:]] = 1
    run = np.cumsum(run)
    within = (np.arange(len(names)) - first[run]).astype(np.uint64)
    names = np.add.reduceat(mixed(names + within * np.uint64(0x9E3779B97F4A7C15)), first)
    kinds, texts = kinds[first], texts[first]

    left = (mixed(kinds) & np.uint64(1)).astype(bool)
    joined = np.r_[False, left[:-1] & ~left[1:] & (texts[:-1] == texts[1:])]
    symbol = np.cumsum(~joined) - 1
    second = np.flatnonzero(joined)
    names[second - 1] = mixed(names[second - 1] * np.uint64(3) + names[second])
    kinds[second - 1] = mixed(kinds[second - 1] * np.uint64(5) + kinds[second])
    return names[~joined], kinds[~joined], texts[~joined], symbol[run]


def inner_symbols(words: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The symbols after all rounds, and for each window the range of those that depend on it alone.

    At either end of a window, a round can join the outermost symbol with what lies outside.
    """
    starts = np.arange(max(0, len(words) - WINDOW + 1))
    ends = starts + WINDOW
    names, kinds = words, words
    for _ in range(ROUNDS):
        names, kinds, texts, symbol = compress(names, kinds, texts)
        known = starts < ends
        starts = np.where(known, symbol[np.minimum(starts, len(symbol) - 1)] + 1, 0)
        ends = np.where(known, symbol[ends - 1], 0)
    return names, starts, ends


def hash_windows(words: np.ndarray) -> np.ndarray:
    """A rolling hash of each window."""
    hashes, size = words, 1
    while size < WINDOW:
        step = min(size, WINDOW - size)
        hashes = mixed(hashes[: len(hashes) - step] * np.uint64(7) + hashes[step:])
        size += step
    return hashes


def in_one_text(texts: np.ndarray) -> np.ndarray:
    return texts[: len(texts) - WINDOW + 1] == texts[WINDOW - 1 :]


class Batch:
    """The documents of one batch in order, with the hashes of their words."""

    def __init__(self, table: pa.Table):
        order = [("doc_id", "ascending"), ("text", "ascending")]
        table = table.take(pc.sort_indices(table, sort_keys=order, null_placement="at_start"))
        self.number = table["batch"][0].as_py()
        self.ids, self.docs = table["doc_id"], table["text"].to_pylist()
        self.words, self.texts = hash_words(self.docs)
        self.empty = len(self.words) < WINDOW

    def places(self, words: np.ndarray) -> np.ndarray:
        """The doc_id of each word number; null comes before all others."""
        ids = self.ids.fill_null(-(1 << 63)).to_numpy()
        return ids[self.texts[words]]


def questions(batch: int, buckets: int, hashes: np.ndarray, keys: np.ndarray, places: np.ndarray | None) -> pa.Table:
    rows = [
        (b, batch, keys[part].tobytes(), None if places is None else places[part].tobytes())
        for b, part in by_bucket(hashes, buckets)
    ]
    columns = list(zip(*rows, strict=True)) or [[]] * 4
    kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["bucket", "batch", "keys", "places"])


def answers(table: pa.Table, found: list[bytes]) -> pa.Table:
    return pa.table({"bucket": table["bucket"], "batch": table["batch"], "found": pa.array(found, pa.binary())})


def find_shared(table: pa.Table) -> pa.Table:
    """A bucket's answer to each batch: a bit for each of its symbols, 1 if another batch has it too."""
    keys = [np.frombuffer(k, np.uint32) for k in table["keys"].to_pylist()]
    names, counts = np.unique(np.concatenate(keys), return_counts=True)
    names = names[counts > 1]
    return answers(table, [np.packbits(np.isin(k, names)).tobytes() for k in keys])


def find_earlier(table: pa.Table) -> pa.Table:
    """A bucket's answer to each batch: those of its windows that a smaller doc_id elsewhere has too."""
    keys = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
    places = [np.frombuffer(p, np.int64) for p in table["places"].to_pylist()]
    windows, number = np.unique(np.concatenate(keys), return_inverse=True)
    first = np.full(len(windows), np.iinfo(np.int64).max)
    np.minimum.at(first, number, np.concatenate(places))
    found, at = [], 0
    for k, p in zip(keys, places, strict=True):
        found.append(k[first[number[at : at + len(k)]] < p].tobytes())
        at += len(k)
    return answers(table, found)


def remove_repeated_passages(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for each row of ``docs``; ``kept`` has single spaces between words."""
    batches, n = in_batches(docs, BATCH_BYTES)

    def distinct_symbols(mine: Batch):
        names, starts, ends = inner_symbols(mine.words, mine.texts)
        return *np.unique(names, return_inverse=True, return_counts=True), starts, ends

    def ask_symbols(table: pa.Table) -> pa.Table:
        mine = Batch(table)
        hashes = np.array([], np.uint64) if mine.empty else distinct_symbols(mine)[0]
        return questions(mine.number, n, hashes, hashes.astype(np.uint32), None)

    def ask_windows(table: pa.Table, said: pa.Table) -> pa.Table:
        mine = Batch(table) if table.num_rows else None
        if not mine or mine.empty:
            return questions(0, n, *[np.array([], np.uint64)] * 2, None)
        hashes, number, counts, starts, ends = distinct_symbols(mine)
        bits = dict(zip(said["bucket"].to_pylist(), said["found"].to_pylist(), strict=True))
        shared = counts > 1
        for b, part in by_bucket(hashes, n):
            shared[part] |= np.unpackbits(np.frombuffer(bits[b], np.uint8), count=part.stop - part.start).astype(bool)
        alone = np.r_[0, np.cumsum(~shared[number])]
        possible = in_one_text(mine.texts) & ((starts >= ends) | (alone[np.maximum(starts, ends)] == alone[starts]))
        at = np.flatnonzero(possible)
        windows, first = np.unique(hash_windows(mine.words)[at], return_index=True)
        return questions(mine.number, n, windows, windows, mine.places(at[first]))

    def remove(table: pa.Table, said: pa.Table) -> pa.Table:
        mine = Batch(table) if table.num_rows else None
        rows = []
        if mine:
            covered = np.zeros(len(mine.words) + 1, np.int64)
            if not mine.empty:
                whole, windows = in_one_text(mine.texts), hash_windows(mine.words)
                earlier = np.frombuffer(b"".join(said["found"].to_pylist()), np.uint64)
                at = np.flatnonzero(whole)
                _, first = np.unique(windows[at], return_index=True)
                again = np.isin(windows, earlier) & whole
                again[np.delete(at, first)] = True
                covered[: len(again)] += again
                covered[WINDOW:] -= again
            gone = np.cumsum(covered[:-1]) > 0
            cuts = np.searchsorted(mine.texts, np.arange(len(mine.docs) + 1))
            for doc_id, text, a, b in zip(mine.ids.to_pylist(), mine.docs, cuts, cuts[1:], strict=False):
                words, out = words_of(text), gone[a:b]
                kept = b" ".join([w for w, x in zip(words, out.tolist(), strict=True) if not x])
                rows.append((doc_id, len(words), int(out.sum()), kept.decode("utf-8", "surrogatepass")))
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
        names = ["doc_id", "n_words", "n_removed", "kept"]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    symbols = batches.applyInArrow(ask_symbols, QUESTIONS).groupBy("bucket").applyInArrow(find_shared, ANSWERS)
    windows = batches.cogroup(symbols.groupBy("batch")).applyInArrow(ask_windows, QUESTIONS)
    earlier = windows.groupBy("bucket").applyInArrow(find_earlier, ANSWERS)
    return batches.cogroup(earlier.groupBy("batch")).applyInArrow(remove, RESULT)
