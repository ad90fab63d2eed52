"""Score texts with a hierarchical Pitman-Yor language model of word pairs.

Every word is a restaurant, whose customers are the words that follow it in the training
texts. All these context restaurants share one parent: a word's tables in them are its
customers there. The parent's own parent chooses evenly among the known words and one new
word, as the base model does. A Gibbs sweep seats the customers of every restaurant anew,
given the others, and chances are averaged over the sweeps after the first few.

All training texts count. Documents are dealt out in batches. Each batch sends its distinct
pairs to buckets, by a hash of the first word; pairs whose first word is so frequent that it
would fill a bucket go by the second. A bucket seats its contexts against a parent of their
own. The tables of all buckets then meet by word in the shared parent, which is seated in the
same way. Each batch gets back the numbers of its own pairs and words.

A null text counts as empty; a text's end is a token, and also stands before its first word.
ASCII letters count as lower case. Words in pairs are told apart by 40 bits of their hash.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from starkeep.llm.common import in_batches, record_batch, save

BATCH_BYTES = 8 << 20
#: One text in so many is kept out of training.
FOLDS = 10
ADDED = 0.1
STRENGTH = 1.0
BURN_IN, SAMPLES = 4, 8
SHORT_BITS = 40
#: Texts in which frequent words are counted at a time.
ROWS_AT_ONCE = 2048

INT, LONG, DOUBLE, BYTES = pa.int32(), pa.int64(), pa.float64(), pa.binary()
#: What a bucket is sent. Its kinds of rows: "pairs" and "counts" from each batch, then
#: "customers" (tables of a word in contexts) and "rest" (what a context leaves to its parent).
SENT = pa.schema({"bucket": INT, "batch": INT, "kind": pa.string()} | dict.fromkeys(("words", "sizes", "following", "numbers"), BYTES))
ANSWERS = pa.schema(
    {"bucket": INT, "batch": INT, "kind": pa.string()}
    | dict.fromkeys(("numbers", "own", "rest"), BYTES)
    | dict.fromkeys(("tokens", "types", "customers"), LONG)
    | {"left": DOUBLE}
)
RESULT = pa.schema(
    {"doc_id": LONG, "held_out": pa.bool_(), "n_tokens": LONG, "n_known": LONG, "train_tokens": LONG}
    | dict.fromkeys(("base_score", "score", "perplexity"), DOUBLE)
)


def held_out(doc_id: int | None) -> bool:
    return zlib.crc32(b"" if doc_id is None else str(doc_id).encode()) % FOLDS == 0


def tokens_of(texts: pa.ChunkedArray | pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct tokens in order, all tokens as places among them, and each text's number of tokens."""
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    split = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    text, word = pc.list_parent_indices(split), pc.list_flatten(split)
    real = pc.not_equal(word, "")
    sizes = np.bincount(text.filter(real).to_numpy(), minlength=len(texts))
    coded = word.filter(real).dictionary_encode()
    words = [*coded.dictionary.cast(pa.binary()).to_pylist(), b""]
    hashes, place = np.unique(np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)), return_inverse=True)
    tokens = np.insert(coded.indices.to_numpy(), np.cumsum(sizes), len(words) - 1)
    return hashes, place[tokens], sizes + 1


def pairs_of(tokens: np.ndarray, types: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First and second words of the distinct pairs, in order, and the place of each token's pair among them."""
    pairs, place = np.unique(np.roll(tokens, 1) * types + tokens, return_inverse=True)
    return pairs // types, pairs % types, place


def bucket_of(short: np.ndarray, buckets: int) -> np.ndarray:
    return (short * np.uint64(buckets) >> np.uint64(SHORT_BITS)).astype(np.int64)


def shorten(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(64 - SHORT_BITS)


def pack(short: np.ndarray) -> bytes:
    return short.astype("<u8").view(np.uint8).reshape(-1, 8)[:, : SHORT_BITS // 8].tobytes()


def unpack(blobs: list[bytes]) -> np.ndarray:
    narrow = np.frombuffer(b"".join(blobs), np.uint8).reshape(-1, SHORT_BITS // 8)
    return np.pad(narrow, ((0, 0), (0, 8 - SHORT_BITS // 8))).view("<u8").ravel()


def squeeze(numbers: np.ndarray) -> bytes:
    """Most pairs and words are rare, so their numbers take a few bits each."""
    return zstandard.compress(numbers.tobytes(), 1)


def joined(blobs: list[bytes], kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(map(zstandard.decompress, blobs)), kind)


def runs(values: np.ndarray) -> Iterator[tuple[int, slice]]:
    """Each run of equal values and where it is."""
    cuts = [*np.flatnonzero(np.diff(values, prepend=-1)).tolist(), len(values)]
    return ((int(values[a]), slice(a, b)) for a, b in zip(cuts, cuts[1:], strict=False))


def deal(first: np.ndarray, second: np.ndarray, frequent: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """The order in which pairs are sent, and their buckets in that order."""
    bucket = np.where(np.isin(first, frequent), bucket_of(second, buckets), bucket_of(first, buckets))
    order = np.argsort(bucket, kind="stable")
    return order, bucket[order]


def to_table(schema: pa.Schema, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, schema)


def frequent_words(docs: DataFrame, buckets: int) -> np.ndarray:
    """Every word that makes up a bucket's share of all tokens, or more, and none with less than half of it.

    A word with such a share has at least half of it in the parts where it is that frequent,
    so rarer ones need not be counted. There are at most twice as many words as buckets. The
    number of all tokens is counted as a word without a name, which comes first.
    """
    schema = pa.schema({"word": LONG, "times": LONG})

    def count(batches):
        for texts in (batch.column(0)[at : at + ROWS_AT_ONCE] for batch in batches for at in range(0, batch.num_rows, ROWS_AT_ONCE)):
            hashes, tokens, _ = tokens_of(texts)
            times = np.bincount(tokens, minlength=len(hashes))
            often = times * 2 * buckets >= len(tokens)
            yield record_batch(schema, [[None, *shorten(hashes)[often].tolist()], [len(tokens), *times[often].tolist()]])

    counted = docs.select("text").mapInArrow(count, from_arrow_schema(schema)).groupBy("word").agg(F.sum("times").alias("times"))
    most = counted.orderBy(F.desc("times"), F.asc_nulls_first("word")).limit(2 * buckets + 1).collect()
    return np.array([r.word for r in most[1:] if r.times * 2 * buckets >= most[0].times], np.uint64)


def renumber(names: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The names that ``number`` uses, and their new numbers."""
    used, number = np.unique(number, return_inverse=True)
    return names[used], number


def discount_of(customers: np.ndarray) -> float:
    once, twice = int((customers == 1).sum()), int((customers == 2).sum())
    return (once + 1) / (once + 2 * twice + 2)


class Restaurants:
    """The tables of dishes whose customers come one after the other, seated anew in each sweep."""

    def __init__(self, customers: np.ndarray, rng: np.random.Generator):
        self.customers, self.rng = customers, rng
        self.discount, self.tables = discount_of(customers), np.minimum(customers, 1)
        self.fit = np.full(len(customers), -np.inf)

    def seat(self, weight: np.ndarray) -> None:
        """``weight`` is that of a new table; the others weigh as many as sit there, less the discount.

        Seating in turn alone would open too many tables. So a dish takes its new seating with the
        chance that a sampler of whole seatings gives it: ``fit`` is how likely all customers were to
        choose this dish. Up to a sixteenth as many as sit at a dish already choose at once.
        """
        at = np.flatnonzero(self.customers > 1)
        seated, tables, fit = np.ones(len(at), np.int64), np.ones(len(at), np.int64), np.zeros(len(at))
        coming, weight, customers = np.arange(len(at)), weight[at], self.customers[at]
        while len(coming):
            there, new = seated[coming], weight[coming]
            group = np.minimum(customers[coming] - there, np.maximum(1, there // 16))
            total = new + there - self.discount * tables[coming]
            fit[coming] += group * np.log(total)
            tables[coming] += self.rng.binomial(group, new / total)
            seated[coming] += group
            coming = coming[seated[coming] < customers[coming]]
        taken = np.log(self.rng.random(len(at))) < fit - self.fit[at]
        self.tables[at[taken]], self.fit[at[taken]] = tables[taken], fit[taken]


def seat_parent(words: Restaurants) -> np.ndarray:
    """Seat the one restaurant whose parent chooses evenly, and return its words' chances then."""
    even = 1 / (np.count_nonzero(words.customers) + 1)
    words.seat(np.full(len(words.tables), (STRENGTH + words.discount * words.tables.sum()) * even))
    rest = STRENGTH + words.discount * words.tables.sum()
    return (words.customers - words.discount * words.tables + rest * even) / (STRENGTH + words.customers.sum())


def seat_contexts(context: np.ndarray, word: np.ndarray, customers: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Tables of each pair, on average and in the last sweep, and the discount.

    ``context`` and ``word`` number the pairs' restaurants and dishes from 0.
    """
    rng = np.random.default_rng(seed)
    pairs, mean = Restaurants(customers, rng), np.zeros(len(customers))
    for sweep in range(BURN_IN + SAMPLES):
        chance = seat_parent(Restaurants(np.bincount(word, pairs.tables).astype(np.int64), rng))
        pairs.seat((STRENGTH + pairs.discount * np.bincount(context, pairs.tables))[context] * chance[word])
        if sweep >= BURN_IN:
            mean += pairs.tables / SAMPLES
    return mean, pairs.tables, pairs.discount


def answer_pairs(table: pa.Table, buckets: int) -> pa.Table:
    """Seat a bucket's contexts. Each batch gets what its pairs keep of their customers; words get their tables."""
    counts, pairs = (table.filter(pc.equal(table["kind"], kind)) for kind in ("counts", "pairs"))
    bucket, columns = table["bucket"][0].as_py(), pairs.to_pydict()
    contexts, context = np.unique(unpack(columns["words"]), return_inverse=True)
    words, word = np.unique(unpack(columns["following"]), return_inverse=True)
    context = np.repeat(context, joined(columns["sizes"], np.int32))
    found, place = np.unique(context * len(words) + word, return_inverse=True)
    customers = np.bincount(place, joined(columns["numbers"], np.int32), len(found)).astype(np.int64)
    learnt = np.flatnonzero(customers)
    own, rows = np.zeros(len(found), np.float32), []
    if len(learnt):
        context, word = np.divmod(found[learnt], len(words))
        contexts, context = renumber(contexts, context)
        words, word = renumber(words, word)
        mean, tables, discount = seat_contexts(context, word, customers[learnt], bucket)
        own[learnt] = customers[learnt] - discount * mean
        for kind, names, numbers in (
            ("customers", words, np.bincount(word, tables).astype(np.int64)),
            ("rest", contexts, discount * np.bincount(context, mean)),
        ):
            rows += [
                {"bucket": b, "kind": kind, "words": pack(names[part]), "numbers": squeeze(numbers[part])}
                for b, part in runs(bucket_of(names, buckets))
            ]
    at = 0
    for batch, blob in zip(columns["batch"], columns["following"], strict=True):
        size = len(blob) * 8 // SHORT_BITS
        rows.append({"bucket": bucket, "batch": batch, "kind": "pairs", "numbers": squeeze(own[place[at : at + size]])})
        at += size
    return pa.concat_tables([to_table(SENT, rows), counts.select(SENT.names).cast(SENT)])


def answer_words(table: pa.Table) -> pa.Table:
    """Seat a bucket's words in the shared restaurant. Each batch gets its words' counts, what they
    keep of their customers there, and what they leave to the parent as contexts; one row has the sums."""
    rows = {kind: table.filter(pc.equal(table["kind"], kind)).to_pydict() for kind in ("counts", "customers", "rest")}
    asked = np.frombuffer(b"".join(rows["counts"]["words"]), np.uint64)
    words, place = np.unique(asked, return_inverse=True)
    times = np.zeros(len(words), np.int64)
    np.add.at(times, place, joined(rows["counts"]["numbers"], np.int64))
    short, spot = np.unique(shorten(words), return_inverse=True)
    customers, rest = (
        np.bincount(np.searchsorted(short, unpack(rows[kind]["words"])), joined(rows[kind]["numbers"], number), len(short))
        for kind, number in (("customers", np.int64), ("rest", np.float64))
    )
    customers = customers.astype(np.int64)
    bucket, at = table["bucket"][0].as_py(), 0
    shared, mean = Restaurants(customers, np.random.default_rng(bucket)), np.zeros(len(customers))
    for sweep in range(BURN_IN + SAMPLES):
        seat_parent(shared)
        if sweep >= BURN_IN:
            mean += shared.tables / SAMPLES
    own = (customers - shared.discount * mean).astype(np.float32)
    sums = {"tokens": int(times.sum()), "types": int((times > 0).sum()), "customers": int(customers.sum()), "left": float(shared.discount * mean.sum())}
    answers = [{"bucket": bucket, "kind": "sums"} | sums]
    for batch, blob in zip(rows["counts"]["batch"], rows["counts"]["words"], strict=True):
        mine = place[at : at + len(blob) // 8]
        numbers = {"numbers": times[mine], "own": own[spot[mine]], "rest": rest[spot[mine]].astype(np.float32)}
        answers.append({"bucket": bucket, "batch": batch, "kind": "words"} | {name: squeeze(column) for name, column in numbers.items()})
        at += len(mine)
    return to_table(ANSWERS, answers)


def score_documents(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text) with log10 chances and the perplexity of its tokens.

    ``base_score`` is that of a model of single words with a tenth added to each count.
    """
    batches, n = in_batches(docs, BATCH_BYTES)
    frequent = frequent_words(docs, n)

    def ask(table: pa.Table) -> pa.Table:
        hashes, tokens, sizes = tokens_of(table["text"])
        learnt = np.repeat([not held_out(i) for i in table["doc_id"].to_pylist()], sizes)
        first, second, place = pairs_of(tokens, len(hashes))
        short, batch = shorten(hashes), table["batch"][0].as_py()
        times = np.bincount(tokens, learnt, len(hashes)).astype(np.int64)
        rows = [
            {"bucket": b, "batch": batch, "kind": "counts", "words": hashes[part].tobytes(), "numbers": squeeze(times[part])}
            for b, part in runs(bucket_of(short, n))
        ]
        order, bucket = deal(short[first], short[second], frequent, n)
        first, second, times = first[order], second[order], np.bincount(place, learnt, len(first)).astype(np.int32)[order]
        for b, part in runs(bucket):
            starts = np.flatnonzero(np.diff(first[part], prepend=-1))
            lengths = np.diff(starts, append=part.stop - part.start).astype(np.int32)
            pairs = {"words": pack(short[first[part][starts]]), "sizes": squeeze(lengths), "following": pack(short[second[part]])}
            rows.append({"bucket": b, "batch": batch, "kind": "pairs", "numbers": squeeze(times[part])} | pairs)
        return to_table(SENT, rows)

    sent = batches.applyInArrow(ask, from_arrow_schema(SENT))
    pairs = save(sent.groupBy("bucket").applyInArrow(lambda t: answer_pairs(t, n), from_arrow_schema(SENT)), "pairs")
    words = save(pairs.where("kind != 'pairs'").groupBy("bucket").applyInArrow(answer_words, from_arrow_schema(ANSWERS)), "words")
    tokens, types, customers, left = (x or 0 for x in words.agg(*map(F.sum, ("tokens", "types", "customers", "left"))).first())

    def score(table: pa.Table, said: pa.Table) -> pa.Table:
        if not table.num_rows:
            return to_table(RESULT, [])
        hashes, token, sizes = tokens_of(table["text"])
        first, second, place = pairs_of(token, len(hashes))
        said = said.sort_by("bucket")
        about = {kind: said.filter(pc.equal(said["kind"], kind)).to_pydict() for kind in ("pairs", "words")}
        times = joined(about["words"]["numbers"], np.int64)
        own, rest = (joined(about["words"][name], np.float32).astype(float) for name in ("own", "rest"))
        order, _ = deal(shorten(hashes)[first], shorten(hashes)[second], frequent, n)
        kept = np.zeros(len(order))
        kept[order] = joined(about["pairs"]["numbers"], np.float32)
        shared = (own + (STRENGTH + left) / (types + 1)) / (STRENGTH + customers)
        model = np.log10((kept + (STRENGTH + rest[first]) * shared[second]) / (STRENGTH + times[first]))
        base = np.log10((times + ADDED) / (tokens + ADDED * (types + 1)))
        starts = np.cumsum(sizes) - sizes
        known, base_score, total = (np.add.reduceat(x, starts) for x in ((times > 0).astype(np.int64)[token], base[token], model[place]))
        ids = table["doc_id"].to_pylist()
        perplexity = np.exp(np.minimum(700, -total / sizes * math.log(10)))
        columns = ids, list(map(held_out, ids)), sizes, known, np.full(len(ids), tokens), base_score, total, perplexity
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, RESULT, strict=True)], schema=RESULT)

    answers = pairs.where("kind = 'pairs'").select("bucket", "batch", "kind", "numbers").unionByName(
        words.where("kind = 'words'").select("bucket", "batch", "kind", "numbers", "own", "rest"), allowMissingColumns=True
    )
    return batches.cogroup(answers.groupBy("batch")).applyInArrow(score, from_arrow_schema(RESULT))
