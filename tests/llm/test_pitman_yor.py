import math
import random
import zlib
from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
import xxhash

from starkeep.llm import pitman_yor


def made_up_texts():
    """Words built from a few syllables, so that new ones are spelled like known ones; and odd rows."""
    rng = random.Random(5)
    syllables = ["th", "er", "on", "an", "re", "é", "st"]
    word = lambda: "".join(rng.choices(syllables, k=min(rng.randrange(1, 6), rng.randrange(1, 6))))
    texts = [" ".join(word() for _ in range(rng.randrange(80))) for _ in range(300)]
    return [*enumerate([None, "", "THE The\tthe", " x ", "y" * 300, *texts])]


@pytest.fixture(scope="module", params=[2000, 8 << 20])
def scored(spark, request):
    before, pitman_yor.BATCH_BYTES = pitman_yor.BATCH_BYTES, request.param
    docs = spark.createDataFrame([(*r, 1) for r in made_up_texts()], "doc_id long, text string, counts int")
    rows = {r.doc_id: r for r in pitman_yor.score_documents(docs).collect()}
    pitman_yor.BATCH_BYTES = before
    return rows


def test_counts_and_base_scores_match_a_plain_count(scored):
    tokens = {i: [*(text or "").encode().lower().split(), b""] for i, text in made_up_texts()}
    counts = Counter(t for i, ts in tokens.items() if zlib.crc32(str(i).encode()) % 10 for t in ts)
    n, v = sum(counts.values()), len(counts)
    assert scored.keys() == tokens.keys()
    for i, mine in tokens.items():
        row = scored[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(mine), sum(t in counts for t in mine), n)
        assert row.held_out == (zlib.crc32(str(i).encode()) % 10 == 0)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 0.1) / (n + 0.1 * (v + 1))) for t in mine))
        assert row.perplexity == pytest.approx(10 ** (-row.score / row.n_tokens), rel=1e-6)


def test_learnt_texts_are_likelier_than_under_the_base_and_than_their_words_in_another_order(spark, scored):
    texts = dict(made_up_texts())
    learnt = [r for r in scored.values() if not r.held_out]
    assert sum(r.score for r in learnt) > sum(r.base_score for r in learnt)
    first = max((r for r in learnt if r.n_tokens > 20), key=lambda r: r.n_tokens).doc_id
    words = texts[first].split()
    asked = [i for i in range(10_000, 11_000) if pitman_yor.held_out(i)][:2]
    rows = [*texts.items(), (asked[0], texts[first]), (asked[1], " ".join(sorted(words)))]
    found = {r.doc_id: r for r in pitman_yor.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[asked[0]].base_score == pytest.approx(found[asked[1]].base_score)
    assert found[asked[0]].score > found[asked[1]].score + 1


class Restaurant:
    """One customer after the other at tables of known size, for comparison."""

    def __init__(self, parent, rng):
        self.parent, self.rng, self.discount, self.tables = parent, rng, 0.5, defaultdict(list)

    def rest(self):
        return pitman_yor.STRENGTH + self.discount * sum(map(len, self.tables.values()))

    def chance(self, word):
        mine, total = self.tables.get(word, []), sum(map(sum, self.tables.values()))
        return (sum(mine) - self.discount * len(mine) + self.rest() * self.parent.chance(word)) / (pitman_yor.STRENGTH + total)

    def add(self, word):
        mine = self.tables[word]
        weights = [size - self.discount for size in mine] + [self.rest() * self.parent.chance(word)]
        at = self.rng.choices(range(len(weights)), weights)[0]
        if at == len(mine):
            mine.append(0)
            self.parent.add(word)
        mine[at] += 1

    def remove(self, word):
        mine = self.tables[word]
        at = self.rng.choices(range(len(mine)), mine)[0]
        mine[at] -= 1
        if not mine[at]:
            del mine[at]
            self.parent.remove(word)


class Even:
    def __init__(self, words):
        self.words = words

    def chance(self, word):
        return 1 / (self.words + 1)

    def add(self, word):
        pass

    remove = add


def test_scores_are_near_those_of_a_sampler_that_moves_one_customer_at_a_time(spark):
    rng = random.Random(3)
    line = lambda: " ".join(rng.choice(["a b", "a c", "b", "c d", "d d", "e"]) for _ in range(rng.randrange(1, 12)))
    texts = {i: line() for i in range(60)} | {i: f"{line()} new a" for i in range(60, 90) if pitman_yor.held_out(i)}
    pairs = {i: list(pairwise(["", *text.split(), ""])) for i, text in texts.items()}
    learnt = [pair for i, mine in pairs.items() if not pitman_yor.held_out(i) for pair in mine]
    shared = Restaurant(Even(len({word for _, word in learnt})), rng)
    contexts = defaultdict(lambda: Restaurant(shared, rng))
    for before, word in learnt:
        contexts[before].add(word)
    discount = pitman_yor.discount_of(np.array([*Counter(learnt).values()]))
    chances, sweeps = Counter(), 60
    for sweep in range(sweeps + 10):
        shared.discount = pitman_yor.discount_of(np.array([sum(tables) for tables in shared.tables.values()]))
        for before, word in learnt:
            contexts[before].discount = discount
            contexts[before].remove(word)
            contexts[before].add(word)
        if sweep >= 10:
            for before, word in set().union(*pairs.values()):
                chances[before, word] += contexts[before].chance(word) / sweeps
    rows = pitman_yor.score_documents(spark.createDataFrame([*texts.items()], "doc_id long, text string")).collect()
    for row in rows:
        expected = sum(math.log10(chances[pair]) for pair in pairs[row.doc_id])
        assert row.score == pytest.approx(expected, abs=0.03 * row.n_tokens)


def test_frequent_words_are_found_and_scores_hardly_depend_on_how_pairs_are_dealt(spark, monkeypatch):
    """One word makes up half of all tokens, so its pairs go to buckets by their second word."""
    rng = random.Random(4)
    rows = [(i, " ".join(f"the w{rng.randrange(60)}" for _ in range(30))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    whole = {r.doc_id: r for r in pitman_yor.score_documents(docs).collect()}
    monkeypatch.setattr(pitman_yor, "BATCH_BYTES", 5000)
    the = pitman_yor.shorten(np.array([xxhash.xxh64_intdigest(b"the")], np.uint64))
    assert the[0] in pitman_yor.frequent_words(docs, 8)
    assert len(pitman_yor.frequent_words(docs, 8)) <= 16
    for row in pitman_yor.score_documents(docs).collect():
        assert row.base_score == pytest.approx(whole[row.doc_id].base_score)
        assert row.score == pytest.approx(whole[row.doc_id].score, abs=0.05 * row.n_tokens)


def test_rows_without_an_id_repeated_rows_and_one_very_long_text(spark):
    rows = [(None, "x y"), (None, None), (3, "x y"), (3, "x y"), (4, "x y " * 300_000)]
    found = pitman_yor.score_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_tokens) for r in found) == [(0, 1), (0, 3), (3, 3), (3, 3), (4, 600_001)]
    assert len({r.score for r in found if r.n_tokens == 3}) == 1


def test_empty_table(spark):
    assert pitman_yor.score_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
