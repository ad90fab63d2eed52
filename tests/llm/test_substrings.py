import random

import pytest

from starkeep.llm import substrings


def by_brute_force(rows):
    """Word by word: windows that start earlier, sought in a plain dictionary."""
    rows = sorted(rows, key=lambda r: (r[0], r[1] or ""))
    texts = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    first, out = {}, {}
    for doc_id, words in texts:
        gone = set()
        for i in range(len(words) - 19):
            if first.setdefault(tuple(words[i : i + 20]), (doc_id, i)) != (doc_id, i):
                gone.update(range(i, i + 20))
        out[doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


def made_up_texts(seed):
    """Random words with shared passages, long runs, periodic passages and odd rows."""
    rng = random.Random(seed)
    some = lambda n, v: [f"w{rng.randrange(v)}" for _ in range(n)]
    shared = [some(rng.choice([19, 20, 21, 40, 90]), 500) for _ in range(6)]
    shared += [["x"] * 30, ["a", "b"] * 15, some(4, 9) + ["x"] * 14 + some(6, 9), (["q"] * 6 + ["r"]) * 5]
    rows = [(0, None), (1, ""), (2, "one"), (3, " \t\n ")]
    for doc_id in range(4, 90):
        words = []
        for _ in range(rng.randrange(1, 7)):
            words += rng.choice(shared) if rng.random() < 0.5 else some(rng.randrange(60), rng.choice([3, 5000]))
        rows.append((doc_id, rng.choice([" ", "\n", "  "]).join(words)))
    rows += [(90 + i, rows[20 + i][1]) for i in range(5)]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("batch_bytes", [300, 8 << 20])
@pytest.mark.parametrize("seed", [1, 2])
def test_same_words_go_as_by_brute_force(spark, monkeypatch, seed, batch_bytes):
    monkeypatch.setattr(substrings, "BATCH_BYTES", batch_bytes)
    rows = made_up_texts(seed)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, batch string")
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in substrings.remove_repeated_passages(docs).collect()}
    assert found == by_brute_force(rows)


def test_empty_table(spark):
    assert substrings.remove_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("batch_bytes", [300, 8 << 20])
def test_a_text_without_an_id_comes_first(spark, monkeypatch, batch_bytes):
    monkeypatch.setattr(substrings, "BATCH_BYTES", batch_bytes)
    shared = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(5, shared), (None, f"a {shared}"), (7, "b")], "doc_id long, text string")
    found = {r.doc_id: r.n_removed for r in substrings.remove_repeated_passages(docs).collect()}
    assert found == {None: 0, 5: 60, 7: 0}
