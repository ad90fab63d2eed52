import random
from collections import Counter

from starkeep.llm import repetition


def plain_measures(text):
    text = text or ""
    words = text.encode().split()
    triples = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) for k in range(3) if triples[tuple(words[i : i + 3])] > 1}
    lines = [line for line in text.split("\n") if line.encode().split()]
    n = len(words)
    failed = n < 50 or 100 * len(repeated) > 50 * n
    return n, sum(len(w.decode()) for w in words), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated), failed


def test_measures_match_a_plain_count(spark):
    rng = random.Random(1)
    texts = [None, "", "one", "a b", "a b c a b c", " x y \x1c z", "#|é|# " * 30, "same line here\n" * 40, " \n \n\n"]
    texts += [" ".join(rng.choices(["a", "bé", "c\n", "d|"], k=rng.randrange(200))) for _ in range(60)]
    texts += [" ".join(f"w{rng.randrange(10**6)}" for _ in range(n)) for n in (49, 50, 3000)]
    docs = spark.createDataFrame([(i, t, True) for i, t in enumerate(texts)], "doc_id long, text string, kept boolean")
    rows = {r.doc_id: r for r in repetition.measure_repetition(docs).collect()}
    for i, text in enumerate(texts):
        r = rows[i]
        found = r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed
        assert found == plain_measures(text), text
        assert not (r.kept and r.base_failed)
    assert rows[len(texts) - 1].kept and not rows[len(texts) - 3].kept
    kept = repetition.keep_unrepetitive(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if r.kept}
    assert repetition.measure_repetition(docs.limit(0)).count() == 0


def test_only_later_copies_count_as_repeated():
    heading = "how to keep bees in a small town garden"
    body = " ".join(f"w{i}" for i in range(120))
    found = repetition.measure(f"{heading}\n{body}\n{heading}")
    assert found.dup_window_share == len(heading.replace(" ", "")) / found.word_chars
    assert found.n_repeat_words == 2 * len(heading.split()) and found.kept
