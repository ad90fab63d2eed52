import random

from starkeep.llm import periods


def plain_runs(words):
    """Every run, found by comparing the words at every distance."""
    found = []
    for lag in range(1, len(words) // 3 + 1):
        start = None
        for i in range(len(words) - lag + 1):
            same = i < len(words) - lag and words[i] == words[i + lag]
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i - start + lag
                run = words[start : start + length]
                smaller = any(all(a == b for a, b in zip(run, run[p:], strict=False)) for p in range(1, lag))
                if length >= max(24, 3 * lag) and not smaller:
                    found.append((start, length, lag))
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_match_a_plain_search():
    rng, total = random.Random(3), 0
    for _ in range(400):
        words = [b"%d" % rng.randrange(rng.randrange(1, 5)) for _ in range(rng.randrange(180))]
        for _ in range(rng.randrange(3)):
            period = rng.randrange(1, 50)
            start = rng.randrange(period, 60)
            for i in range(start, min(len(words), start + rng.randrange(150))):
                words[i] = words[i - period]
        expected = plain_runs(words)
        total += len(expected)
        assert periods.find_runs(words) == expected
    assert total > 100


def test_one_period_of_each_run_stays(spark):
    tale = [f"w{i}" for i in range(40)]
    looped = tale + ["tick", "tock"] * 15 + ["end"]
    texts = [None, "", "a", " ".join(tale), "\n".join(looped), " ".join(looped), "x " * 300_000]
    docs = spark.createDataFrame([(i if i != 3 else None, t, "kept by nobody") for i, t in enumerate(texts)], "doc_id int, text string, runs string")
    rows = {r.doc_id: r for r in periods.collapse_runs(docs.union(docs.where("doc_id = 2"))).collect()}
    assert [rows[i].kept for i in (0, 1, 2, None)] == ["", "", "a", " ".join(tale)] and not rows[None].runs
    assert rows[4].kept == rows[5].kept == " ".join([*tale, "tick", "tock", "end"])
    assert rows[4].strongest == (40, 30, 2) and rows[0].strongest is None
    assert rows[6].kept == "x" and rows[6].runs == [(0, 300_000, 1)]
    assert periods.collapse_runs(docs.union(docs)).count() == 2 * len(texts)
    assert periods.collapse_runs(docs.limit(0)).count() == 0
