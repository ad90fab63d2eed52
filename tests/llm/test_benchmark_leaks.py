import random
import time

from starkeep.llm import benchmark_leaks


def plain_best(item, text):
    """The least edit distance to a part of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance_matches_the_full_table():
    rng = random.Random(1)
    some = lambda n: "".join(rng.choices("abc", k=n))
    for _ in range(200):
        item, text = some(rng.randrange(1, 80)), some(rng.randrange(90))
        assert benchmark_leaks.best_match(item, text)[0] == plain_best(item, text)


def test_items_are_found_with_few_edits_only(spark, monkeypatch):
    rng = random.Random(2)
    some = lambda n: " ".join(f"w{rng.randrange(10**5)}" for _ in range(n))
    items = [(i, some(40)) for i in range(6)] + [(6, None), (7, "  ")]
    spoilt = items[1][1].replace("w", "v", 3)
    docs = [(0, f"{some(30)}\n{items[0][1].upper()} {some(5)}"), (1, f"{spoilt} {some(9)}"), (2, some(90)), (3, None), (4, ""),
            (5, items[2][1].replace("w", "v", 30)), (6, f"{items[3][1]}\t{items[4][1]}")]
    docs = spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, leaks int")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for size in (1_000_000, 500):
        monkeypatch.setattr(benchmark_leaks, "PASS_CHARACTERS", size)
        found = benchmark_leaks.find_benchmark_leaks(docs, benchmark).collect()
        assert sorted((r.doc_id, r.item_id, r.distance) for r in found) == [(0, 0, 0), (1, 1, 3), (6, 3, 0), (6, 4, 0)]
        assert {r.first_word for r in found if r.doc_id == 0} == {30}
    kept = benchmark_leaks.drop_leaks(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4, 5]
    assert benchmark_leaks.find_benchmark_leaks(docs, benchmark.limit(0)).count() == 0


def test_search_finds_what_comparing_everything_finds():
    rng = random.Random(8)
    some = lambda n, letters="abcdefgh": "".join(rng.choices(f"{letters} ", k=n))
    # Ids repeat, with texts that begin alike.
    items = [(i // 2, benchmark_leaks.fold(f"shared start {some(rng.randrange(30, 120))}")) for i in range(12)]
    automaton, total = benchmark_leaks.build(items), 0
    for _ in range(60):
        text = list(some(150) + rng.choice(items)[1] + some(40) + rng.choice(items)[1])
        for _ in range(rng.randrange(12)):
            text[rng.randrange(len(text))] = rng.choice("abc")
        text = "".join(text)
        folded = benchmark_leaks.fold(text)
        expected = sorted((i, d) for i, item in items if (d := plain_best(item, folded)) <= int(len(item) * benchmark_leaks.MAX_ERROR))
        total += len(expected)
        assert sorted((f["item_id"], f["distance"]) for f in benchmark_leaks.find_leaks(text, automaton)) == expected
    assert total > 60


def test_long_repetitive_text_is_searched_in_one_sweep():
    item = benchmark_leaks.fold("spam " * 60 + "and then the end of it " * 5)
    start = time.perf_counter()
    assert benchmark_leaks.find_leaks("spam " * 200_000, benchmark_leaks.build([(1, item)])) == []
    assert time.perf_counter() - start < 60
