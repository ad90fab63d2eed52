import random

import xxhash

from starkeep.llm import simhash


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    """The smallest reachable id of each, by comparing all pairs."""
    out, left = {}, dict(prints)
    while left:
        group, queue = [], [left.popitem()]
        while queue:
            i, f = queue.pop()
            group.append(i)
            near = {j: g for j, g in left.items() if (f ^ g).bit_count() <= 3}
            queue += near.items()
            left = {j: g for j, g in left.items() if j not in near}
        out |= dict.fromkeys(group, min(group))
    return out


def test_groups_match_a_comparison_of_all_pairs(spark):
    rng = random.Random(2)
    rows = [(0, None), (1, ""), (2, " \n"), (3, "One"), (4, "one two"), (5, "É é ONE")]
    texts = [[f"w{rng.randrange(9999)}" for _ in range(300)] for _ in range(8)]
    for doc_id in range(6, 150):
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(5)):
            words[rng.randrange(300)] = "changed"
        rows.append((doc_id, " ".join(words)))
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, fingerprint int")
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.group_near_copies(docs).collect()}
    prints = {i: plain_fingerprint(text) for i, text in rows}
    expected = components(prints)
    assert found == {i: (f"{f:016x}", expected[i]) for i, f in prints.items()}
    kept = sorted(r.doc_id for r in simhash.drop_near_copies(docs).collect())
    assert kept == sorted(set(expected.values()))


def test_crowded_groups_are_cut_further_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(simhash, "CROWD", 5)
    rng = random.Random(4)
    start = rng.getrandbits(64)
    prints = {start}
    for _ in range(120):
        prints.add(rng.choice(sorted(prints)) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    prints |= {rng.getrandbits(64) for _ in range(50)}
    rows = list(enumerate(sorted(prints)))
    signed = [(i, f - (1 << 64) if f >> 63 else f) for i, f in rows]
    found = simhash.clusters(spark.createDataFrame(signed, "doc_id long, fingerprint long")).collect()
    by_print = {r.fingerprint: r.component_id for r in found}
    assert {i: by_print[f] for i, f in signed} == components(dict(rows))


def test_rows_that_repeat_an_id_count_once(spark):
    docs = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (None, "x y z")], "doc_id long, text string")
    assert simhash.drop_near_copies(docs).count() == 2
    assert simhash.group_near_copies(docs.limit(0)).count() == 0


def test_different_texts_stay_whatever_their_ids(spark):
    rows = [(None, "a b c"), (None, "x y z"), (None, "x y z"), (1, "one two three"), (1, "four five six")]
    kept = simhash.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r.text for r in kept) == sorted({text for _, text in rows})
