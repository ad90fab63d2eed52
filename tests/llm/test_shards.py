from collections import Counter, defaultdict

import numpy as np
import pytest

from starkeep.llm import shards


def plain_jump(key, count):
    """The published algorithm for one key."""
    shard, following = -1, 0
    while following < count:
        shard = following
        key = (key * 2862933555777941757 + 1) % 2**64
        following = int((shard + 1) * (2**31 / ((key >> 33) + 1)))
    return shard


def test_jumps_match_the_plain_algorithm():
    keys = np.random.default_rng(2).integers(-(2**63), 2**63 - 1, 2000)
    for count in (1, 2, 24, 1000):
        assert shards.jump(keys, count).tolist() == [plain_jump(int(key) % 2**64, count) for key in keys]


def test_rows_fill_their_shards_without_gaps_and_move_only_into_the_new_one(spark):
    # A third of the rows has no key, some keys repeat, and two columns have the names of added ones.
    rows = [(None if i % 3 == 0 else i - i % 5, f"t{i}", -1, "x") for i in range(6000)]
    given = spark.createDataFrame(rows, "id long, text string, slot int, part string").repartition(7)
    found = shards.assign_shards(given, ["id"], shards=10)
    assert found.columns == ["id", "text", "part", "shard", "slot", "grown_shard"]
    slots, shard_of = defaultdict(list), defaultdict(set)
    got = found.collect()
    for r in got:
        slots[r.shard].append(r.slot)
        shard_of[r.id].add((r.shard, r.grown_shard))
        assert r.grown_shard in (r.shard, 10)
    assert sorted(r.text for r in got) == sorted(r[1] for r in rows)
    assert all(len(places) == 1 for places in shard_of.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = Counter(next(iter(places))[0] for places in shard_of.values())
    assert set(sizes) == set(range(10)) and max(sizes.values()) < 1.5 * min(sizes.values())
    moved = sum(next(iter(places))[1] == 10 for places in shard_of.values())
    assert 0.05 < moved / len(shard_of) < 0.13
    assert shards.assign_shards(given.limit(0), ["id"], shards=3).count() == 0
    with pytest.raises(ValueError):
        shards.assign_shards(given, ["id"], shards=0)
