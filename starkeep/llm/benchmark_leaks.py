"""Find benchmark items inside documents, a few edits included.

An item may differ from a passage by a share of its characters. Cut into one piece more
than the edits allowed, it leaves at least one piece untouched, so every match holds an
exact piece. All pieces are sought at once with a keyword automaton, and each hit is
verified with the bit-parallel edit distance of the whole item.

Case and white space don't count. Items without an id and null or empty ones are left out. Different
texts that share an item_id are sought one by one, and each that is found is reported.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.llm.common import free_name, map_column, save

#: Edits allowed, as a share of an item's characters.
MAX_ERROR = 0.05
#: Characters of the items that are sought in one pass; an automaton takes some 100 times as many bytes.
PASS_CHARACTERS = 1_000_000

LEAKS = "array<struct<item_id:long,distance:long,first_word:long,n_words:long>>"


def fold(text: str | None) -> str:
    """Lower-case words with single spaces between and around them."""
    words = (text or "").lower().split()
    return f" {' '.join(words)} " if words else ""


def pieces(item: str) -> Iterator[tuple[int, str]]:
    """The item cut into one piece more than the edits allowed, with their positions."""
    n = int(len(item) * MAX_ERROR) + 1
    cuts = [len(item) * i // n for i in range(n + 1)]
    return ((a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False))


def best_match(item: str, text: str) -> tuple[int, int]:
    """The least edit distance between ``item`` and a part of ``text``, and where that part ends.

    The columns of the distance table are kept as bits of vertical steps up and down.
    """
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    full, last = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, distance = full, 0, len(item)
    best = distance, 0
    for at, c in enumerate(text, 1):
        match = places.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right_up, right_down = down | ~(diagonal | up) & full, up & diagonal
        distance += bool(right_up & last) - bool(right_down & last)
        right_up, right_down = right_up << 1 & full, right_down << 1 & full
        up, down = right_down | ~(diagonal | right_up) & full, right_up & diagonal
        best = min(best, (distance, at))
    return best


def build(items: Iterable[tuple[int, str]]) -> ahocorasick.Automaton:
    """An automaton of all pieces; each leads to its items, as their number and what they are, and its positions in them."""
    owners: dict[str, list[tuple[int, int, int, str]]] = {}
    for number, (item_id, item) in enumerate(items):
        for at, piece in pieces(item):
            owners.setdefault(piece, []).append((number, at, item_id, item))
    automaton = ahocorasick.Automaton()
    for piece, found in owners.items():
        automaton.add_word(piece, (len(piece), found))
    automaton.make_automaton()
    return automaton


def places_to_verify(text: str, automaton: ahocorasick.Automaton) -> dict[tuple[int, int, str], list[list[int]]]:
    """Where each item may lie, as stretches of text. Those of neighbouring hits overlap and become one."""
    stretches: dict[tuple[int, int, str], list[list[int]]] = {}
    for end, (length, owners) in automaton.iter(text):
        for number, at, item_id, item in owners:
            allowed, start = int(len(item) * MAX_ERROR), end + 1 - length - at
            first, last = max(0, start - allowed), start + len(item) + allowed
            known = stretches.setdefault((number, item_id, item), [])
            if known and first <= known[-1][1] and last >= known[-1][0]:
                known[-1] = [min(first, known[-1][0]), max(last, known[-1][1])]
            else:
                known.append([first, last])
    return stretches


def find_leaks(text: str | None, automaton: ahocorasick.Automaton) -> list[dict]:
    """The best match of each item that lies in the text, by item_id; the first one of equally good ones."""
    folded, out = fold(text), []
    for (_, item_id, item), stretches in places_to_verify(folded, automaton).items():
        matches = []
        for first, last in stretches:
            distance, stop = best_match(item, folded[first:last])
            matches.append((distance, first + stop))
        distance, stop = min(matches)
        if distance <= int(len(item) * MAX_ERROR):
            first_word = folded.count(" ", 1, max(1, stop - len(item) + 1))
            out.append({"item_id": item_id, "distance": distance, "first_word": first_word, "n_words": item.count(" ") - 1})
    return sorted(out, key=lambda leak: leak["item_id"])


class Search:
    """Adds the items of one pass to the leaks found before. Each task builds the automaton once."""

    def __init__(self, items: Broadcast):
        self.items, self.automaton = items, None

    def __call__(self, texts: list, before: list) -> list:
        if not self.items.value:
            return before
        self.automaton = self.automaton or build(self.items.value)
        return [old + find_leaks(text, self.automaton) for text, old in zip(texts, before, strict=True)]


def with_leaks(docs: DataFrame, benchmark: DataFrame, name: str) -> DataFrame:
    """``docs`` with a column ``name`` of the items (item_id, text) found in ``text``.

    Each has its edit distance and the words that it takes, counted from the first word of
    the text. Large benchmarks are sought in several passes, so that a task never holds more
    than PASS_CHARACTERS of them by much.
    """
    items = benchmark.where(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select("item_id", "text").distinct()
    characters = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = characters // PASS_CHARACTERS + 1
    out = docs.withColumn(name, F.array().cast(LEAKS))
    for k in range(passes):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).collect()
        folded = [(item_id, fold(text)) for item_id, text in mine if fold(text)]
        sought = docs.sparkSession.sparkContext.broadcast(folded)
        if k:
            out = save(out, "leaks")

        out = map_column(out, ["text", name], name, Search(sought))
    return out


def find_benchmark_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, distance, first_word, n_words) for each item found in each row of ``docs``."""
    return with_leaks(docs.select("doc_id", "text"), benchmark, "leaks").select("doc_id", F.inline("leaks"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, with all their columns."""
    name = free_name(docs, "leaks")
    return with_leaks(docs, benchmark, name).where(F.size(name) == 0).drop(name)
