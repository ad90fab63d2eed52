"""Find stretches of text that repeat themselves with a fixed period, and keep one period of each.

A run is a stretch of words in which words ``period`` apart are equal, for the smallest such
period; it is as long as it can be, at least ``MIN_WORDS`` words and ``MIN_COPIES`` periods.

Seeds are found by indexing word sequences of k words for k = 16, 32, 64, ... A run of at most k
words' period, and more than half of k (the first k takes all shorter ones), matches itself one
period later over k words or more, so some sequence of k words occurs at both ends of
a period. No occurrence lies between the two, or the run would have a smaller period; pairs of
neighbouring occurrences are therefore enough. Each pair is extended along its diagonal, unless
an earlier extension at the same lag has already covered it.
"""

from __future__ import annotations

from fractions import Fraction
from itertools import count
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from starkeep.llm.common import map_rows, words_of

MIN_WORDS = 24
MIN_COPIES = 3

#: Words of the shortest seed: any run matches itself one period later over at least so many.
SEED = min(max(MIN_WORDS - lag, (MIN_COPIES - 1) * lag) for lag in range(1, MIN_WORDS))


class Run(NamedTuple):
    start: int
    length: int
    period: int


def _agreement(ids: np.ndarray, at: int, lag: int, forward: bool) -> int:
    """How many words from ``at`` on (or before it) equal the ones ``lag`` later, without a break."""
    room = len(ids) - lag - at if forward else at
    done, step = 0, 64
    while done < room:
        step = min(step, room - done)
        low = at + done if forward else at - done - step
        unlike = np.flatnonzero(ids[low : low + step] != ids[low + lag : low + lag + step])
        if len(unlike):
            return done + int(unlike[0] if forward else step - 1 - unlike[-1])
        done, step = done + step, 4 * step
    return done


def _seeds(names: np.ndarray, shortest: int, longest: int) -> zip:
    """Neighbouring occurrences of equal names, as (place, lag) by place, with lags in the given range."""
    order = np.argsort(names, kind="stable")
    lag = np.diff(order)
    found = (np.diff(names[order]) == 0) & (lag >= shortest) & (lag <= longest)
    places, lags = order[:-1][found], lag[found]
    by_place = np.argsort(places)
    return zip(places[by_place].tolist(), lags[by_place].tolist(), strict=True)


def find_runs(words: list[bytes]) -> list[Run]:
    """All runs of a text, by start, then period."""
    if len(words) < MIN_WORDS:
        return []
    first: dict[bytes, int] = {}
    ids = np.fromiter(map(first.setdefault, words, count()), np.int64, len(words))
    names, size, shortest, runs = ids, 1, 1, []
    while len(names) > size:
        pairs = names[:-size] * len(words) + names[size:]
        names, size = np.unique(pairs, return_inverse=True)[1], 2 * size
        if names.max() + 1 == len(names):
            break  # no sequence of this length occurs twice, and so no longer one
        if size < SEED:
            continue
        covered: dict[int, int] = {}
        for place, lag in _seeds(names, shortest, size):
            if place < covered.get(lag, 0):
                continue
            start = place - _agreement(ids, place, lag, forward=False)
            covered[lag] = place + _agreement(ids, place, lag, forward=True)
            length = covered[lag] + lag - start
            if length >= max(MIN_WORDS, MIN_COPIES * lag):
                runs.append(Run(start, length, lag))
        shortest = size + 1
    return sorted(runs, key=lambda run: (run.start, run.period))


def collapse(words: list[bytes], runs: list[Run]) -> bytes:
    """The words without those that any run holds after its first period, joined by one space."""
    if not runs:
        return b" ".join(words)
    edges = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        edges[run.start + run.period] += 1
        edges[run.start + run.length] -= 1
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()])


def collapse_runs(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): its runs, the strongest one, and the text with them collapsed.

    ``strongest`` has the most periods (then the least start, then the least period) and is null in
    texts without runs. ``kept`` has one space between words. Null and empty texts have no words. Rows are
    judged one by one, so repeated rows and null ids stay as they are; other columns are left out.
    """

    def work(ids, texts):
        split = [words_of(text) for text in texts]
        runs = [find_runs(words) for words in split]
        most = lambda run: (-Fraction(run.length, run.period), run.start, run.period)
        strongest = [min(found, key=most, default=None) for found in runs]
        kept = [collapse(words, found).decode("utf-8", "replace") for words, found in zip(split, runs, strict=True)]
        return ids, [len(words) for words in split], runs, strongest, kept

    run = "struct<start: long, length: long, period: long>"
    key = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {key}, n_words long, runs array<{run}>, strongest {run}, kept string"
    return map_rows(docs.select("doc_id", "text"), schema, work)
