"""Quality rules on repetition: how much of a text lies in repeated word runs and lines.

Each text is judged on its own, so the work needs no shuffle and is spread as the
table's files are. A null text counts as empty and is rejected for its length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from starkeep.llm.common import filter_rows, map_rows, words_of

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: Largest share, in percent, of words inside repeated three-word windows.
MAX_REPEATED_WORDS = 50
#: Largest share of a text's word characters inside windows that repeat an earlier one, by words in a window.
MAX_WINDOW_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of a text's characters in lines that repeat an earlier one.
MAX_LINE_SHARE = 0.20

ROLL = np.uint64(0x9E3779B97F4A7C15)

SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "dup_line_share double, dup_window_share double, base_failed boolean, kept boolean"
)


@dataclass
class Measures:
    """What the rules look at; ``dup_window_share`` is that of the shortest window rated."""

    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    dup_line_share: float
    dup_window_share: float
    base_failed: bool
    kept: bool


def in_repeated_windows(hashes: np.ndarray, size: int, first_too: bool) -> np.ndarray:
    """Which words lie in a window of ``size`` words whose hash occurred before, or with ``first_too`` occurs again."""
    order = np.argsort(hashes, kind="stable")
    same = hashes[order[1:]] == hashes[order[:-1]]
    hit = np.zeros(len(hashes), np.int64)
    hit[order[1:][same]] = 1
    if first_too:
        hit[order[:-1][same]] = 1
    opened = np.zeros(len(hashes) + size, np.int64)
    opened[: len(hit)] += hit
    opened[size:] -= hit
    return np.cumsum(opened[:-1]) > 0


def measure(text: str | None) -> Measures:
    text = text or ""
    words = words_of(text)
    n = len(words)
    spaces = len(text.encode("utf-8", "surrogatepass")) - sum(map(len, words))
    word_chars = len(text) - spaces

    seen, dup_lines, dup_line_chars = set(), 0, 0
    for line in text.split("\n"):
        if line in seen:
            dup_lines += 1
            dup_line_chars += len(line)
        elif line.strip(" \t\x0b\x0c\r"):
            seen.add(line)

    repeated, shares = 0, dict.fromkeys(MAX_WINDOW_SHARE, 0.0)
    # Repeats are sought within one text only, so the hash may differ between processes.
    ids = np.fromiter(map(hash, words), np.int64, n).view(np.uint64)
    lengths, rolling = None, ids
    for size in range(2, min(n, max(MAX_WINDOW_SHARE)) + 1):
        rolling = rolling[:-1] * ROLL + ids[size - 1 :]
        if size != 3 and size not in shares:
            continue
        covered = in_repeated_windows(rolling, size, first_too=size == 3)
        if not covered.any():
            break  # then no longer window repeats either
        if size == 3:
            repeated = int(covered.sum())
        else:
            if lengths is None:
                lengths = np.fromiter((len(w.decode("utf-8", "surrogatepass")) for w in words), np.int64, n)
            shares[size] = float(lengths[covered].sum() / word_chars)

    line_share = dup_line_chars / len(text) if text else 0.0
    failed = n < MIN_WORDS or 100 * repeated > MAX_REPEATED_WORDS * n
    kept = not failed and line_share <= MAX_LINE_SHARE and all(shares[k] <= v for k, v in MAX_WINDOW_SHARE.items())
    return Measures(
        n, word_chars, sum(map(text.count, SYMBOLS)), dup_lines, repeated, line_share, shares[min(shares)], failed, kept
    )


def measure_repetition(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs`` (doc_id, text) with its measures and the verdict ``kept``."""

    def work(ids, texts):
        measures = [vars(measure(text)) for text in texts]
        return [ids, *([m[name] for m in measures] for name in Measures.__annotations__)]

    return map_rows(docs.select("doc_id", "text"), SCHEMA, work)


def keep_unrepetitive(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass the rules, with all their columns."""
    return filter_rows(docs, "text", lambda text: measure(text).kept)
