"""Pack tokenised documents into training sequences of one length.

Harmonic packing: a document is cut into pieces whose lengths are the capacity over
1, 2, 4 and so on, so that a sequence always holds the same number of pieces of one
class and is full. What is shorter than the smallest class is packed next-fit. Every
task packs its own rows without a shuffle; only its last sequence can stay short.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starkeep.llm.common import ROWS_AT_ONCE, record_batch

CAPACITY = 2048
#: Pieces in a sequence, by class; the last one's pieces have 64 tokens.
CLASSES = (1, 2, 4, 8, 16, 32)
END_OF_DOCUMENT = np.array([1], "<u4").tobytes()
#: How the tokenizer cuts a text before it looks words up.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The tokenizer's marker, which is one token wherever a text has it.
MARKERS = {"<|endoftext|>": 50256}
#: White space on which the cutting pattern can run out of stack.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")

SCHEMA = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Tokenizer:
    """A byte-level tokenizer from its rank file: a token in base 64 and its id on each line."""

    def __init__(self, path: str):
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.texts = tiktoken.Encoding(path, pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=MARKERS)
        self.uncut = tiktoken.Encoding(path, pat_str="(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def _ids(self, text: str) -> bytes:
        return self.texts.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()

    def _by_long_spaces(self, text: str) -> Iterator[bytes]:
        """The pattern takes a run of white space whole, but for its last character where a word follows."""
        at = 0
        for run in LONG_SPACE.finditer(text):
            whole = run.end() == len(text) or text.startswith(tuple(MARKERS), run.end())
            end = run.end() if whole else run.end() - 1
            yield self._ids(text[at : run.start()])
            yield self.uncut.encode_to_numpy(text[run.start() : end]).astype("<u4").tobytes()
            at = end
        yield self._ids(text[at:])

    def encode(self, text: str | None) -> bytes:
        """The ids of the text and of its end, as little-endian 32-bit numbers."""
        try:
            ids = self._ids(text or "")
        except ValueError:  # out of stack
            ids = b"".join(self._by_long_spaces(text))
        return ids + END_OF_DOCUMENT


class Packer:
    """The sequences of one task: full ones are given out as (sequence_id, pieces)."""

    def __init__(self, first_id: int):
        self.next_id = first_id
        self.open: dict[int, list] = {CAPACITY // n: [] for n in CLASSES}
        self.rest: list = []
        self.room = CAPACITY

    def _close(self, pieces: list) -> Iterator[tuple]:
        offset = 0
        for doc_id, start, ids, total in pieces:
            yield doc_id, start, len(ids) // 4, ids, total, self.next_id, offset
            offset += len(ids) // 4
        self.next_id += 1

    def _append(self, doc_id, start: int, ids: bytes, total: int) -> Iterator[tuple]:
        """Next-fit with a cut where a sequence is full."""
        while ids:
            part, ids = ids[: 4 * self.room], ids[4 * self.room :]
            self.rest.append((doc_id, start, part, total))
            start += len(part) // 4
            self.room -= len(part) // 4
            if not self.room:
                yield from self._close(self.rest)
                self.rest, self.room = [], CAPACITY

    def add(self, doc_id, ids: bytes) -> Iterator[tuple]:
        total, start = len(ids) // 4, 0
        for size, pieces in self.open.items():
            while total - start >= size:
                pieces.append((doc_id, start, ids[4 * start : 4 * (start + size)], total))
                start += size
                if len(pieces) * size == CAPACITY:
                    yield from self._close(pieces)
                    pieces.clear()
        yield from self._append(doc_id, start, ids[4 * start :], total)

    def finish(self) -> Iterator[tuple]:
        for pieces in self.open.values():
            for piece in pieces:
                yield from self._append(*piece)
        if self.rest:
            yield from self._close(self.rest)


def pack(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The pieces of all documents: which sequence holds which tokens of which document, and where.

    ``ids`` has the piece's tokens as little-endian 32-bit numbers; each document ends with
    token 1, so an empty or null text has that one. ``tokenizer`` is a rank file that
    every executor can open.
    """
    arrow = to_arrow_schema(StructType.fromDDL(SCHEMA))

    def run(batches):
        encode = Tokenizer(tokenizer).encode
        packer = Packer(TaskContext.get().partitionId() << 33)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS_AT_ONCE):
                ids, texts = (column.to_pylist() for column in batch.slice(at, ROWS_AT_ONCE).columns)
                pieces = [p for doc_id, text in zip(ids, texts, strict=True) for p in packer.add(doc_id, encode(text))]
                if pieces:
                    yield record_batch(arrow, list(zip(*pieces, strict=True)))
        if pieces := list(packer.finish()):
            yield record_batch(arrow, list(zip(*pieces, strict=True)))

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)
