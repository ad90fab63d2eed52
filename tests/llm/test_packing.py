import os
import zlib
from collections import defaultdict

import numpy as np
import pytest

from starkeep.llm import packing

tokenizers = pytest.importorskip("tokenizers")
FOLDER = os.environ["TOKENIZER_DIR"]

# Made-up texts: plain, empty, null, odd white space, mixed scripts, one long word and a long text.
TEXTS = [
    "The cat sat.", "", None, "a  b \n\n c\t\td \x1c e ", " lead", "été 東京 don't 12,5 <|endoftext|>", "x" * 5000,
    *(" ".join(f"word{i * j}" for i in range(40 * j)) for j in range(1, 30)),
]


@pytest.fixture(scope="module")
def pieces(spark):
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(TEXTS)], "doc_id long, text string, ids string")
    return packing.pack(docs.repartition(3), os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).collect()


def test_documents_are_whole_and_tokenised_as_by_the_other_library(pieces):
    tokenizer = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    found = defaultdict(list)
    for piece in pieces:
        found[piece.doc_id].append(piece)
    for doc_id, text in enumerate(TEXTS):
        mine = sorted(found[doc_id], key=lambda p: p.start)
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert b"".join(p.ids for p in mine) == np.array(ids, "<u4").tobytes()
        assert [p.start for p in mine] == np.cumsum([0, *(p.length for p in mine)])[:-1].tolist()
        assert {p.doc_tokens for p in mine} == {len(ids)}


def test_sequences_are_gapless_and_full_but_for_one_a_task(pieces):
    sequences = defaultdict(list)
    for piece in pieces:
        sequences[piece.sequence_id].append(piece)
    totals = []
    for mine in sequences.values():
        mine.sort(key=lambda p: p.offset)
        assert [p.offset for p in mine] == np.cumsum([0, *(p.length for p in mine)])[:-1].tolist()
        totals.append(sum(p.length for p in mine))
    assert max(totals) <= packing.CAPACITY
    assert sum(total < packing.CAPACITY for total in totals) <= 3


def test_long_runs_of_white_space():
    mine = packing.Tokenizer(os.path.join(FOLDER, "byte_bpe_50k.tiktoken"))
    other = tokenizers.Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    run = " \n\u3000" * 500_000
    for text in (f"a{run}b c{run}", f"{run}\tb", f"{run}<|endoftext|>{run} <|endoftext|>", f"a{run}\x1c{run}\n!"):
        ids = [*other.encode(text, add_special_tokens=False).ids, 1]
        assert mine.encode(text) == np.array(ids, "<u4").tobytes()


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(docs, os.path.join(FOLDER, "byte_bpe_50k.tiktoken")).count() == 0


def test_checksums_of_binary_ids_match(spark, pieces):
    row = spark.createDataFrame([(bytearray(pieces[0].ids),)], "ids binary").selectExpr("crc32(ids) c").first()
    assert row.c == zlib.crc32(pieces[0].ids)
