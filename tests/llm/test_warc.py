import base64
import datetime
import hashlib
import random

from starkeep.llm import warc


def test_loser_tree_merges_runs():
    rng = random.Random(1)
    for k in range(9):
        runs = [sorted((rng.randrange(9), "", rng.randrange(99)) for _ in range(rng.randrange(7))) for _ in range(k)]
        assert list(warc.LoserTree(runs)) == sorted(sum(runs, []))


def test_pages_survive_the_round_trip(spark):
    end = "\r\n\r\n"
    texts = [None, "", "é" * 9, end, f"a{end}WARC/1.1{end}", "\r\n", "x\r\n", "\n\r\n\r\n\r", "same", "same", "same", "z" * 99_999]
    at = datetime.datetime(2024, 5, 1)
    rows = [(i, [None, "http://B.example.com/x y", "http://a.example.com/"][i % 3], t, at, "n") for i, t in enumerate(texts)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, captured_at timestamp, digest string")
    found = warc.archive_and_index(pages.repartition(3)).collect()
    assert [(r.url_key, r.captured_at, r.page_id) for r in found] == sorted((r.url_key, r.captured_at, r.page_id) for r in found)
    data = [(t or "").encode() for t in texts]
    for r in found:
        payload = data[r.page_id]
        last = max(i for i, other in enumerate(data) if other == payload)
        assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r.record_type, r.refers_to) == (("response", None) if last == r.page_id else ("revisit", last))
    assert len(found) == len(texts)
    assert warc.archive_and_index(pages.limit(0)).count() == 0
