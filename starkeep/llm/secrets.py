"""Secrets in texts, and which of them look live.

Patterns find the places. A value that many owners hold is an example copied from
documentation; one that a single owner holds, and that looks random, may still open
something. So the values' hashes are counted over the whole corpus, by distinct
owners and repositories, and owner-specific ones are marked ``live``.

A null text counts as empty. A null owner or repository counts as one of its own.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starkeep.llm.common import map_rows, save

KINDS = ("assign", "access", "hex", "live", "github", "slack", "stripe", "google", "jwt")
ASSIGN = re.compile(
    r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
#: Credentials that name their issuer or carry their own structure.
ISSUED = re.compile(
    r"\b(?:(?P<github>gh[pousr]_[A-Za-z0-9]{36,})|(?P<slack>xox[abprs]-[A-Za-z0-9-]{20,})"
    r"|(?P<stripe>sk_live_[A-Za-z0-9]{16,})|(?P<google>AIza[A-Za-z0-9_-]{35})"
    r"|(?P<jwt>eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}))"
)
#: A value held by more owners or repositories than this is a copied example.
MAX_OWNERS, MAX_REPOSITORIES = 2, 20
#: Bits a character that a random-looking value has at least.
MIN_ENTROPY = 3.0

SPAN = "struct<start:long,kind:int,end:long>"
FOUND = f"row long, doc_id long, owner string, repository string, spans array<{SPAN}>, " \
    "candidates array<struct<start:long,end:long,value:string>>"


def looks_random(value: str) -> bool:
    """Letters and digits mixed, without much repetition."""
    if len(value) < 12 or value.isalpha() or value.isdigit():
        return False
    return -sum(n / len(value) * math.log2(n / len(value)) for n in Counter(value).values()) >= MIN_ENTROPY


def find_spans(text: str | None) -> tuple[list[tuple[int, int, int]], list[tuple[int, int, str]]]:
    """(start, kind, end) of each secret, and (start, end, hash) of each value that looks random."""
    text = text or ""
    spans, values = [], {}
    for m in ASSIGN.finditer(text):
        if len(m[2]) >= 12:
            spans.append((m.start(), 0, m.end()))
            values[m.span(2)] = m[2]
    for kind, pattern in ((1, ACCESS), (2, HEX)):
        for m in pattern.finditer(text):
            spans.append((m.start(), kind, m.end()))
            values[m.span()] = m[0]
    for m in ISSUED.finditer(text):
        spans.append((m.start(), KINDS.index(m.lastgroup), m.end()))
        values[m.span()] = m[0]
    random = [(*at, hashlib.sha256(v.encode()).hexdigest()[:32]) for at, v in sorted(values.items()) if looks_random(v)]
    return sorted(spans), random


def find_secrets(docs: DataFrame, owner: str, repository: str | None = None) -> DataFrame:
    """(doc_id, spans) for each row of ``docs``: spans are (start, kind, end), by start and then kind.

    Positions count code points, ``end`` is exclusive, and ``kind`` indexes KINDS.
    Without a column for the repository, the number of owners alone decides what is live.
    """

    def work(rows, ids, owners, repositories, texts):
        found = [find_spans(text) for text in texts]
        as_structs = lambda names, items: [dict(zip(names, item, strict=True)) for item in items]
        return [
            rows, ids, owners, repositories,
            [as_structs(("start", "kind", "end"), spans) for spans, _ in found],
            [as_structs(("start", "end", "value"), values) for _, values in found],
        ]

    text_of = lambda name: (F.col(name) if name else F.lit(None)).cast("string")
    found = save(
        map_rows(
            docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", text_of(owner).alias("owner"),
                        text_of(repository).alias("repository"), "text"),
            FOUND, work,
        ),
        "secrets",
    )
    candidates = found.select("row", "owner", "repository", F.inline("candidates"))
    live = (
        candidates.select("value", "owner", "repository").distinct()
        .groupBy("value", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
        .where((F.col("owners") <= MAX_OWNERS) & (F.col("repositories") <= MAX_REPOSITORIES))
    )
    marked = (
        candidates.join(live.select("value"), "value")
        .groupBy("row")
        .agg(F.collect_list(F.struct("start", F.lit(KINDS.index("live")).alias("kind"), "end")).alias("live"))
    )
    added = F.coalesce("live", F.array().cast(f"array<{SPAN}>"))
    return found.join(marked, "row", "left").select("doc_id", F.array_sort(F.concat("spans", added)).alias("spans"))
