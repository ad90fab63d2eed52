"""Web archives of pages, and an index of their captures in order.

Pages are written as WARC records in gzip files and read back. A page whose payload is
equal to that of a later page is stored without it, as a revisit of that page. The
index of each archive file is a run sorted by URL key and time; the runs are then dealt
out by ranges of both and merged by a loser tree, so that all captures of a URL follow
each other in time, over all partitions.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterable, Iterator
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starkeep.llm.common import record_batch, save
from starkeep.sources.storage import new_work_folder

#: What ends a record and, inside one, the header and the HTTP header.
END = "\r\n\r\n"
#: Pages with payloads of fewer bytes are all stored whole.
LEAST_REVISIT_BYTES = 0
RECORDS_PER_FILE = 8192
#: Captures that one task merges, on average.
CAPTURES_PER_RANGE = 1_000_000

CAPTURES = (
    "url_key string, captured_at string, page_id long, payload_bytes long, payload_digest string, "
    "record_type string, refers_to long, archive string, position long"
)


def base32_sha1(text: Column) -> Column:
    """The SHA-1 in base 32, five hexadecimal digits at a time."""
    digits = F.sha1(text)
    parts = [F.lpad(F.conv(F.substring(digits, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def archive_records(pages: DataFrame) -> DataFrame:
    """One WARC record, without its end, for each row of ``pages`` (page_id, url, html, captured_at).

    A null html counts as empty and a null url as about:blank. Rows that repeat a page_id and
    its payload are of one kind.
    """
    pages = pages.select(
        "page_id",
        F.regexp_replace(F.coalesce("url", F.lit("about:blank")), r"[\s\x00-\x1f]", "%20").alias("url"),
        F.coalesce("html", F.lit("")).alias("html"),
        F.date_format(F.coalesce("captured_at", F.timestamp_seconds(F.lit(0))), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("date"),
    ).withColumns({"size": F.octet_length("html"), "digest": base32_sha1(F.col("html"))})
    latest = (
        pages.where(F.col("size") >= LEAST_REVISIT_BYTES)
        .groupBy("digest")
        .agg(F.max("page_id").alias("latest"), F.min("page_id").alias("first"))
        .where("first < latest")
        .select("digest", "latest")
    )
    pages = pages.join(latest, "digest", "left")
    revisit = F.coalesce(F.col("page_id") < F.col("latest"), F.lit(False))
    payload = F.when(revisit, "").otherwise(F.col("html"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), "size", F.lit(END))
    header = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: <urn:page:"), "page_id", F.lit(">")),
        F.concat(F.lit("WARC-Date: "), "date"),
        F.concat(F.lit("WARC-Target-URI: "), "url"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: <urn:page:"), "latest", F.lit(">"))),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.octet_length(payload)),
    )
    return pages.select(F.concat(header, F.lit(END), http, payload).alias("value"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Store ``pages`` as gzip-compressed WARC files in ``folder``."""
    archive_records(pages).write.option("lineSep", END).option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE
    ).text(folder)


def url_key(url: str) -> str:
    """The URL with its host reversed, so that pages of one site sort together."""
    parts = urlsplit(url.lower())
    host = ",".join(reversed(re.sub(r"^www\d*\.", "", parts.netloc.partition(":")[0]).split(".")))
    return f"{host}){parts.path or '/'}{'?' + parts.query if parts.query else ''}"


def parse(parts: Iterable[bytes]) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(position, header, block) of each record in an archive that comes in ``parts``."""
    data, at = bytearray(), 0
    parts = iter(parts)
    end = END.encode()
    for part in parts:
        data += part
        head = data.find(end)
        if head < 0:
            continue
        lines = data[:head].decode().split("\r\n")
        header = dict(line.split(": ", 1) for line in lines[1:])
        size = head + 2 * len(end) + int(header["Content-Length"])
        while len(data) < size:
            data += next(parts)
        yield at, header, bytes(data[head + len(end) : size - len(end)])
        del data[:size]
        at += size


def capture(archive: str, position: int, header: dict[str, str], block: bytes) -> tuple:
    """An index entry; the digest of a stored payload is taken anew."""
    http, _, payload = block.partition(END.encode())
    digest = header["WARC-Payload-Digest"].removeprefix("sha1:")
    if header["WARC-Type"] == "response":
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    number = lambda name: int(header[name][len("<urn:page:") : -1]) if name in header else None
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    key = url_key(header["WARC-Target-URI"])
    return (
        key, header["WARC-Date"], number("WARC-Record-ID"), size, digest, header["WARC-Type"],
        number("WARC-Refers-To"), archive, position,
    )


def read_captures(df: DataFrame) -> DataFrame:
    """The index entries of archives read as ``value`` and ``archive``; sorted within each archive."""
    arrow = to_arrow_schema(StructType.fromDDL(CAPTURES))

    def run(batches):
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        ahead = next(rows, None)
        while ahead:
            archive = ahead[1]

            def parts(archive=archive):
                nonlocal ahead
                while ahead and ahead[1] == archive:
                    yield (ahead[0] + END).encode()
                    ahead = next(rows, None)

            entries = sorted(capture(archive, *record) for record in parse(parts()))
            if entries:
                yield record_batch(arrow, list(zip(*entries, strict=True)))

    return df.mapInArrow(run, CAPTURES)


class LoserTree:
    """Merges sorted runs; each step compares one entry for each level of the tree.

    An inner node keeps the run that lost there, and the winner is kept at the top.
    """

    def __init__(self, runs: list[Iterable[tuple]]):
        self.runs = [iter(run) for run in runs]
        self.heads = [next(run, None) for run in self.runs]
        self.losers = [-1] * max(1, len(runs))
        for run in range(len(runs)):
            self._play(run)

    def _beats(self, one: int, other: int) -> bool:
        a, b = self.heads[one], self.heads[other]
        return b is None or a is not None and (a[:3], one) < (b[:3], other)

    def _play(self, run: int) -> None:
        node = (run + len(self.runs)) // 2
        while node:
            if self.losers[node] < 0:  # the first of the two that meet here waits for the other
                self.losers[node] = run
                return
            if self._beats(self.losers[node], run):
                self.losers[node], run = run, self.losers[node]
            node //= 2
        self.losers[0] = run

    def __iter__(self) -> Iterator[tuple]:
        while self.runs and (head := self.heads[self.losers[0]]) is not None:
            yield head
            winner = self.losers[0]
            self.heads[winner] = next(self.runs[winner], None)
            self._play(winner)


def merge_captures(captures: DataFrame) -> DataFrame:
    """All captures in the order of URL key, time and page, from one partition to the next."""
    arrow = to_arrow_schema(StructType.fromDDL(CAPTURES))
    ranges = captures.count() // CAPTURES_PER_RANGE + captures.sparkSession.sparkContext.defaultParallelism

    def run(batches):
        runs: dict[str, list[tuple]] = {}
        for batch in batches:
            for row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                runs.setdefault(row[7], []).append(row)
        merged: list[tuple] = []
        for entry in LoserTree([sorted(entries) for _, entries in sorted(runs.items())]):
            merged.append(entry)
            if len(merged) == 10_000:
                yield record_batch(arrow, list(zip(*merged, strict=True)))
                merged = []
        if merged:
            yield record_batch(arrow, list(zip(*merged, strict=True)))

    return captures.repartitionByRange(ranges, "url_key", "captured_at", "page_id").mapInArrow(run, CAPTURES)


def archive_and_index(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as archives to the shared folder and return the index of what was written."""
    spark, folder = pages.sparkSession, new_work_folder(pages.sparkSession, "archives")
    write_archives(pages, folder)
    stored = spark.read.option("lineSep", END).text(folder).select("value", F.col("_metadata.file_name").alias("archive"))
    return merge_captures(save(read_captures(stored), "captures"))
