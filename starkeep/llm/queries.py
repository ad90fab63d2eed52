"""The text operators applied to the tables of a source folder.

Each query takes (spark, source_dir) and works on whole tables.
"""

from __future__ import annotations

import os
from secrets import token_hex

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.llm import (
    benchmark_leaks,
    lines,
    packing,
    periods,
    pitman_yor,
    pseudonyms,
    repetition,
    secrets,
    shards,
    simhash,
    substrings,
    warc,
    whitening,
)

TOKENIZER = "byte_bpe_50k.tiktoken"


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language-model scores of all documents."""
    return pitman_yor.score_documents(table(spark, source_dir, "documents"))


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return simhash.group_near_copies(table(spark, source_dir, "documents"))


def kept_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which lines of all documents stay when lines that repeat an earlier one go."""
    return lines.kept_lines(table(spark, source_dir, "documents")).drop("version")


def leaked_benchmark_items(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark items that documents contain, up to a few edits."""
    return benchmark_leaks.find_benchmark_leaks(
        table(spark, source_dir, "documents"), table(spark, source_dir, "benchmark")
    )


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The pieces of packed training sequences, with a checksum of their tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    return packing.pack(table(spark, source_dir, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def unrepeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of each document lie in passages that occur earlier, and a digest of the others."""
    return substrings.remove_repeated_passages(table(spark, source_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def pseudonymised_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents with personal values replaced.

    The key is read from ``spark.starkeep.pseudonymKey``; whoever knows it can undo the change. Without
    one, a random key is drawn: values then stay linked within this result, but not with those of other runs.
    """
    key = spark.conf.get("spark.starkeep.pseudonymKey", None) or token_hex()
    return pseudonyms.pseudonymise(table(spark, source_dir, "documents"), key)


def repetition_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repetition measures of all documents, and which ones pass the rules."""
    return repetition.measure_repetition(table(spark, source_dir, "documents")).drop(
        "dup_line_share", "dup_window_share"
    )


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where all documents hold secrets; a document's source stands for its owner."""
    docs = table(spark, source_dir, "documents")
    found = secrets.find_secrets(docs, owner="source")
    kind = F.array(*map(F.lit, secrets.KINDS))
    written = lambda spans: F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(kind, s.kind), s.start, s.end)), ","
    )
    count = lambda k: F.size(F.filter("spans", lambda s: s.kind == k)).cast("long").alias(f"n_{secrets.KINDS[k]}")
    base = F.filter("spans", lambda s: s.kind < secrets.KINDS.index("live"))
    return found.select(
        "doc_id", *map(count, range(3)), F.sha2(written(base), 256).alias("base_sha256"), written("spans").alias("spans")
    )


def archived_captures(spark: SparkSession, source_dir: str) -> DataFrame:
    """The index of all pages after a round trip through web archives.

    Pages have no time of capture; their number in seconds after 2024 stands for it.
    """
    start = F.unix_timestamp(F.lit("2024-01-01 00:00:00"))
    pages = table(spark, source_dir, "pages").withColumn("captured_at", F.timestamp_seconds(start + F.col("page_id")))
    return warc.archive_and_index(pages).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "position"
    )


def collapsed_periods(docs: DataFrame) -> DataFrame:
    """The periodic runs of all texts, digested, and the strongest run of each."""
    found = periods.collapse_runs(docs)
    listed = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    written = F.concat(F.array_join(listed, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    best = F.col("strongest")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        best.start.alias("start"),
        best.length.alias("length"),
        best.period.alias("period"),
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(written, 256).alias("runs_sha256"),
        F.sha2("kept", 256).alias("collapsed_sha256"),
    )


def whitened_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The first four whitened coordinates of all embeddings, a row for each."""
    found = whitening.whiten(table(spark, source_dir, "embeddings"), "vec_id", "embedding", components=4)
    return found.select(
        "vec_id", "n", "deviation", "identity_error", F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "one")
    ).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        "n",
        F.col("deviation").cast("long").alias("deviation"),
        F.col("one.whitened").alias("whitened"),
        F.col("one.explained").alias("explained"),
        "identity_error",
    )


def sharded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of each document among 24, its place in it, and its shard among 25."""
    text = F.coalesce("text", F.lit(""))
    docs = table(spark, source_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    return shards.assign_shards(docs, ["doc_id"], shards=24)
