"""Prepare a corpus for training: filter, remove copies and leaked tests, and pack.

``run`` applies the stages to the table ``documents`` of a source folder. Each stage takes
what the one before has kept.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starkeep.llm import benchmark_leaks, lines, packing, queries, repetition, simhash
from starkeep.llm.common import save


def quality_rules(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that are too short or mostly repeat themselves."""
    return repetition.keep_unrepetitive(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop lines that repeat earlier ones, and documents of which nothing is left."""
    return lines.drop_repeated_lines(docs).withColumn("n_chars", F.length("text").cast("long"))


def near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.drop_near_copies(docs)


def decontamination(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return benchmark_leaks.drop_leaks(docs, queries.table(spark, source_dir, "benchmark"))


def sequence_packing(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut the documents into tokenised training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near copies", near_copies),
    ("benchmark decontamination", decontamination),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """The packed sequences of the table ``documents``; each stage's result is stored in the shared folder."""
    docs = queries.table(spark, source_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
