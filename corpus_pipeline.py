"""From raw documents to packed training sequences.

Each stage takes (spark, documents, tables folder).  Its result is written
as Parquet and read again before the next stage starts, so a lost executor
never costs more than the stage at hand.  All stages but the last return the
columns of the documents table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tabular_insights.llm import filters, packing
from tabular_insights.llm.common import read_table
from tabular_insights.llm.queries import vocabulary_file
from tabular_insights.session import work_root


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language is found."""
    return filters.in_known_language(docs, vocabulary_file("piece_bpe_32k.model"))


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of texts that differ in white space at most."""
    return filters.without_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of near copies."""
    return filters.without_near_copies(docs)


def benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return filters.without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of what is left, cut and placed in sequences of 4,096."""
    return packing.pack(packing.token_pieces(docs, vocabulary_file("word_bpe_49k.json")))


STAGES = [
    ("language", known_language),
    ("exact_dedup", exact_copies),
    ("near_dedup", near_copies),
    ("decontamination", benchmark_items),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_table(spark, sf_dir, "documents")
    folder = f"{work_root(spark)}/pipeline/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
