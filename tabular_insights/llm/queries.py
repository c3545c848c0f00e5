"""One job per operator over the corpus tables, each a function of (spark, folder).

The jobs apply an operator with its production parameters to a whole table
and derive the columns that a reader compares: counts, digests and ids.
Vocabulary files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.llm import chat, collocations, decontamination, exact_dedup, fill_in_middle, html_text, language_id, licenses, packing, pii, simhash, substring_dedup, toxicity
from tabular_insights.llm.common import read_table, sized


def vocabulary_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id and the share of its shingles found."""
    found = decontamination.leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return found.drop("text_key")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their place in sequences of 4,096 ids."""
    pieces = packing.token_pieces(read_table(spark, folder, "documents"), vocabulary_file("word_bpe_49k.json"))
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays for it, copies differing in white space at most."""
    found = exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("text_sha256", F.lower(F.hex("digest"))).drop("digest")


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its fingerprint and its group of near copies."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter, by id, is held out of the fit."""
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language_id.fit(docs.where(~held_out), vocabulary_file("piece_bpe_32k.model"))
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that each document names, with the closest wording's Dice coefficient."""
    return licenses.license_notices(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.page_texts(read_table(spark, folder, "pages"))


def chat_report(turns: DataFrame) -> DataFrame:
    """Counts and digests of the chat examples made of ``turns``, read back from their tokens."""
    vocabulary = vocabulary_file("byte_bpe_50k.json")
    return chat.chat_digests(chat.chat_examples(turns, vocabulary), vocabulary)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts of base spans, their digest, and all spans."""
    docs = read_table(spark, folder, "documents")
    found = pii.personal_data(docs.select("doc_id", "text"), pii.fit_judge(docs))

    def written(columns: str) -> Column:
        """kind:start:end of the named span arrays, kind by kind and then by start."""

        def of(kind: str) -> Column:
            spans = F.array_sort(F.concat(*(F.col(f"{c}_{kind}") for c in columns.split())))
            return F.transform(spans, lambda s: F.concat_ws(":", F.lit(kind), s["start"], s["end"]))

        return F.concat_ws(",", *map(of, pii.KINDS))

    counts = [F.size(f"base_{kind}").cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(written("base"), 256).alias("base_sha256"), written("base more").alias("spans"))


def passage_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a digest of the rest."""
    return substring_dedup.without_repeats(read_table(spark, folder, "documents")).drop("kept")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; labels of a fifth, by id, are held out of the fit."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = read_table(spark, folder, "labels").where(~held_out).select(F.col("doc_id").alias("labelled"), "toxic")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    known = docs.join(sized(labels, 16), F.col("doc_id") == F.col("labelled"))
    docs = docs.withColumn("held_out", F.coalesce(held_out, F.lit(False)))
    return toxicity.toxicity(docs, toxicity.fit(known), ["doc_id", "held_out"])


def middle_examples(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's fill-in-the-middle example, and of the text restored from it."""
    return fill_in_middle.fill_in_middle(read_table(spark, folder, "documents"), with_text=False)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 closest phrases of two or three words in each language."""
    return collocations.collocations(read_table(spark, folder, "documents"))
