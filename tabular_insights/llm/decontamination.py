"""Find benchmark items inside training documents.

An item counts as leaked when a document holds at least ``CONTAINMENT`` of
its distinct five-word shingles.  Items are short and documents long, so
their whole-text similarity is near zero; the search therefore keeps the
MinHash sketch on the item side only.  Items are partitioned by size.  In a
partition whose items have at most u shingles, a leaked item misses at most
0.2 u of them, so a sketch of the 0.2 u + 1 smallest shingle hashes always
shares a value with the document.  What the sketches find is then verified
by exact shingle containment.  An item of two to four words is one shingle of
its own length, looked up as such.

All steps are column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.llm.common import saved, sized, text_key, whole_text

SHINGLE_WORDS = 5
CONTAINMENT = 0.8


def words(column: str = "text") -> Column:
    """Lower-case runs of letters and digits."""
    return F.array_remove(F.split(F.lower(whole_text(column)), r"[^\p{L}\p{N}]+"), "")


def _shingle_at(column: str, at: Column, n: int = SHINGLE_WORDS) -> Column:
    return F.xxhash64(*(F.get(F.col(column), at + i) for i in range(n)))


def _last_start(column: str) -> Column:
    """Start of the last shingle; a text of fewer words is one shingle of its own."""
    return F.greatest(F.size(column) - SHINGLE_WORDS, F.lit(0))


def _shingle_set(column: str) -> Column:
    every = F.transform(F.sequence(F.lit(0), _last_start(column)), lambda i: _shingle_at(column, i))
    return F.when(F.size(column) > 0, F.array_distinct(every)).otherwise(F.array().cast("array<long>"))


def _needed(size: Column) -> Column:
    """Least number of shared shingles that reaches the containment."""
    return F.ceil(size * CONTAINMENT - 1e-9).cast("int")


def sketches(benchmark: DataFrame) -> DataFrame:
    """Per distinct item text: item_key, shingles, size, its size partition's least size and the sketch."""
    items = benchmark.select(text_key().alias("item_key"), words().alias("w")).dropDuplicates(["item_key"])
    sets = items.select("item_key", _shingle_set("w").alias("shingles")).withColumn("size", F.size("shingles")).where("size > 0")
    least = F.pow(F.lit(2), F.floor(F.log2("size"))).cast("int")
    most = 2 * F.col("least_size") - 1
    return sets.withColumn("least_size", least).withColumn("sketch", F.slice(F.array_sort("shingles"), F.lit(1), most - _needed(most) + 1))


def short_items(benchmark: DataFrame) -> DataFrame:
    """Distinct items of two to four words with their words and the hash of these."""
    items = benchmark.select(text_key().alias("item_key"), words().alias("item")).dropDuplicates(["item_key"])
    short = items.where(F.size("item").between(2, SHINGLE_WORDS - 1))
    return short.withColumns({"n": F.size("item"), "hash": _shingle_at("item", F.lit(0), SHINGLE_WORDS)})


def _short_leaks(docs: DataFrame, short: DataFrame) -> DataFrame:
    """Documents that hold all words of a short item in a row."""
    sizes = [r["n"] for r in short.select("n").distinct().collect()]
    starts = docs.select("doc_id", text_key().alias("text_key"), F.posexplode(words()).alias("at", "word"), words().alias("w"))
    runs = F.explode(F.array(*(F.struct(F.lit(n).alias("n"), _shingle_at("w", F.col("at"), n).alias("hash"), F.slice("w", F.col("at") + 1, n).alias("item")) for n in sizes)))
    met = starts.select("doc_id", "text_key", runs.alias("run")).select("doc_id", "text_key", "run.*").join(sized(short, 200), ["n", "hash", "item"])
    return met.select("doc_id", "text_key", "item_key", F.lit(1).alias("size"), F.lit(1).alias("shared")).distinct()


def leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``doc_id, text_key, item_id, shared, size, containment`` of every leaked item.

    One row per document, item and text; repeated rows add none.  Null or
    empty texts and items match nothing.  A single word is no passage: an item
    of one word matches only a document of just that word.
    """
    short = saved(short_items(benchmark))
    items = saved(sketches(benchmark).join(short.select("item_key"), "item_key", "left_anti"))
    hashes = saved(items.select("item_key", "least_size", F.explode("sketch").alias("hash")))
    texts = docs.select(text_key().alias("text_key"), words().alias("w"))
    starts = texts.select("text_key", "w", F.posexplode("w").alias("at", "word")).where(F.col("at") <= _last_start("w"))
    shingles = starts.select("text_key", _shingle_at("w", F.col("at")).alias("hash"), F.size("w").alias("n_words"))
    met = shingles.join(sized(hashes, 40), "hash").where(F.col("n_words") >= F.col("least_size") * CONTAINMENT)
    candidates = saved(met.select("text_key", "item_key").distinct())

    suspects = docs.select(F.col("doc_id"), text_key().alias("text_key"), words().alias("w")).join(sized(candidates.select("text_key").distinct(), 32), "text_key", "left_semi")
    suspects = suspects.select("doc_id", "text_key", _shingle_set("w").alias("held")).distinct()
    compared = suspects.join(candidates, "text_key").join(sized(items.select("item_key", "shingles", "size"), 1024), "item_key")
    shared = compared.select("doc_id", "text_key", "item_key", "size", F.size(F.array_intersect("shingles", "held")).alias("shared"))
    leaked = shared.where(F.col("shared") >= _needed(F.col("size")))
    if not short.isEmpty():
        leaked = leaked.unionByName(_short_leaks(docs, short))
    names = benchmark.select(text_key().alias("item_key"), "item_id").distinct()
    return leaked.join(names, "item_key").select("doc_id", "text_key", "item_id", "shared", "size", (F.col("shared") / F.col("size")).alias("containment"))

