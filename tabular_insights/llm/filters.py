"""Apply what the operators find: keep or drop whole document rows.

Every filter returns the columns it was given.  Rows are told apart by id and
text together, so repeated or missing ids do no harm.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.llm import decontamination, exact_dedup, language_id, simhash
from tabular_insights.llm.common import saved, sized, text_key

KEY = "_row_key"


def _row_key() -> Column:
    """16 bytes of a row's id and whole text; only repeated rows share it."""
    return F.unhex(F.md5(F.concat_ws(":", F.col("doc_id").cast("string"), F.hex(text_key()))))


def _keep_chosen(docs: DataFrame, choices: DataFrame) -> DataFrame:
    """Drop the rows that ``choices`` (key, kept) gives up; of repeated kept rows one stays."""
    marks = saved(choices.groupBy(KEY).agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n")).where("not kept or n > 1"))
    repeated = marks.where("kept").select(KEY)
    keyed = docs.withColumn(KEY, _row_key())
    single = keyed.join(sized(marks.select(KEY), 32), KEY, "left_anti").select(*docs.columns)
    first = keyed.join(sized(repeated, 32), KEY, "left_semi").groupBy(KEY).agg(F.first(F.struct(*docs.columns)).alias("row"))
    return single.unionByName(first.select("row.*"))


def in_known_language(docs: DataFrame, vocabulary_path: str, languages: Collection[str] | None = None, least_score: float = 0.0) -> DataFrame:
    """Documents in one of ``languages`` (default: in any) with at least ``least_score``.

    The language model is fitted on their labels.  Without any label there is
    no language to find, and every text with a letter stays.
    """
    model = language_id.fit(docs, vocabulary_path)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    wanted = [lang for lang in model.languages if languages is None or lang in languages]
    found = language_id.identify(docs.select("text", F.struct(*docs.columns).alias("row")), model)
    return found.where(F.col("lang_pred").isin(wanted) & (F.col("score") >= least_score)).select("row.*")


def without_copies(docs: DataFrame, earlier: exact_dedup.DigestIndex | None = None) -> DataFrame:
    """One document of each group of exact copies, the longest and then that of the smallest id;
    none where the index of ``earlier`` deliveries holds the text already."""
    rows = docs.withColumn(KEY, _row_key())
    found = exact_dedup.match_copies(exact_dedup.digests(rows, (KEY,)), earlier) if earlier else exact_dedup.exact_duplicates(rows, (KEY,))
    return _keep_chosen(docs, found.where("group_size > 1 or not kept").select(KEY, "kept"))


def without_near_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of near copies, that of the smallest id."""
    found = saved(simhash.near_duplicates(docs.withColumn(KEY, _row_key()), (KEY,)))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", KEY))
    groups = found.groupBy("root").agg(first.alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return _keep_chosen(docs, found.join(groups, "root").select(KEY, (F.col(KEY) == F.col(f"first.{KEY}")).alias("kept")))


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = saved(decontamination.leaks(docs, benchmark).select(F.col("text_key").alias(KEY)).distinct())
    return docs.withColumn(KEY, text_key()).join(sized(found, 32), KEY, "left_anti").select(*docs.columns)
