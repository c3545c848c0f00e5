"""Order statistics without a global sort.

Rows are cut into range buckets of about equal counts, whose number grows with
the rows; a window partitioned by bucket numbers rows inside each bucket, and a
table of per-bucket counts gives each bucket's offset.  The result is the exact
global position or exact quantile, computed with bounded windows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_ROWS = 500_000
#: Sampled rows per bucket that place the cuts.  They decide how even buckets are, not any result.
SAMPLE_PER_BUCKET = 32


def range_buckets(df: DataFrame, col: str, rows: int | None = None, out: str = "_bucket") -> DataFrame:
    """Add ``out``: the range bucket of ``col``, for about ``rows`` rows each.
    Equal values share a bucket; nulls and NaN have one of their own."""
    n = df.count()
    buckets = max(1, math.ceil(n / (rows or BUCKET_ROWS)))
    cuts: set[float] = set()
    if buckets > 1:
        value = F.col(col).cast("double").alias("v")
        drawn = df.select(value).sample(min(1.0, SAMPLE_PER_BUCKET * buckets / n), 3).where(~F.isnan("v")).toPandas()["v"]
        cuts = set(np.quantile(drawn, np.arange(1, buckets) / buckets, method="lower").tolist()) if len(drawn) else set()
    if not cuts:
        return df.withColumn(out, (F.col(col).isNull() | F.isnan(F.col(col).cast("double"))).cast("double"))
    tmp = f"{out}_v"
    b = Bucketizer(splits=sorted({float("-inf"), *cuts, float("inf")}), inputCol=tmp, outputCol=out, handleInvalid="keep")
    return b.transform(df.withColumn(tmp, F.col(col).cast("double"))).drop(tmp)


def global_position(df: DataFrame, order: Sequence[str], out: str = "position") -> DataFrame:
    """1-based position of each row in ascending ``order`` (ties broken by
    the later columns), without an unpartitioned window."""
    b = range_buckets(df, order[0])
    counts = b.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    # One row per bucket.
    w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_bn").over(w), F.lit(0)).alias("_off"))
    inner = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order])
    return (
        b.join(F.broadcast(offsets), "_bucket")
        .withColumn(out, F.row_number().over(inner) + F.col("_off"))
        .drop("_bucket", "_off")
    )


def exact_quantiles(df: DataFrame, col: str, probs: Sequence[float]) -> list[float | None]:
    """For each p, the smallest value v with at least share p of the non-null
    values at or below v."""
    vals = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    per = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    per = range_buckets(per, "v")
    counts = per.groupBy("_bucket").agg(F.sum("c").alias("_bn"))
    w = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_bucket",
        F.coalesce(F.sum("_bn").over(w), F.lit(0)).alias("_off"),
        F.sum("_bn").over(Window.partitionBy()).alias("_total"),
    )
    inner = Window.partitionBy("_bucket").orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
    cum = per.join(F.broadcast(offsets), "_bucket").select(
        "v", (F.sum("c").over(inner) + F.col("_off")).alias("cum"), "_total"
    )
    aggs: list[Column] = []
    for i, p in enumerate(probs):
        # cum is a count, so cum >= p * total is cum >= ceil(p * total); the
        # small slack keeps p * total from overshooting an exact integer.
        need = F.ceil(F.lit(float(p)) * F.col("_total") - F.lit(1e-9))
        aggs.append(F.min(F.when(F.col("cum") >= need, F.col("v"))).alias(f"q{i}"))
    row = cum.agg(*aggs).first()
    return [row[f"q{i}"] for i in range(len(probs))]
