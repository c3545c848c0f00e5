"""Cluster summaries: sizes, profiles in original units, centroid distances."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_insights.functions.text import nan_to_null

# Profiles are model-sized: clusters x stats.  Above this many cells the
# distance matrix is not computed on the driver.
MAX_PROFILE_CELLS = 1_000_000


def cluster_sizes(df: DataFrame, label: str) -> DataFrame:
    """Count per labelled cluster and its share of all rows (unlabelled
    rows count in the denominator), in one aggregate pass."""
    total = df.count()
    counts = df.filter(F.col(label).isNotNull()).groupBy(F.col(label).alias("cluster_id")).agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        F.col("cluster_id").cast("int"),
        F.col("count").cast("bigint"),
        (F.col("count") / F.lit(float(max(total, 1)))).alias("frequency"),
    )


def cluster_profile(df: DataFrame, label: str, numerics: Sequence[str], categoricals: Sequence[str]) -> DataFrame:
    """(cluster_id, stat, value): ``mean_<col>`` over non-null, non-NaN
    values and ``share_<col>_<value>`` over all of the cluster's rows."""
    lab = df.filter(F.col(label).isNotNull()).withColumn("cluster_id", F.col(label).cast("int"))
    means = lab.groupBy("cluster_id").agg(*[F.avg(nan_to_null(c)).alias(c) for c in numerics])
    parts = [
        means.select(
            "cluster_id",
            F.explode(F.array(*[F.struct(F.lit(f"mean_{c}").alias("stat"), F.col(c).alias("value")) for c in numerics])).alias("s"),
        ).select("cluster_id", "s.stat", "s.value")
    ] if numerics else []
    sizes = lab.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("_n"))
    for c in categoricals:
        counts = lab.filter(F.col(c).isNotNull()).groupBy("cluster_id", F.col(c).cast("string").alias("_v")).agg(
            F.count(F.lit(1)).alias("_k")
        )
        parts.append(
            counts.join(sizes, "cluster_id").select(
                "cluster_id",
                F.concat(F.lit(f"share_{c}_"), F.col("_v")).alias("stat"),
                (F.col("_k") / F.col("_n")).alias("value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def cluster_distances(profile: DataFrame) -> DataFrame:
    """Euclidean distance between every ordered pair of cluster centroids,
    each centroid being its vector of profile values (missing counts 0).

    The profile is clusters x stats, a model-sized table: it is collected
    with an explicit cap and the k x k matrix is computed on the driver.
    """
    rows = profile.limit(MAX_PROFILE_CELLS + 1).collect()
    if len(rows) > MAX_PROFILE_CELLS:
        raise ValueError("profile too large for a centroid distance matrix")
    clusters = sorted({r["cluster_id"] for r in rows})
    stats = sorted({r["stat"] for r in rows})
    ci = {c: i for i, c in enumerate(clusters)}
    si = {s: i for i, s in enumerate(stats)}
    m = np.zeros((len(clusters), len(stats)))
    for r in rows:
        if r["value"] is not None:
            m[ci[r["cluster_id"]], si[r["stat"]]] = r["value"]
    out = []
    for a in clusters:
        for b in clusters:
            out.append((a, b, float(np.sqrt(((m[ci[a]] - m[ci[b]]) ** 2).sum()))))
    return profile.sparkSession.createDataFrame(out, "cluster_a int, cluster_b int, distance double")
