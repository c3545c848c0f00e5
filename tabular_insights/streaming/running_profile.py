"""Per-cluster counts and coordinate means kept current while rows stream
in and are assigned to fixed centres: a streaming aggregation of
mergeable counts and sums, written as one small snapshot per batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.operators import clustering as cl
from tabular_insights.streaming.sinks import BatchTable, run_available


def start_running_profile(
    spark: SparkSession, points: DataFrame, id_col: str, feats: Sequence[str], centres: Sequence[Sequence[float]], target: str, checkpoint: str
):
    """Count every ``id_col`` once, however often its row is delivered."""
    idx, _ = cl.nearest_centre(feats, centres)
    agg = points.dropDuplicates([id_col]).select(idx.alias("cluster_id"), *feats).groupBy("cluster_id").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f"sum_{f}") for f in feats]
    )
    table = BatchTable(spark, f"{target}/profile")
    return run_available(agg.writeStream.outputMode("complete").foreachBatch(table.sink()), checkpoint)


def running_profile(spark: SparkSession, target: str, feats: Sequence[str]) -> DataFrame:
    latest = BatchTable(spark, f"{target}/profile").latest()
    if latest is None:
        return spark.createDataFrame([], "cluster_id int, n bigint, " + ", ".join(f"mean_{f} double" for f in feats))
    return latest[1].select(
        F.col("cluster_id").cast("int"), F.col("n").cast("bigint"), *[(F.col(f"sum_{f}") / F.col("n")).alias(f"mean_{f}") for f in feats]
    )
