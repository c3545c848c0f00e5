"""Connected components of a graph given as vertex and edge tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_insights.session import cut_lineage


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component) with component the smallest id of its connected
    component: min-label propagation plus pointer jumping, which needs a
    number of rounds logarithmic in the component diameter."""
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    labels = vertices.select(F.col("id"), F.col("id").alias("label"))
    while True:
        nb = und.join(labels.withColumnRenamed("id", "dst").withColumnRenamed("label", "l_dst"), "dst").groupBy("src").agg(
            F.min("l_dst").alias("l_nb")
        )
        step = labels.join(nb.withColumnRenamed("src", "id"), "id", "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("l_nb"), F.col("label"))).alias("label")
        )
        jump = step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.id"), "left").select(
            F.col("a.id").alias("id"), F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label")
        )
        jump = cut_lineage(jump)
        changed = jump.join(labels.withColumnRenamed("label", "old"), "id").filter(F.col("label") != F.col("old")).limit(1).count()
        labels = jump
        if changed == 0:
            break
    return labels.withColumnRenamed("label", "component")
