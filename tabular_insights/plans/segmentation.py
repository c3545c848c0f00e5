"""Prospect segmentation: standardised numerics and segment indicators,
principal components keeping most of the variance, then k-means.

The run saves the model (scaling, components, centres), the labels, and
cluster sizes, profiles in original units and centroid distances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.functions.text import SEGMENTS
from tabular_insights.operators import clustering as cl
from tabular_insights.operators import features as feat
from tabular_insights.operators import profiles
from tabular_insights.plans.saved_models import load_model, saved_run, write_model
from tabular_insights.sources import store
from tabular_insights.sources.tables import read_table

NUMERICAL = ("nb_sales_activities", "nb_contacts", "demo_requests", "nb_employees", "annual_revenue")
ID = "prospect_id"

# Algorithm names accepted by ``segment`` (both PCA names share one implementation).
ALGORITHMS = ("pca-kmeans", "dask-pca-kmeans", "kmeans", "pca-kmeans-simple")


def segmentation_rows(prospects: DataFrame) -> DataFrame:
    return feat.complete_rows(prospects, ["segment", *NUMERICAL], NUMERICAL)


def design(enc: feat.FeatureEncoder, rows: DataFrame) -> DataFrame:
    """Row ids with one column per expanded feature, under its name."""
    return enc.design(rows, keep=[ID]).select(ID, *[F.col(f"f_{i}").alias(n) for i, n in enumerate(enc.names())])


def segment(spark: SparkSession, prospects: DataFrame, k: int = 5, algorithm: str = "pca-kmeans", key: str = "") -> tuple[str, DataFrame]:
    """Cluster complete prospects; returns (run id, labels)."""
    if algorithm not in ALGORITHMS:
        raise ValueError(f"unknown segmentation algorithm {algorithm}")
    rows = segmentation_rows(prospects)
    enc = feat.fit_encoder(rows, ("segment",), NUMERICAL, (), {"segment": SEGMENTS})
    names, points = enc.names(), design(enc, rows)
    if algorithm == "kmeans":
        labels, model = cl.kmeans(points, names, k, ID)
    elif algorithm == "pca-kmeans-simple":
        labels, model = cl.pca_kmeans(points, names, k, ID, n_components=min(k, len(names)))
    else:
        labels, model = cl.pca_kmeans(points, names, k, ID)
    run_id = store.new_run_id()
    base = store.run_dir(spark, "prospect_segmentation", run_id)
    labels.write.parquet(f"{base}/labels")
    saved = spark.read.parquet(f"{base}/labels")
    labelled = prospects.join(saved, ID, "left")
    prof = profiles.cluster_profile(labelled, "cluster_id", NUMERICAL, ("segment",))
    tables = {
        "cluster_sizes": profiles.cluster_sizes(labelled, "cluster_id"),
        "cluster_profile": prof,
        "cluster_distances": profiles.cluster_distances(prof),
    }
    for name, df in tables.items():
        df.write.parquet(f"{base}/{name}")
    write_model(spark, base, model, enc)
    store.register_run(spark, "prospect_segmentation", run_id, key, ["labels", *tables], {"algorithm": algorithm, "k": k})
    return run_id, saved


def assign(spark: SparkSession, prospects: DataFrame, run_id: str) -> DataFrame:
    """(prospect_id, cluster_id, distance) of complete prospects under a saved segmentation.

    Scaling comes from the model, so any part of a table is labelled alike; a
    segment that the model has not seen counts as none of those it knows.
    """
    model, enc = load_model(spark, run_id)
    return model.assign(design(enc, segmentation_rows(prospects)), ID)


def prospect_segmentation(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, labels = segment(spark, read_table(spark, sf_dir, "prospects"), key=store.dataset_key(spark, sf_dir, ["prospects"]))
    return labels.select(ID, "cluster_id")


def cluster_model_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Clusters that the saved segmentation gives the prospects now, beside the labels it saved."""
    run_id = saved_run(spark, "prospect_segmentation", store.dataset_key(spark, sf_dir, ["prospects"]), lambda: prospect_segmentation(spark, sf_dir))
    saved = store.load_table(spark, run_id, "labels").select(ID, F.col("cluster_id").alias("saved_cluster_id"))
    return assign(spark, read_table(spark, sf_dir, "prospects"), run_id).select(ID, "cluster_id").join(saved, ID, "left")
