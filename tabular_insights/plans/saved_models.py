"""Fitted models saved under a run id, and one way to load each of them again.

The library's own models are stored as their class name and JSON state, MLlib
models in their own format; the feature encoder, if any, lies beside them.
Loading never refits, and an unknown run id is an error.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession

from tabular_insights.operators.clustering import CentroidModel
from tabular_insights.operators.features import FeatureEncoder
from tabular_insights.operators.mix import MixModel
from tabular_insights.operators.regression import LinearModel
from tabular_insights.operators.trees import Ensemble
from tabular_insights.sources import store

OWN = {c.__name__: c for c in (CentroidModel, Ensemble, LinearModel, MixModel)}
CARD = "model string, state string, encoder string"


def write_model(spark: SparkSession, base: str, model, encoder: FeatureEncoder | None = None) -> None:
    """Write ``model`` into the run folder ``base``; register the run afterwards."""
    name = type(model).__name__
    if name not in OWN:
        model.write().save(f"{base}/model")
    card = (name, model.to_json() if name in OWN else None, encoder.to_json() if encoder else None)
    spark.createDataFrame([card], CARD).coalesce(1).write.json(f"{base}/model_card")


def load_model(spark: SparkSession, run_id: str) -> tuple:
    """(model, encoder or None) as the run saved them."""
    base = store.run_dir(spark, store.find_run(spark, run_id)["job"], run_id)
    card = spark.read.schema(CARD).json(f"{base}/model_card").first()
    if card["model"] in OWN:
        model = OWN[card["model"]].from_json(card["state"])
    else:
        model = DefaultParamsReader.loadParamsInstance(f"{base}/model", spark.sparkContext)
    return model, FeatureEncoder.from_json(card["encoder"]) if card["encoder"] else None


def saved_run(spark: SparkSession, job: str, key: str, train: Callable[[], object]) -> str:
    """Id of the latest run of ``job`` on the input ``key``; without one, ``train`` makes it."""
    if store.latest_run(spark, job, key) is None:
        train()
    return store.latest_run(spark, job, key)["run_id"]


def save_clusters(spark: SparkSession, job: str, labels: DataFrame, model: CentroidModel, key: str) -> DataFrame:
    """Save labels with the centres (and projection) behind them; returns the labels as saved."""
    run_id = store.new_run_id()
    write_model(spark, store.run_dir(spark, job, run_id), model)
    base = store.save_tables(spark, job, run_id, {"labels": labels}, key)
    return spark.read.parquet(f"{base}/labels")
