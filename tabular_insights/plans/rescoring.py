"""Saved conversion models put to work again: compared, and kept current with the change feed."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.functions.text import strip
from tabular_insights.operators import metrics
from tabular_insights.plans import boosting_jobs
from tabular_insights.plans import propensity_jobs as pj
from tabular_insights.plans.curate import merge_changes
from tabular_insights.plans.saved_models import saved_run
from tabular_insights.sources import store
from tabular_insights.sources.tables import read_table

CANDIDATES = {
    "adaboost": boosting_jobs.propensity_adaboost,
    "extra_trees": boosting_jobs.propensity_extra_trees,
    "gradient_boosting": pj.propensity_gradient_boosting,
    "leafwise_boosting": boosting_jobs.propensity_leafwise_boosting,
    "logistic": pj.propensity_logistic,
    "newton_boosting": boosting_jobs.propensity_newton_boosting,
    "random_forest": pj.propensity_random_forest,
}


def compare_models(spark: SparkSession, prospects: DataFrame, runs: dict[str, str], key: str) -> DataFrame:
    """Test metrics of saved conversion models (name to run id) on the same held-out prospects.

    The model of the largest AUC, the first by name among equals, is chosen;
    its scores of the open prospects are saved with the comparison.
    """
    models = {name: pj.PropensityRun.load(spark, run_id) for name, run_id in sorted(runs.items())}
    test = pj.with_split(pj.modelling_rows(prospects)).filter(~F.col("is_train"))
    rows = []
    for name, run in models.items():
        scores = run.score(test, keep=(pj.ID, pj.OUTCOME))
        stats = {r["metric"]: r["value"] for r in metrics.classification_stats(scores, pj.OUTCOME, "y_pred").collect()}
        rows.append((name, test.count() if not rows else rows[0][1], stats.get("auc"), stats.get("log_loss")))
    best = max(rows, key=lambda r: -1.0 if r[2] is None or r[2] != r[2] else r[2])[0]
    table = spark.createDataFrame([(*r, r[0] == best) for r in rows], "model string, n_test long, auc double, log_loss double, chosen boolean")
    open_scores = models[best].score(pj.complete_prospects(prospects).filter(F.col(pj.OUTCOME).isNull()))
    base = store.save_tables(spark, "propensity_model_choice", store.new_run_id(), {"comparison": table, "open_scores": open_scores}, key, {"model": runs[best]})
    return spark.read.parquet(f"{base}/comparison")


def propensity_model_choice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every saved conversion model on the same test prospects; the best one scores the open ones."""
    key = pj.prospects_key(spark, sf_dir)
    runs = {name: saved_run(spark, f"propensity_{name}", key, lambda q=query: q(spark, sf_dir)) for name, query in CANDIDATES.items()}
    return compare_models(spark, read_table(spark, sf_dir, "prospects"), runs, key)


def propensity_train_balanced(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Test metrics of the conversion model trained on balanced classes, beside those of the plain one."""
    prospects = read_table(spark, sf_dir, "prospects")
    _, balanced = pj.train(spark, prospects, key=pj.prospects_key(spark, sf_dir), job="propensity_train_balanced", balanced=True)
    plain = store.load_table(spark, pj.latest_model(spark, sf_dir).run_id, "metrics")
    return balanced.select("metric", F.col("value").alias("balanced")).join(plain.select("metric", F.col("value").alias("unbalanced")), "metric")


def rescore(run: pj.PropensityRun, prospects: DataFrame, changes: DataFrame, scores: DataFrame) -> DataFrame:
    """Scores of all surviving complete prospects after the changes, beside the earlier ``scores``."""
    current, _ = merge_changes(prospects, changes)
    changing = ("segment", "nb_contacts", "demo_requests")
    kept = [c for c in (*pj.CATEGORICAL, *pj.NUMERICAL, *pj.BOOLEAN) if c not in changing]
    stored = prospects.select(pj.ID, *kept, *[F.col(c).alias(f"old_{c}") for c in changing])
    rows = pj.complete_prospects(current.select(pj.ID, *changing).join(stored, pj.ID))
    same = F.lower(strip("segment")).eqNullSafe(F.lower(strip("old_segment")))
    for c in changing[1:]:
        same = same & F.col(c).eqNullSafe(F.col(f"old_{c}"))
    scored = run.score(rows.withColumn("features_changed", ~same), keep=(pj.ID, "features_changed"))
    earlier = scores.select(pj.ID, F.col("y_pred").alias("previous_score"))
    return scored.join(earlier, pj.ID, "left").select(pj.ID, "previous_score", F.col("y_pred").alias("score"), "features_changed")


def prospect_rescore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The saved scores brought up to date with the change feed, by the model that made them."""
    key = pj.prospects_key(spark, sf_dir)
    before = saved_run(spark, "propensity_scores", key, lambda: pj.propensity_score_all(spark, sf_dir))
    run = pj.PropensityRun.load(spark, json.loads(store.find_run(spark, before)["meta"])["model"])
    rows = rescore(run, read_table(spark, sf_dir, "prospects"), read_table(spark, sf_dir, "prospect_changes"), store.load_table(spark, before, "scores"))
    base = store.save_tables(spark, "prospect_rescore", store.new_run_id(), {"scores": rows}, key, {"model": run.run_id, "scores": before})
    return spark.read.parquet(f"{base}/scores")
