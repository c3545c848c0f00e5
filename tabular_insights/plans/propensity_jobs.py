"""Conversion propensity: training, saved models, scoring and reports.

A training run fits the feature encoder on the training half (split by a
hash of prospect_id), fits an MLlib classifier on the assembled vector
and saves the model, the encoder, the test metrics, confusion matrix,
feature importance and ROC curve under one run id.  Scoring loads the
latest run for the dataset and is a pure projection (no shuffle).
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.ml.classification import GBTClassifier, LogisticRegression, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.functions.draws import fold_of, train_flag
from tabular_insights.functions.text import SEGMENTS, SOURCE_TYPES, canonical
from tabular_insights.operators import features as feat
from tabular_insights.operators import metrics
from tabular_insights.operators.smote import oversample
from tabular_insights.operators.trees import Ensemble
from tabular_insights.plans.curate import strip_sql
from tabular_insights.plans.saved_models import load_model, write_model
from tabular_insights.sources import store
from tabular_insights.sources.tables import read_table

CATEGORICAL = ("segment", "source_type")
NUMERICAL = ("nb_sales_activities", "nb_contacts", "demo_requests", "nb_employees", "annual_revenue")
BOOLEAN = ("trial_request",)
SPELLINGS = {"segment": SEGMENTS, "source_type": SOURCE_TYPES}
OUTCOME = "converted"
ID = "prospect_id"

# Algorithm names accepted by ``train`` and the estimator each maps to.
ALGORITHMS = {
    "random-forest-classifier": "rf",
    "h2o-random-forest-classifier": "rf",
    "gradient-boosting-classifier": "gbt",
    "h2o-gradient-boosting-classifier": "gbt",
    "logistic-regression-classifier": "lr",
}
DEFAULT_ALGORITHM = "random-forest-classifier"
SEED = 42


def complete_prospects(prospects: DataFrame) -> DataFrame:
    """Prospects with no null or NaN in the eight feature columns."""
    return feat.complete_rows(prospects, [*CATEGORICAL, *NUMERICAL, *BOOLEAN], NUMERICAL)


def modelling_rows(prospects: DataFrame) -> DataFrame:
    return complete_prospects(prospects).filter(F.col(OUTCOME).isNotNull())


def with_split(df: DataFrame, train_size: float = 0.5, seed: int = 0) -> DataFrame:
    return df.withColumn("is_train", train_flag(ID, train_size, seed))


def make_estimator(kind: str, params: dict | None = None):
    p = params or {}
    if kind == "rf":
        return RandomForestClassifier(
            featuresCol="features", labelCol="label", numTrees=p.get("n_estimators", 20), maxDepth=p.get("max_depth", 5), seed=SEED
        )
    if kind == "gbt":
        return GBTClassifier(
            featuresCol="features",
            labelCol="label",
            maxIter=p.get("n_estimators", 20),
            maxDepth=p.get("max_depth", 3),
            stepSize=p.get("learning_rate", 0.1),
            seed=SEED,
        )
    if kind == "lr":
        return LogisticRegression(featuresCol="features", labelCol="label", maxIter=200, regParam=1e-4, standardization=False)
    raise ValueError(f"unknown classifier {kind}")


def design(enc: feat.FeatureEncoder, df: DataFrame, keep=(ID,)) -> DataFrame:
    out = enc.transform(df, keep=[*keep] + ([OUTCOME] if OUTCOME in df.columns and OUTCOME not in keep else []))
    if OUTCOME in out.columns:
        out = out.withColumn("label", F.col(OUTCOME).cast("double"))
    return out


def score(model, enc: feat.FeatureEncoder, df: DataFrame, keep=(ID,)) -> DataFrame:
    """Append y_pred, the modelled probability of class 1; takes any saved conversion model."""
    if isinstance(model, Ensemble):
        return enc.design(df, keep=list(keep)).select(*keep, model.predict().alias("y_pred"))
    scored = model.transform(enc.transform(df, keep=list(keep)))
    return scored.select(*keep, vector_to_array("probability")[1].alias("y_pred"))


def feature_importance(model, enc: feat.FeatureEncoder, kind: str) -> list[tuple[str, float]]:
    names = enc.names()
    if kind == "lr":
        raw = np.abs(model.coefficients.toArray())
    else:
        raw = model.featureImportances.toArray()
    total = float(raw.sum())
    vals = [(n, float(v) / total if total > 0 else 0.0) for n, v in zip(names, raw, strict=True)]
    vals.sort(key=lambda r: (-r[1], r[0]))
    return vals


class PropensityRun:
    """A finished training run: model, encoder and result tables."""

    JOB = "propensity_train"

    def __init__(self, spark: SparkSession, run_id: str, kind: str, model, enc: feat.FeatureEncoder):
        self.spark, self.run_id, self.kind, self.model, self.enc = spark, run_id, kind, model, enc

    @classmethod
    def load(cls, spark: SparkSession, run_id: str) -> PropensityRun:
        info = store.find_run(spark, run_id)
        return cls(spark, run_id, json.loads(info["meta"]).get("kind", info["job"]), *load_model(spark, run_id))

    def score(self, df: DataFrame, keep=(ID,)) -> DataFrame:
        return score(self.model, self.enc, df, keep)


def synthetic_rows(rows: DataFrame) -> DataFrame:
    """Synthetic rows of the rarer class: numbers between two near rows, all else as in the base row."""
    made = oversample(rows, ID, OUTCOME, NUMERICAL).select((-1 - F.col("synth_id")).alias(ID), F.col("base_id"), *NUMERICAL)
    return made.join(rows.select(F.col(ID).alias("base_id"), *CATEGORICAL, *BOOLEAN, OUTCOME), "base_id").drop("base_id")


def prospects_key(spark: SparkSession, sf_dir: str) -> str:
    """Key of the saved models of a prospects table, lost when its files change."""
    return store.dataset_key(spark, sf_dir, ["prospects"])


def train(
    spark: SparkSession,
    prospects: DataFrame,
    algorithm: str = DEFAULT_ALGORITHM,
    train_size: float = 0.5,
    key: str = "",
    params: dict | None = None,
    job: str = PropensityRun.JOB,
    balanced: bool = False,
) -> tuple[PropensityRun, DataFrame]:
    """Fit and save a conversion model; returns the run and its test metrics.

    With ``balanced`` the training rows are extended with synthetic rows of
    the rarer class until both are equally common.
    """
    kind = ALGORITHMS.get(algorithm, algorithm)
    rows = with_split(modelling_rows(prospects), train_size)
    train_rows = rows.filter("is_train")
    test_rows = rows.filter(~F.col("is_train")) if train_size < 1.0 else rows
    enc = feat.fit_encoder(train_rows, CATEGORICAL, NUMERICAL, BOOLEAN, SPELLINGS)
    if balanced:
        train_rows = train_rows.unionByName(synthetic_rows(train_rows), allowMissingColumns=True)
    model = make_estimator(kind, params).fit(design(enc, train_rows))
    scored = score(model, enc, test_rows, keep=(ID, OUTCOME))
    run_id = store.new_run_id()
    base = store.run_dir(spark, job, run_id)
    write_model(spark, base, model, enc)
    scored.write.parquet(f"{base}/test_scores")
    saved = spark.read.parquet(f"{base}/test_scores")
    tables = {
        "metrics": metrics.classification_stats(saved, OUTCOME, "y_pred"),
        "confusion_matrix": metrics.confusion_matrix(saved, OUTCOME, "y_pred"),
        "importance": spark.createDataFrame(
            [(n, v, i + 1) for i, (n, v) in enumerate(feature_importance(model, enc, kind))],
            "feature string, importance double, rank int",
        ),
        "roc": metrics.roc_curve(saved, OUTCOME, "y_pred"),
    }
    for name, df in tables.items():
        df.write.parquet(f"{base}/{name}")
    store.register_run(
        spark, job, run_id, key, ["test_scores", *tables], {"kind": kind, "algorithm": algorithm, "train_size": train_size}
    )
    return PropensityRun(spark, run_id, kind, model, enc), spark.read.parquet(f"{base}/metrics")


def latest_model(spark: SparkSession, sf_dir: str) -> PropensityRun:
    """The latest default training run on ``sf_dir``; trains one when none exists."""
    key = store.dataset_key(spark, sf_dir, ["prospects"], DEFAULT_ALGORITHM)
    run = store.latest_run(spark, PropensityRun.JOB, key)
    if run is None:
        fitted, _ = train(spark, read_table(spark, sf_dir, "prospects"), key=key)
        return fitted
    return PropensityRun.load(spark, run["run_id"])


# ------------------------------------------------------------------ queries


def propensity_train(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train the default classifier and return its test metrics."""
    _, m = train(spark, read_table(spark, sf_dir, "prospects"), key=store.dataset_key(spark, sf_dir, ["prospects"], DEFAULT_ALGORITHM))
    return m


def run_results_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Reload the saved metrics of the latest finished training run."""
    run = latest_model(spark, sf_dir)
    return store.load_table(spark, run.run_id, "metrics")


def propensity_score_all(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = latest_model(spark, sf_dir)
    scores = run.score(complete_prospects(read_table(spark, sf_dir, "prospects")))
    base = store.save_tables(spark, "propensity_scores", store.new_run_id(), {"scores": scores}, prospects_key(spark, sf_dir), {"model": run.run_id})
    return spark.read.parquet(f"{base}/scores")


def prospect_scores_by_segment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mean conversion score of each segment and market beside the rate observed there."""
    prospects = read_table(spark, sf_dir, "prospects").select(ID, canonical("segment", SEGMENTS).alias("segment"), "market_id", "converted")
    label = F.when(F.col("converted").cast("int").isin(0, 1), F.col("converted").cast("int"))
    return (
        propensity_score_all(spark, sf_dir)
        .select(ID, "y_pred")
        .join(prospects, ID)
        .groupBy("segment", "market_id")
        .agg(
            F.count(F.lit(1)).alias("n_scored"),
            F.avg("y_pred").alias("mean_score"),
            F.count(label).alias("n_labelled"),
            F.avg(label).alias("conversion_rate"),
        )
    )


def propensity_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    return store.load_table(spark, latest_model(spark, sf_dir).run_id, "importance")


def _test_scores(spark: SparkSession, sf_dir: str, algorithm: str, job: str) -> DataFrame:
    run, _ = train(spark, read_table(spark, sf_dir, "prospects"), algorithm, key=prospects_key(spark, sf_dir), job=job)
    return store.load_table(spark, run.run_id, "test_scores").select(ID, "y_pred")


def propensity_logistic(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _test_scores(spark, sf_dir, "logistic-regression-classifier", "propensity_logistic")


def propensity_random_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _test_scores(spark, sf_dir, "random-forest-classifier", "propensity_random_forest")


def propensity_gradient_boosting(spark: SparkSession, sf_dir: str) -> DataFrame:
    return _test_scores(spark, sf_dir, "gradient-boosting-classifier", "propensity_gradient_boosting")


def propensity_fixed_vocabulary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Long design matrix of the modelling rows with declared levels (no
    vocabulary scan); numerics unscaled."""
    rows = modelling_rows(read_table(spark, sf_dir, "prospects"))
    enc = feat.fit_encoder(
        rows, CATEGORICAL, NUMERICAL, BOOLEAN, SPELLINGS, declared_levels={"segment": SEGMENTS, "source_type": SOURCE_TYPES}, scale=False
    )
    d = enc.design(rows, keep=[ID])
    names = enc.names()
    return d.select(
        ID,
        F.explode(F.array(*[F.struct(F.lit(n).alias("feature"), F.col(f"f_{i}").cast("double").alias("value")) for i, n in enumerate(names)])).alias("kv"),
    ).select(ID, "kv.feature", "kv.value")


GRID_SCORES = {"roc_auc": ("binary", "areaUnderROC"), "accuracy": ("multi", "accuracy"), "f1": ("multi", "f1")}


def grid_search(
    spark: SparkSession,
    prospects: DataFrame,
    grid: dict[str, list] | None = None,
    scoring: str = "roc_auc",
    n_splits: int = 10,
    key: str = "",
) -> DataFrame:
    """k-fold search over a random-forest grid with folds fixed per id;
    the best setting (ties to the first in grid order) is refitted on all
    training rows and saved."""
    grid = grid or {"max_depth": [3, 5], "n_estimators": [50, 100]}
    if n_splits < 2:
        raise ValueError("n_splits must be at least 2")
    rows = with_split(modelling_rows(prospects), 0.5).filter("is_train")
    enc = feat.fit_encoder(rows, CATEGORICAL, NUMERICAL, BOOLEAN, SPELLINGS)
    data = design(enc, rows).withColumn("fold", fold_of(ID, n_splits))
    rf = RandomForestClassifier(featuresCol="features", labelCol="label", seed=SEED)
    points = [(d, n) for d in sorted(grid["max_depth"]) for n in sorted(grid["n_estimators"])]
    param_maps = [{rf.maxDepth: d, rf.numTrees: n} for d, n in points]
    kind, metric = GRID_SCORES[scoring]
    if kind == "binary":
        ev = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="probability", metricName=metric, numBins=0)
    else:
        ev = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction", metricName="fMeasureByLabel" if metric == "f1" else metric, metricLabel=1.0)
    cv = CrossValidator(estimator=rf, estimatorParamMaps=param_maps, evaluator=ev, foldCol="fold", parallelism=4, seed=SEED)
    cvm = cv.fit(data)
    scores = list(cvm.avgMetrics)
    best = max(range(len(points)), key=lambda i: (scores[i], -i))
    run_id = store.new_run_id()
    base = store.run_dir(spark, "propensity_grid_search", run_id)
    write_model(spark, base, cvm.bestModel, enc)
    table = spark.createDataFrame(
        [(d, n, float(s), i == best) for i, ((d, n), s) in enumerate(zip(points, scores, strict=True))],
        "max_depth int, n_estimators int, mean_score double, chosen boolean",
    )
    table.write.parquet(f"{base}/grid")
    store.register_run(spark, "propensity_grid_search", run_id, key, ["grid"], {"kind": "rf"})
    return spark.read.parquet(f"{base}/grid")


def propensity_grid_search(spark: SparkSession, sf_dir: str) -> DataFrame:
    return grid_search(spark, read_table(spark, sf_dir, "prospects"), n_splits=3, key=store.data_key(sf_dir))


def train_test_split(spark: SparkSession, sf_dir: str, train_size: float = 0.5, seed: int = 0) -> DataFrame:
    p = read_table(spark, sf_dir, "prospects")
    return p.select(ID, F.when(train_flag(ID, train_size, seed), "train").otherwise("test").alias("split"))



def smote_oversample(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Synthetic minority training rows that balance the classes."""
    rows = with_split(modelling_rows(read_table(spark, sf_dir, "prospects")), 0.5).filter("is_train")
    return oversample(rows, ID, OUTCOME, NUMERICAL)


# ------------------------------------------------------ reference SQL

TRAIN_TEST_SPLIT_SQL = """
select prospect_id,
  case when cast(('0x' || substr(md5('split0:' || cast(prospect_id as varchar)), 1, 8))::ubigint as double) / 4294967296.0 < 0.5
       then 'train' else 'test' end as split
from prospects
"""

# Modelling rows: labelled prospects with every feature present (no NaN revenue).
MODELLING_ROWS_SQL = """
select * from prospects
where segment is not null and source_type is not null and trial_request is not null
  and nb_sales_activities is not null and nb_contacts is not null and demo_requests is not null
  and nb_employees is not null and annual_revenue is not null and not isnan(annual_revenue)
  and converted is not null
"""

# Long design matrix with the declared levels: unscaled numerics, the
# trial flag as 1/0 and one indicator per declared level, matched after
# trimming and ignoring case.
FIXED_VOCABULARY_DESIGN_SQL = f"""
with m as ({MODELLING_ROWS_SQL}),
levels(col, lv) as (values
  ('segment', 'Enterprise'), ('segment', 'Mid-Market'), ('segment', 'SMB'), ('segment', 'Public Sector'), ('segment', 'Startup'),
  ('source_type', 'Web Form'), ('source_type', 'Partner'), ('source_type', 'Trade Show'), ('source_type', 'Outbound'),
  ('source_type', 'Referral'), ('source_type', 'Webinar'))
select prospect_id, 'nb_sales_activities' as feature, nb_sales_activities::double as value from m
union all select prospect_id, 'nb_contacts', nb_contacts::double from m
union all select prospect_id, 'demo_requests', demo_requests::double from m
union all select prospect_id, 'nb_employees', nb_employees::double from m
union all select prospect_id, 'annual_revenue', annual_revenue from m
union all select prospect_id, 'trial_request', case when trial_request then 1.0 else 0.0 end from m
union all
select m.prospect_id, l.col || '_' || l.lv,
       case when lower({strip_sql("case when l.col = 'segment' then m.segment else m.source_type end")}) = lower(l.lv) then 1.0 else 0.0 end
from m, levels l
"""
