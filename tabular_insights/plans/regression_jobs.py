"""Regression of the study outcome: linear models from a Gram aggregate,
tree ensembles from MLlib, cross-validated search and saved models."""

from __future__ import annotations

from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.ml.tuning import CrossValidator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.functions.draws import fold_of, train_flag
from tabular_insights.operators import regression as reg
from tabular_insights.operators.trees import Ensemble
from tabular_insights.plans.saved_models import load_model, saved_run, write_model
from tabular_insights.sources import store
from tabular_insights.sources.tables import read_table

FEATURES = ("treated", "w0", "w1", "s")
ID = "record_id"
SEED = 42
TERM_SCHEMA = "term string, coefficient double"


def regression_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Study rows with treated, outcome and w1 present; booleans as 1/0."""
    s = read_table(spark, sf_dir, "study_records")
    s = s.filter(F.col("treated").isNotNull() & F.col("outcome").isNotNull() & F.col("w1").isNotNull())
    return feature_rows(s).filter(F.col("outcome").isNotNull())


def feature_rows(df: DataFrame) -> DataFrame:
    return df.select(
        ID,
        F.col("treated").cast("int").cast("double").alias("treated"),
        "w0",
        "w1",
        F.col("s").cast("int").cast("double").alias("s"),
        "outcome",
    )


def terms_frame(spark: SparkSession, model: reg.LinearModel) -> DataFrame:
    return spark.createDataFrame(model.terms(), TERM_SCHEMA)


def study_key(spark: SparkSession, sf_dir: str) -> str:
    """Key of the saved models of a study table, lost when its files change."""
    return store.dataset_key(spark, sf_dir, ["study_records"])


def save_linear(spark: SparkSession, job: str, model: reg.LinearModel, key: str) -> DataFrame:
    """Save the model with its coefficients and return them."""
    run_id = store.new_run_id()
    write_model(spark, store.run_dir(spark, job, run_id), model)
    base = store.save_tables(spark, job, run_id, {"coefficients": terms_frame(spark, model)}, key)
    return spark.read.parquet(f"{base}/coefficients")


def regression_linear(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Least squares on all kept rows (train_size 1.0); the model is saved."""
    model = reg.least_squares(regression_rows(spark, sf_dir), FEATURES, "outcome")
    return save_linear(spark, "regression_linear", model, study_key(spark, sf_dir))


def regression_ridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    model = reg.ridge(regression_rows(spark, sf_dir), FEATURES, "outcome", 0.1)
    return save_linear(spark, "regression_ridge", model, study_key(spark, sf_dir))


def regression_bayesian_ridge(spark: SparkSession, sf_dir: str) -> DataFrame:
    model = reg.bayesian_ridge(regression_rows(spark, sf_dir), FEATURES, "outcome")
    return save_linear(spark, "regression_bayesian_ridge", model, study_key(spark, sf_dir))


def complete_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Study rows with all features, whether the outcome is known or not."""
    return feature_rows(read_table(spark, sf_dir, "study_records")).dropna(subset=list(FEATURES))


def predictions(rows: DataFrame, models: dict[str, object]) -> DataFrame:
    """record_id and one column per named model, in the outcome's units; takes any saved regression."""
    out = _vector(rows)
    for name, model in models.items():
        if isinstance(model, (reg.LinearModel, Ensemble)):
            out = out.withColumn(name, model.predict())
        else:
            out = model.setPredictionCol(name).transform(out)
    return out.select(ID, *models)


def regression_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every study row with complete features using the saved linear model."""
    run_id = saved_run(spark, "regression_linear", study_key(spark, sf_dir), lambda: regression_linear(spark, sf_dir))
    return predictions(complete_records(spark, sf_dir), {"y_pred": load_model(spark, run_id)[0]})


def regression_importance(spark: SparkSession, sf_dir: str) -> DataFrame:
    rows = regression_rows(spark, sf_dir)
    return reg.importance(rows, reg.least_squares(rows, FEATURES, "outcome"))


# ------------------------------------------------------------- ensembles


def _vector(df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(df)


def split_rows(spark: SparkSession, sf_dir: str) -> tuple[DataFrame, DataFrame]:
    rows = regression_rows(spark, sf_dir).withColumn("_train", train_flag(ID, 0.5, 0))
    return rows.filter("_train").drop("_train"), rows.filter(~F.col("_train")).drop("_train")


def _fit_and_predict(spark: SparkSession, sf_dir: str, estimator, job: str) -> DataFrame:
    train_rows, test_rows = split_rows(spark, sf_dir)
    model = estimator.fit(_vector(train_rows))
    run_id = store.new_run_id()
    base = store.run_dir(spark, job, run_id)
    write_model(spark, base, model)
    preds = model.transform(_vector(test_rows)).select(ID, F.col("prediction").alias("y_pred"))
    preds.write.parquet(f"{base}/test_predictions")
    store.register_run(spark, job, run_id, study_key(spark, sf_dir), ["test_predictions"])
    return spark.read.parquet(f"{base}/test_predictions")


def regression_random_forest(spark: SparkSession, sf_dir: str) -> DataFrame:
    rf = RandomForestRegressor(featuresCol="features", labelCol="outcome", numTrees=20, maxDepth=6, seed=SEED)
    return _fit_and_predict(spark, sf_dir, rf, "regression_random_forest")


def regression_gradient_boosting(spark: SparkSession, sf_dir: str) -> DataFrame:
    gbt = GBTRegressor(featuresCol="features", labelCol="outcome", maxIter=50, maxDepth=4, stepSize=0.1, seed=SEED)
    return _fit_and_predict(spark, sf_dir, gbt, "regression_gradient_boosting")


def regression_grid_search(spark: SparkSession, sf_dir: str, grid: dict | None = None, n_splits: int = 3) -> DataFrame:
    """Random-forest regression settings chosen by R-squared over folds
    fixed per record_id; the best is refitted on all training rows."""
    grid = grid or {"max_depth": [3, 6], "n_estimators": [20, 50]}
    train_rows, _ = split_rows(spark, sf_dir)
    data = _vector(train_rows).withColumn("fold", fold_of(ID, n_splits))
    rf = RandomForestRegressor(featuresCol="features", labelCol="outcome", seed=SEED)
    points = [(d, n) for d in sorted(grid["max_depth"]) for n in sorted(grid["n_estimators"])]
    maps = [{rf.maxDepth: d, rf.numTrees: n} for d, n in points]
    ev = RegressionEvaluator(labelCol="outcome", predictionCol="prediction", metricName="r2")
    cvm = CrossValidator(estimator=rf, estimatorParamMaps=maps, evaluator=ev, foldCol="fold", parallelism=4, seed=SEED).fit(data)
    scores = list(cvm.avgMetrics)
    best = max(range(len(points)), key=lambda i: (scores[i], -i))
    run_id = store.new_run_id()
    base = store.run_dir(spark, "regression_grid_search", run_id)
    write_model(spark, base, cvm.bestModel)
    table = spark.createDataFrame(
        [(d, n, float(s), i == best) for i, ((d, n), s) in enumerate(zip(points, scores, strict=True))],
        "max_depth int, n_estimators int, mean_score double, chosen boolean",
    )
    table.write.parquet(f"{base}/grid")
    store.register_run(spark, "regression_grid_search", run_id, study_key(spark, sf_dir), ["grid"])
    return spark.read.parquet(f"{base}/grid")
