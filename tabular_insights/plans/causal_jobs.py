"""Observational-study jobs: balance, the treatment model and effects."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.operators import causal
from tabular_insights.operators.metrics import classification_stats, metrics_frame
from tabular_insights.sources import store
from tabular_insights.sources.tables import read_table

COVARIATES = ("w0", "w1", "s")


def study_rows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Kept study rows: treated, outcome and w1 present; booleans as 1/0."""
    s = read_table(spark, sf_dir, "study_records")
    s = s.filter(F.col("treated").isNotNull() & F.col("outcome").isNotNull() & F.col("w1").isNotNull())
    return s.select(
        "record_id",
        F.col("treated").cast("int").alias("treated"),
        "outcome",
        "w0",
        "w1",
        F.col("s").cast("int").cast("double").alias("s"),
    )


def causal_balance(spark: SparkSession, sf_dir: str) -> DataFrame:
    return causal.balance(study_rows(spark, sf_dir), "treated", [*COVARIATES, "outcome"])


def score_metrics(spark: SparkSession, scored: DataFrame, n1: int, n0: int) -> DataFrame:
    """The treatment model's classification metrics for e against treated,
    plus the arm counts."""
    stats = classification_stats(scored, "treated", "e").filter(F.col("metric") != "log_loss")
    counts = metrics_frame(spark, [("n", n1 + n0), ("n_treated", n1), ("n_control", n0)])
    return stats.unionByName(counts)


def score_diagnostics(spark: SparkSession, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(scored rows, metrics) of a treatment model fitted on ``rows``."""
    scored, _ = causal.fit_propensity(rows, "treated", COVARIATES)
    n1, n0 = causal.arm_counts(rows, "treated")
    return scored, score_metrics(spark, scored, n1, n0)


def causal_score_diagnostics(spark: SparkSession, sf_dir: str) -> DataFrame:
    scored, metrics = score_diagnostics(spark, study_rows(spark, sf_dir))
    base = store.save_tables(
        spark,
        "causal_score_diagnostics",
        store.new_run_id(),
        {"metrics": metrics, "propensity": scored.select("record_id", "treated", "e")},
        store.data_key(sf_dir),
    )
    return spark.read.parquet(f"{base}/metrics")


def causal_ols(spark: SparkSession, sf_dir: str) -> DataFrame:
    return causal.ols_effects(study_rows(spark, sf_dir), "treated", "outcome", COVARIATES)


def treatment_effect_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """ATT, ATC and ATE by nearest-propensity matching with replacement;
    balance, score histogram and the treatment model's metrics are saved."""
    rows = study_rows(spark, sf_dir)
    scored, _ = causal.fit_propensity(rows, "treated", COVARIATES)
    run_id = store.new_run_id()
    base = store.run_dir(spark, "treatment_effect_report", run_id)
    scored.select("record_id", "treated", "outcome", "e").write.mode("errorifexists").parquet(f"{base}/propensity")
    # Everything after the fit reads the saved scores, not the raw table.
    saved = spark.read.parquet(f"{base}/propensity")
    effects = causal.matching_effects(saved, "treated", "outcome", "e", "record_id")
    n1, n0 = causal.arm_counts(saved, "treated")
    report = causal.effects_with_counts(effects, n1, n0, spark)
    tables = {
        "effects": report,
        "balance": causal.balance(rows, "treated", [*COVARIATES, "outcome"]),
        "histogram": causal.score_histogram(saved, "treated", "e"),
        "metrics": score_metrics(spark, saved, n1, n0),
    }
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{base}/{name}")
    store.register_run(spark, "treatment_effect_report", run_id, store.data_key(sf_dir), ["propensity", *tables])
    return spark.read.parquet(f"{base}/effects")


# ------------------------------------------------------ reference SQL

COVARIATE_BALANCE_SQL = """
with k as (select cast(treated as int) as t, outcome, w0, w1, cast(cast(s as int) as double) as s from study_records
           where treated is not null and outcome is not null and w1 is not null),
l as (select t, 'w0' as variable, w0 as x from k union all select t, 'w1', w1 from k
      union all select t, 's', s from k union all select t, 'outcome', outcome from k),
a as (select variable, avg(x) filter (where t = 1) as mean_treated, avg(x) filter (where t = 0) as mean_control,
        stddev_samp(x) filter (where t = 1) as sd_treated, stddev_samp(x) filter (where t = 0) as sd_control
      from l group by variable)
select *, mean_treated - mean_control as diff,
  (mean_treated - mean_control) / nullif(sqrt((sd_treated * sd_treated + sd_control * sd_control) / 2), 0) as norm_diff
from a
"""
