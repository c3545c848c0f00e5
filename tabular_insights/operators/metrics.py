"""Classification and regression metrics as aggregates.

Counts and sums are single aggregates.  Rank-based measures (ROC, AUC)
first collapse rows to one row per distinct score, then take running
sums inside score buckets of about equal counts, with offsets from a table
of one row per bucket: exact, with no global sort and no unpartitioned
window over the data.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_insights.functions.stats import correlation_p
from tabular_insights.operators.ordering import range_buckets

METRIC_SCHEMA = "metric string, value double"


def confusion_matrix(df: DataFrame, label: str, score: str, threshold: float = 0.5) -> DataFrame:
    """Four rows (actual, predicted) with counts; empty cells are 0."""
    spark = df.sparkSession
    cells = spark.createDataFrame([(a, p) for a in (0, 1) for p in (0, 1)], "actual int, predicted int")
    counts = df.select(
        F.col(label).cast("int").alias("actual"), (F.col(score) >= F.lit(threshold)).cast("int").alias("predicted")
    ).groupBy("actual", "predicted").agg(F.count(F.lit(1)).alias("n"))
    return F.broadcast(cells).join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def score_table(df: DataFrame, label: str, score: str) -> DataFrame:
    """Distinct scores with positives/negatives at, above and below each.

    Columns: score, pos, neg, pos_above, neg_above (strictly greater),
    neg_below (strictly smaller), P, N.
    """
    per = df.groupBy(F.col(score).cast("double").alias("score")).agg(
        F.sum(F.col(label).cast("long")).alias("pos"),
        F.sum((1 - F.col(label).cast("long"))).alias("neg"),
    )
    per = range_buckets(per, "score", out="bucket")
    btot = per.groupBy("bucket").agg(F.sum("pos").alias("bpos"), F.sum("neg").alias("bneg"))
    # One row per bucket.
    wb = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    wa = Window.orderBy(F.col("bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    btot = btot.select(
        "bucket",
        F.coalesce(F.sum("bneg").over(wb), F.lit(0)).alias("neg_before"),
        F.coalesce(F.sum("bpos").over(wa), F.lit(0)).alias("pos_after"),
        F.coalesce(F.sum("bneg").over(wa), F.lit(0)).alias("neg_after"),
        F.sum("bpos").over(Window.partitionBy()).alias("P"),
        F.sum("bneg").over(Window.partitionBy()).alias("N"),
    )
    per = per.join(F.broadcast(btot), "bucket")
    up = Window.partitionBy("bucket").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    down = Window.partitionBy("bucket").orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, -1)
    return per.select(
        "score",
        "pos",
        "neg",
        (F.col("pos_after") + F.coalesce(F.sum("pos").over(down), F.lit(0))).alias("pos_above"),
        (F.col("neg_after") + F.coalesce(F.sum("neg").over(down), F.lit(0))).alias("neg_above"),
        (F.col("neg_before") + F.coalesce(F.sum("neg").over(up), F.lit(0))).alias("neg_below"),
        "P",
        "N",
    )


def roc_curve(df: DataFrame, label: str, score: str) -> DataFrame:
    """(threshold, fpr, tpr): shares scoring at least each distinct score,
    plus one threshold above the maximum giving (0, 0)."""
    t = score_table(df, label, score)
    pts = t.select(
        F.col("score").alias("threshold"),
        F.try_divide((F.col("neg_above") + F.col("neg")).cast("double"), F.col("N").cast("double")).alias("fpr"),
        F.try_divide((F.col("pos_above") + F.col("pos")).cast("double"), F.col("P").cast("double")).alias("tpr"),
    )
    top = df.agg(F.max(F.col(score).cast("double")).alias("m")).select(
        (F.col("m") + F.lit(1.0)).alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    ).filter(F.col("threshold").isNotNull())
    return pts.unionByName(top)


def auc(df: DataFrame, label: str, score: str) -> float | None:
    """Probability a random positive outscores a random negative, ties half."""
    t = score_table(df, label, score)
    row = t.agg(
        F.sum(F.col("pos") * (F.col("neg_below") + F.col("neg") * F.lit(0.5))).alias("w"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    ).first()
    if row is None or not row["P"] or not row["N"]:
        return None
    return float(row["w"]) / (float(row["P"]) * float(row["N"]))


def classification_stats(df: DataFrame, label: str, score: str, threshold: float = 0.5) -> DataFrame:
    """accuracy, precision, recall, f1, auc, gini and log_loss."""
    y = F.col(label).cast("double")
    p = F.col(score).cast("double")
    pred = (p >= F.lit(threshold)).cast("double")
    pc = F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))
    r = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(y * pred).alias("tp"),
        F.sum((1 - y) * pred).alias("fp"),
        F.sum(y * (1 - pred)).alias("fn"),
        F.sum(F.when(y == pred, 1.0).otherwise(0.0)).alias("correct"),
        F.avg(-(y * F.log(pc) + (1 - y) * F.log(1 - pc))).alias("log_loss"),
    ).first()
    n, tp, fp, fn = r["n"], r["tp"] or 0.0, r["fp"] or 0.0, r["fn"] or 0.0
    acc = r["correct"] / n if n else None
    precision = tp / (tp + fp) if (tp + fp) > 0 else None
    recall = tp / (tp + fn) if (tp + fn) > 0 else None
    if precision is None or recall is None or (precision + recall) == 0:
        f1 = None
    else:
        f1 = 2 * precision * recall / (precision + recall)
    a = auc(df, label, score) if n else None
    rows = [
        ("accuracy", acc),
        ("precision", precision),
        ("recall", recall),
        ("f1", f1),
        ("auc", a),
        ("gini", None if a is None else 2 * a - 1),
        ("log_loss", r["log_loss"]),
    ]
    return df.sparkSession.createDataFrame([(m, None if v is None else float(v)) for m, v in rows], METRIC_SCHEMA)


def regression_stats(df: DataFrame, actual: str, predicted: str) -> DataFrame:
    """r2, p, rmse, mse, mae and mape of predictions against actuals."""
    y, f = F.col(actual).cast("double"), F.col(predicted).cast("double")
    e = y - f
    r = df.filter(y.isNotNull() & f.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(e * e).alias("sse"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(F.when(y != 0, F.abs(e) / F.abs(y))).alias("mape"),
        F.var_pop(y).alias("var_y"),
        F.corr(y, f).alias("corr"),
    ).first()
    n = r["n"] or 0
    mse = r["sse"] / n if n else None
    sst = (r["var_y"] or 0.0) * n
    r2 = (1 - r["sse"] / sst) if (n and sst > 0) else None
    rows = [
        ("r2", r2),
        ("p", correlation_p(r["corr"], n)),
        ("rmse", math.sqrt(mse) if mse is not None else None),
        ("mse", mse),
        ("mae", r["mae"]),
        ("mape", r["mape"]),
    ]
    return df.sparkSession.createDataFrame([(m, None if v is None else float(v)) for m, v in rows], METRIC_SCHEMA)


def metrics_frame(spark: SparkSession, rows: list[tuple[str, float | None]]) -> DataFrame:
    return spark.createDataFrame([(m, None if v is None else float(v)) for m, v in rows], METRIC_SCHEMA)
