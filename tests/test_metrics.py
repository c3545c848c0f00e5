"""Rank metrics equal brute force over all pairs on small made-up rows
with ties; the ROC curve has the stated shape."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from tabular_insights.operators import metrics, ordering
from tabular_insights.operators.ordering import exact_quantiles, global_position

ROWS = [(i, y, s) for i, (y, s) in enumerate(
    [(1, 0.9), (0, 0.9), (1, 0.7), (0, 0.3), (1, 0.3), (0, 0.1), (0, 0.7), (1, 0.95), (0, 0.05), (1, 0.5), (0, 0.5), (0, 0.5)]
)]


def brute_auc(rows):
    pos = [s for _, y, s in rows if y == 1]
    neg = [s for _, y, s in rows if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("rows", [2, 500_000])
def test_auc_with_ties(spark, monkeypatch, rows):
    monkeypatch.setattr(ordering, "BUCKET_ROWS", rows)
    df = spark.createDataFrame(ROWS, "id long, y int, s double")
    assert metrics.auc(df, "y", "s") == pytest.approx(brute_auc(ROWS))


def test_roc_shape_and_area(spark):
    df = spark.createDataFrame(ROWS, "id long, y int, s double")
    pts = sorted((r["threshold"], r["fpr"], r["tpr"]) for r in metrics.roc_curve(df, "y", "s").collect())
    assert pts[-1][1:] == (0.0, 0.0) and pts[0][1:] == (1.0, 1.0)
    by_fpr = sorted(pts, key=lambda p: (p[1], p[2]))
    area = sum((b[1] - a[1]) * (a[2] + b[2]) / 2 for a, b in zip(by_fpr, by_fpr[1:]))
    assert area == pytest.approx(brute_auc(ROWS))
    falling = sorted(pts, reverse=True)
    assert all(b[1] >= a[1] and b[2] >= a[2] for a, b in zip(falling, falling[1:]))


def test_classification_stats(spark):
    df = spark.createDataFrame(ROWS, "id long, y int, s double")
    m = {r["metric"]: r["value"] for r in metrics.classification_stats(df, "y", "s").collect()}
    tp = sum(1 for _, y, s in ROWS if y == 1 and s >= 0.5)
    fp = sum(1 for _, y, s in ROWS if y == 0 and s >= 0.5)
    fn = sum(1 for _, y, s in ROWS if y == 1 and s < 0.5)
    assert m["precision"] == pytest.approx(tp / (tp + fp))
    assert m["recall"] == pytest.approx(tp / (tp + fn))
    assert m["gini"] == pytest.approx(2 * m["auc"] - 1)
    one = spark.createDataFrame([(1, 0, 0.2), (2, 0, 0.1)], "id long, y int, s double")
    m1 = {r["metric"]: r["value"] for r in metrics.classification_stats(one, "y", "s").collect()}
    assert m1["auc"] is None and m1["precision"] is None and m1["recall"] is None


def test_confusion_matrix_shows_empty_cells(spark):
    df = spark.createDataFrame([(1, 1, 0.9), (2, 1, 0.8)], "id long, y int, s double")
    cells = {(r["actual"], r["predicted"]): r["n"] for r in metrics.confusion_matrix(df, "y", "s").collect()}
    assert cells == {(0, 0): 0, (0, 1): 0, (1, 0): 0, (1, 1): 2}


def test_positions_and_quantiles_with_ties(spark, monkeypatch):
    monkeypatch.setattr(ordering, "BUCKET_ROWS", 3)
    vals = [5.0, 1.0, 3.0, 3.0, 3.0, 2.0, 9.0, 7.0, 3.0, 1.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "id long, v double")
    pos = {r["id"]: r["position"] for r in global_position(df, ["v", "id"]).collect()}
    want = {i: k + 1 for k, (i, _) in enumerate(sorted(enumerate(vals), key=lambda t: (t[1], t[0])))}
    assert pos == want
    qs = exact_quantiles(df, "v", [0.1, 0.5, 0.9, 1.0])
    s = sorted(vals)
    import math
    assert qs == [s[math.ceil(p * len(s)) - 1] for p in (0.1, 0.5, 0.9, 1.0)]


def test_regression_stats(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 2.0), (4.0, 3.0), (0.0, 0.5)], "y double, f double")
    m = {r["metric"]: r["value"] for r in metrics.regression_stats(df, "y", "f").collect()}
    assert m["mse"] == pytest.approx((0.25 + 0 + 1 + 0.25) / 4)
    assert m["rmse"] ** 2 == pytest.approx(m["mse"])
    assert m["mape"] == pytest.approx((0.5 + 0 + 0.25) / 3)
    assert 0 <= m["p"] <= 1
    assert df.filter(F.col("y") == 0).count() == 1
