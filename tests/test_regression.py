"""Linear fits from the Gram aggregate equal direct solves."""

from __future__ import annotations

import numpy as np
import pytest

from tabular_insights.operators import regression as reg
from tabular_insights.plans import regression_jobs


def data(spark, n=400, seed=3):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = 1.5 + x @ np.array([2.0, -1.0, 0.0]) + rng.normal(scale=0.3, size=n)
    rows = [(int(i), *map(float, x[i]), float(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "id long, a double, b double, c double, y double"), x, y


def test_least_squares_equals_numpy(spark):
    df, x, y = data(spark)
    m = reg.least_squares(df, ["a", "b", "c"], "y")
    beta = np.linalg.lstsq(np.column_stack([np.ones(len(y)), x]), y, rcond=None)[0]
    assert m.intercept == pytest.approx(beta[0])
    assert list(m.coef) == pytest.approx(list(beta[1:]))


def test_ridge_zero_penalty_and_shrinkage(spark):
    df, _, _ = data(spark)
    ls = reg.least_squares(df, ["a", "b", "c"], "y")
    r0 = reg.ridge(df, ["a", "b", "c"], "y", 0.0)
    assert list(r0.coef) == pytest.approx(list(ls.coef))
    r = reg.ridge(df, ["a", "b", "c"], "y", 0.1)
    assert all(abs(b) <= abs(c) + 1e-12 for b, c in zip(r.coef, ls.coef))


def test_lasso_zeroes_noise(spark):
    df, _, _ = data(spark)
    m = reg.lasso(df, ["a", "b", "c"], "y", 0.05)
    assert m.coef[2] == 0.0 and m.coef[0] > 0 and m.coef[1] < 0


def test_bayesian_ridge_noise_precision(spark):
    df, _, _ = data(spark)
    m = reg.bayesian_ridge(df, ["a", "b", "c"], "y")
    assert m.extra["lambda"] == pytest.approx(1 / 0.09, rel=0.25)


def test_study_fit_and_predict(spark, medium):
    terms = {r["term"]: r["coefficient"] for r in regression_jobs.regression_linear(spark, medium).collect()}
    assert terms["treated"] == pytest.approx(2.0, abs=0.2) and terms["w0"] == pytest.approx(3.0, abs=0.2)
    preds = regression_jobs.regression_predict(spark, medium)
    assert preds.count() > 0 and preds.select("record_id").distinct().count() == preds.count()
