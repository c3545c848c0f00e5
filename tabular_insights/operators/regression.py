"""Linear models solved from one Gram aggregate: least squares, ridge and
lasso on standardised data, and evidence-maximising Bayesian ridge.

The data pass is a single distributed aggregate; penalties, coordinate
descent and evidence iterations run on the d x d summary.  Coefficients
are returned in original units with the intercept apart.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.operators import linalg


@dataclass
class LinearModel:
    """Coefficients in original units; ``extra`` holds fitted hyper-parameters."""

    features: tuple[str, ...]
    intercept: float
    coef: tuple[float, ...]
    extra: dict[str, float] = field(default_factory=dict)

    def predict(self) -> Column:
        e = F.lit(self.intercept)
        for c, b in zip(self.features, self.coef, strict=True):
            e = e + F.col(c).cast("double") * F.lit(b)
        return e

    def terms(self) -> list[tuple[str, float]]:
        rows = [("intercept", self.intercept), *zip(self.features, self.coef, strict=True)]
        rows += sorted(self.extra.items())
        return [(k, float(v)) for k, v in rows]

    def to_json(self) -> str:
        return json.dumps([self.features, self.intercept, self.coef, self.extra])

    @staticmethod
    def from_json(text: str) -> LinearModel:
        features, intercept, coef, extra = json.loads(text)
        return LinearModel(tuple(features), intercept, tuple(coef), extra)


def _moments(df: DataFrame, xcols: Sequence[str], ycol: str):
    row = linalg.gram(df, xcols, ycol).first()
    n, sx, sxx, sxy, sy, syy = linalg.gram_matrices(row, len(xcols))
    if n < 2:
        raise ValueError("need at least two complete rows")
    mx, my = sx / n, sy / n
    cxx = sxx - n * np.outer(mx, mx)
    cxy = sxy - n * mx * my
    cyy = syy - n * my * my
    return n, mx, my, cxx, cxy, cyy


def least_squares(df: DataFrame, xcols: Sequence[str], ycol: str) -> LinearModel:
    n, mx, my, cxx, cxy, _ = _moments(df, xcols, ycol)
    beta = np.linalg.lstsq(cxx, cxy, rcond=None)[0]
    return LinearModel(tuple(xcols), float(my - mx @ beta), tuple(float(b) for b in beta))


def _standardised(n, cxx, cxy, cyy):
    """Correlation-form moments: features and outcome with sample deviation 1."""
    sdx = np.sqrt(np.maximum(np.diag(cxx) / (n - 1), 0.0))
    sdy = float(np.sqrt(max(cyy / (n - 1), 0.0)))
    sx = np.where(sdx > 0, sdx, 1.0)
    sy = sdy if sdy > 0 else 1.0
    g = cxx / np.outer(sx, sx) / n
    c = cxy / (sx * sy) / n
    return g, c, sx, sy


def _to_original(beta_z, sx, sy, mx, my, xcols) -> LinearModel:
    slopes = beta_z * sy / sx
    return LinearModel(tuple(xcols), float(my - mx @ slopes), tuple(float(b) for b in slopes))


def ridge(df: DataFrame, xcols: Sequence[str], ycol: str, penalty: float = 0.1) -> LinearModel:
    """Minimise (1/n) SSE + penalty * |b|^2 on standardised data."""
    n, mx, my, cxx, cxy, cyy = _moments(df, xcols, ycol)
    g, c, sx, sy = _standardised(n, cxx, cxy, cyy)
    beta = np.linalg.solve(g + penalty * np.eye(len(xcols)), c)
    return _to_original(beta, sx, sy, mx, my, xcols)


def lasso(df: DataFrame, xcols: Sequence[str], ycol: str, penalty: float = 0.05, tol: float = 1e-13, max_iter: int = 100_000) -> LinearModel:
    """Minimise (1/(2n)) SSE + penalty * |b|_1 on standardised data by
    cyclic coordinate descent on the Gram summary."""
    n, mx, my, cxx, cxy, cyy = _moments(df, xcols, ycol)
    g, c, sx, sy = _standardised(n, cxx, cxy, cyy)
    d = len(xcols)
    beta = np.zeros(d)
    for _ in range(max_iter):
        delta = 0.0
        for j in range(d):
            if g[j, j] <= 0:
                continue
            rho = c[j] - g[j] @ beta + g[j, j] * beta[j]
            new = np.sign(rho) * max(abs(rho) - penalty, 0.0) / g[j, j]
            delta = max(delta, abs(new - beta[j]))
            beta[j] = new
        if delta < tol:
            break
    return _to_original(beta, sx, sy, mx, my, xcols)


def bayesian_ridge(df: DataFrame, xcols: Sequence[str], ycol: str, max_iter: int = 500, tol: float = 1e-10) -> LinearModel:
    """Posterior-mean coefficients with the prior precision ``alpha`` and
    noise precision ``lambda`` chosen by evidence maximisation (MacKay's
    fixed-point updates on the eigenvalues of the centred Gram matrix)."""
    n, mx, my, cxx, cxy, cyy = _moments(df, xcols, ycol)
    evals, evecs = np.linalg.eigh(cxx)
    evals = np.maximum(evals, 0.0)
    proj = evecs.T @ cxy
    alpha, lam = 1.0, 1.0 / max(cyy / n, 1e-12)
    m = np.zeros(len(xcols))
    for _ in range(max_iter):
        m_eig = lam * proj / (lam * evals + alpha)
        m = evecs @ m_eig
        gamma = float(np.sum(lam * evals / (lam * evals + alpha)))
        sse = float(cyy - 2 * m @ cxy + m @ cxx @ m)
        new_alpha = gamma / max(float(m @ m), 1e-300)
        new_lam = (n - gamma) / max(sse, 1e-300)
        done = abs(new_alpha - alpha) <= tol * alpha and abs(new_lam - lam) <= tol * lam
        alpha, lam = new_alpha, new_lam
        if done:
            break
    m = evecs @ (lam * proj / (lam * evals + alpha))
    return LinearModel(tuple(xcols), float(my - mx @ m), tuple(float(b) for b in m), {"alpha": alpha, "lambda": lam})


def importance(df: DataFrame, model: LinearModel) -> DataFrame:
    """|coefficient| x feature sample deviation, normalised to sum 1."""
    sds = df.agg(*[F.stddev_samp(F.col(f).cast("double")).alias(f) for f in model.features]).first()
    raw = [(f, abs(b) * float(sds[f] or 0.0)) for f, b in zip(model.features, model.coef, strict=True)]
    total = sum(v for _, v in raw)
    rows = [(f, v / total if total > 0 else 0.0) for f, v in raw]
    rows.sort(key=lambda r: (-r[1], r[0]))
    return df.sparkSession.createDataFrame(
        [(f, v, i + 1) for i, (f, v) in enumerate(rows)], "feature string, importance double, rank int"
    )
