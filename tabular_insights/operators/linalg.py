"""Least squares from one distributed Gram aggregate.

One grouped pass yields n, the sums of x and y and the cross-products
XᵀX, Xᵀy and yᵀy; only those d x d summaries reach the driver, where the
normal equations are solved on centred moments.  Weighted and grouped
fits (one solve per group) reuse the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Groups solved on the driver after one aggregate; more than this many
# groups means the grouping key is not a model-sized summary.
MAX_GROUPS = 100_000


@dataclass
class Fit:
    intercept: float
    coef: np.ndarray
    n: float
    sse: float
    sst: float

    def predict(self, xcols: Sequence[str]) -> Column:
        e = F.lit(float(self.intercept))
        for c, b in zip(xcols, self.coef, strict=True):
            e = e + F.col(c) * F.lit(float(b))
        return e


def gram_aggregates(xcols: Sequence[str], ycol: str, weight: str | None = None) -> list[Column]:
    w = F.col(weight) if weight else F.lit(1.0)
    aggs = [F.sum(w).alias("n"), F.sum(w * F.col(ycol)).alias("sy"), F.sum(w * F.col(ycol) * F.col(ycol)).alias("syy")]
    for i, a in enumerate(xcols):
        aggs.append(F.sum(w * F.col(a)).alias(f"sx_{i}"))
        aggs.append(F.sum(w * F.col(a) * F.col(ycol)).alias(f"sxy_{i}"))
        for j in range(i, len(xcols)):
            aggs.append(F.sum(w * F.col(a) * F.col(xcols[j])).alias(f"sxx_{i}_{j}"))
    return aggs


def gram(df: DataFrame, xcols: Sequence[str], ycol: str, weight: str | None = None, groups: Sequence[str] = ()) -> DataFrame:
    """The Gram summary per group (one row when ungrouped)."""
    cols = [*xcols, ycol, *([weight] if weight else [])]
    clean = df.dropna(subset=cols)
    if groups:
        return clean.groupBy(*groups).agg(*gram_aggregates(xcols, ycol, weight))
    return clean.agg(*gram_aggregates(xcols, ycol, weight))


def solve(row, d: int, ridge: float | np.ndarray = 0.0, intercept: bool = True) -> Fit:
    """Solve the normal equations from one Gram row (centred when fitting an intercept)."""
    n = float(row["n"] or 0.0)
    if n <= 0:
        return Fit(float("nan"), np.full(d, np.nan), 0.0, float("nan"), float("nan"))
    sx = np.array([row[f"sx_{i}"] for i in range(d)], dtype=float)
    sxy = np.array([row[f"sxy_{i}"] for i in range(d)], dtype=float)
    sxx = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            sxx[i, j] = sxx[j, i] = row[f"sxx_{i}_{j}"]
    sy, syy = float(row["sy"]), float(row["syy"])
    if intercept:
        mx, my = sx / n, sy / n
        cxx = sxx - n * np.outer(mx, mx)
        cxy = sxy - n * mx * my
        cyy = syy - n * my * my
    else:
        mx, my = np.zeros(d), 0.0
        cxx, cxy, cyy = sxx, sxy, syy
    pen = np.diag(np.broadcast_to(np.asarray(ridge, dtype=float), (d,))) if d else np.zeros((0, 0))
    a = cxx + pen
    beta = np.linalg.lstsq(a, cxy, rcond=None)[0] if d else np.zeros(0)
    b0 = my - mx @ beta if intercept else 0.0
    sse = float(cyy - 2 * beta @ cxy + beta @ cxx @ beta)
    sst = float(syy - n * (sy / n) ** 2)
    return Fit(float(b0), beta, n, max(sse, 0.0), sst)


def ols(
    df: DataFrame,
    xcols: Sequence[str],
    ycol: str,
    weight: str | None = None,
    ridge: float = 0.0,
    intercept: bool = True,
) -> Fit:
    """Weighted (optionally ridge-penalised) least squares in one pass."""
    return solve(gram(df, xcols, ycol, weight).first(), len(xcols), ridge, intercept)


def grouped_ols(
    df: DataFrame,
    xcols: Sequence[str],
    ycol: str,
    groups: Sequence[str],
    weight: str | None = None,
    ridge: float = 0.0,
) -> dict[tuple, Fit]:
    """One fit per group from a single grouped aggregate."""
    rows = gram(df, xcols, ycol, weight, groups).limit(MAX_GROUPS + 1).collect()
    if len(rows) > MAX_GROUPS:
        raise ValueError("too many groups for driver-side solves")
    return {tuple(r[g] for g in groups): solve(r, len(xcols), ridge) for r in rows}


def gram_matrices(row, d: int) -> tuple[float, np.ndarray, np.ndarray, np.ndarray, float, float]:
    """(n, sx, sxx, sxy, sy, syy) of one Gram row, as arrays."""
    n = float(row["n"] or 0.0)
    sx = np.array([row[f"sx_{i}"] or 0.0 for i in range(d)], dtype=float)
    sxy = np.array([row[f"sxy_{i}"] or 0.0 for i in range(d)], dtype=float)
    sxx = np.zeros((d, d))
    for i in range(d):
        for j in range(i, d):
            sxx[i, j] = sxx[j, i] = row[f"sxx_{i}_{j}"] or 0.0
    return n, sx, sxx, sxy, float(row["sy"] or 0.0), float(row["syy"] or 0.0)


def nnls(a: np.ndarray, b: np.ndarray, nonneg: np.ndarray, iters: int = 500) -> np.ndarray:
    """Minimise x'Ax/2 - b'x with x_i >= 0 where ``nonneg`` (projected
    coordinate descent on a d x d system; A positive semi-definite)."""
    d = len(b)
    x = np.zeros(d)
    diag = np.diag(a).copy()
    diag[diag <= 0] = 1e-12
    for _ in range(iters):
        delta = 0.0
        for i in range(d):
            g = b[i] - a[i] @ x + a[i, i] * x[i]
            xi = g / diag[i]
            if nonneg[i] and xi < 0:
                xi = 0.0
            delta = max(delta, abs(xi - x[i]))
            x[i] = xi
        if delta < 1e-12 * (1 + np.abs(x).max()):
            break
    return x
