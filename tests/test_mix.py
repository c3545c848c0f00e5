"""Media-mix pieces: transforms, lag profiles, the candidate Gram matrix
and the budget split against direct computation."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from tabular_insights.operators import mix


def _split(spark, curves, budget, step=1000.0):
    return {r["channel"]: r["spend_after"] for r in mix.allocate_budget(spark, curves, budget, step).collect()}


def _total(curves, alloc):
    return sum(mix.response(b, k, alloc[ch]) for ch, b, k in curves)


def test_budget_split_is_greedy_optimum(spark):
    curves = [("a", 300.0, 200.0), ("b", 100.0, 50.0), ("c", 200.0, 400.0)]
    got = _split(spark, curves, 1000.0, 100.0)
    assert sum(got.values()) == pytest.approx(1000.0)
    best = max(
        (combo for combo in itertools.product(range(11), repeat=3) if sum(combo) == 10),
        key=lambda c: sum(mix.response(b, k, 100.0 * x) for (_, b, k), x in zip(curves, c)),
    )
    want = {ch: 100.0 * x for (ch, _, _), x in zip(curves, best)}
    assert _total(curves, got) == pytest.approx(_total(curves, want))
    assert all(v == 0 for v in _split(spark, curves, 0.0).values())
    # A remainder below one step still lands somewhere: the budget is kept.
    assert sum(_split(spark, curves, 1050.0, 100.0).values()) == pytest.approx(1050.0)


def test_lag_profile_sums_to_one(spark):
    prof = mix.lag_profile(spark, {"tv": mix.Transform("geometric", 0.6, 1e-4), "x": mix.Transform("geometric", 0.0, 1e-4)}).collect()
    tv = [r for r in prof if r["channel"] == "tv"]
    assert sum(r["weight"] for r in tv) == pytest.approx(1.0)
    assert max(r["cumulative_weight"] for r in tv) == pytest.approx(1.0)
    x = {r["lag"]: r["weight"] for r in prof if r["channel"] == "x"}
    assert x[0] == 1.0 and all(v == 0 for k, v in x.items() if k)


def test_candidate_gram_matches_direct(spark):
    rng = np.random.default_rng(1)
    rows = []
    for g in ("G1", "G2"):
        for w in range(12):
            rows.append((g, w, float(rng.uniform(0, 5000)), float(rng.normal(100, 5)), 1.0, 0.0))
    import datetime as dt
    rows = [(g, dt.date(2024, 1, 1) + dt.timedelta(days=7 * w), s, y, p, q) for g, w, s, y, p, q in rows]
    df = spark.createDataFrame(rows, "geo_code string, week_start date, tv double, sales double, price_index double, promo double")
    cands = {"tv": [mix.Transform("geometric", 0.5, 1e-4)]}
    xtx, xty, yty, n = mix.candidate_gram(df, ["tv"], ["price_index"], cands)
    assert n == 24
    xs, ys = [], []
    for g in ("G1", "G2"):
        sub = [r for r in rows if r[0] == g]
        spend = np.array([r[2] for r in sub])
        stock = np.convolve(spend, 0.5 ** np.arange(8))[: len(spend)]
        x = 1 - np.exp(-1e-4 * stock)
        xs.append(x - x.mean())
        y = np.array([r[3] for r in sub])
        ys.append(y - y.mean())
    x, y = np.concatenate(xs), np.concatenate(ys)
    assert xtx[0, 0] == pytest.approx(x @ x)
    assert xty[0] == pytest.approx(x @ y)
    assert yty == pytest.approx(y @ y)
