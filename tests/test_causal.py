"""Effect estimators against brute force on made-up rows with tied
scores, and against the planted effect of 2 on the study table."""

from __future__ import annotations

import pytest

from tabular_insights.operators import causal
from tabular_insights.plans import causal_jobs

# (id, treated, outcome, e): ties in e inside and across arms.
ROWS = [
    (1, 1, 5.0, 0.30), (2, 1, 6.0, 0.50), (3, 1, 7.0, 0.50), (4, 1, 9.0, 0.90), (5, 1, 4.0, 0.10),
    (6, 0, 3.0, 0.20), (7, 0, 4.0, 0.40), (8, 0, 2.0, 0.60), (9, 0, 5.0, 0.60), (10, 0, 1.0, 0.05), (11, 0, 6.0, 0.99),
]


def brute_matching(rows):
    def match(r, others):
        return min(others, key=lambda o: (abs(r[3] - o[3]), o[0]))

    tr = [r for r in rows if r[1] == 1]
    co = [r for r in rows if r[1] == 0]
    att = sum(r[2] - match(r, co)[2] for r in tr) / len(tr)
    atc = sum(match(r, tr)[2] - r[2] for r in co) / len(co)
    return {"ATT": att, "ATC": atc, "ATE": (len(tr) * att + len(co) * atc) / len(rows)}


def frame(spark):
    return spark.createDataFrame(ROWS, "record_id long, treated int, outcome double, e double")


def test_matching_equals_brute_force(spark):
    got = {r["estimand"]: r["estimate"] for r in causal.matching_effects(frame(spark), "treated", "outcome", "e", "record_id").collect()}
    want = brute_matching(ROWS)
    for k in want:
        assert got[k] == pytest.approx(want[k])


def test_matching_with_many_buckets_and_empty_arm(spark):
    df = frame(spark)
    got = {r["e"]: r["m_id"] for r in causal.nearest_match(
        causal._collapse(df.filter("treated = 1"), "outcome", "e", "record_id"),
        causal._collapse(df.filter("treated = 0"), "outcome", "e", "record_id"),
        bucket_rows=2,
    ).collect()}
    assert got[0.5] == 7 and got[0.9] == 11 and got[0.1] == 10
    one_arm = df.filter("treated = 1")
    assert all(r["estimate"] is None for r in causal.matching_effects(one_arm, "treated", "outcome", "e", "record_id").collect())


def test_matching_frames_only_grow(spark):
    """A frame that ends with its bucket is computed anew for every row, which takes quadratic time."""
    arm = causal._collapse(frame(spark), "outcome", "e", "record_id")
    plan = causal.nearest_matches(arm, arm)._jdf.queryExecution().optimizedPlan().toString().lower()
    assert "unboundedpreceding" in plan and "unboundedfollowing" not in plan


def test_histogram_counts(spark):
    h = {r["bin"]: (r["count_treated"], r["count_untreated"]) for r in causal.score_histogram(frame(spark), "treated", "e").collect()}
    assert len(h) == 10
    assert sum(v[0] for v in h.values()) == 5 and sum(v[1] for v in h.values()) == 6
    assert h[10] == (1, 1)


def test_planted_effect_is_recovered(spark, medium):
    report = {r["estimand"]: r for r in causal_jobs.treatment_effect_report(spark, medium).collect()}
    for k in ("ATT", "ATC", "ATE"):
        assert abs(report[k]["estimate"] - 2.0) < 0.25
    ols = {r["estimand"]: r["estimate"] for r in causal_jobs.causal_ols(spark, medium).collect()}
    assert all(abs(v - 2.0) < 0.25 for v in ols.values())


def test_stratified_standard_errors(spark):
    rows = [(i, (i // 10) % 2, float(i % 7) + 2.0 * ((i // 10) % 2), (i % 10) / 10 + 0.05) for i in range(200)]
    df = spark.createDataFrame(rows, "record_id long, treated int, outcome double, e double")
    eff, se = causal.stratified_effects(df, "treated", "outcome", "e")
    assert {r["n_dropped"] for r in eff.collect()} == {0}
    e = {r["estimand"]: r for r in se.collect()}
    for r in e.values():
        assert r["ci_low"] < r["estimate"] < r["ci_high"]
        assert 0.0 <= r["p_value"] <= 1.0
    # Scores that never share a stratum across arms: every stratum drops out.
    split = spark.createDataFrame([(i, i % 2, 1.0, (i % 10) / 10 + 0.05) for i in range(40)], df.schema)
    eff2, _ = causal.stratified_effects(split, "treated", "outcome", "e")
    assert all(r["estimate"] is None and r["n_dropped"] == 10 for r in eff2.collect())
