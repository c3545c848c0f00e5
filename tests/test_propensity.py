"""Reports on saved conversion scores add up to the scores themselves."""

from __future__ import annotations

import pytest

from tabular_insights.plans import propensity_jobs


def test_segment_report_covers_every_score(spark, small):
    groups = propensity_jobs.prospect_scores_by_segment(spark, small).collect()
    scores = [r["y_pred"] for r in propensity_jobs.propensity_score_all(spark, small).collect()]
    assert sum(g["n_scored"] for g in groups) == len(scores)
    assert sum(g["n_scored"] * g["mean_score"] for g in groups) == pytest.approx(sum(scores))
    assert all((g["conversion_rate"] is None) == (g["n_labelled"] == 0) for g in groups)
