"""Saved models give the same results when loaded by their run id."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabular_insights.operators import mix, trees
from tabular_insights.operators.clustering import CentroidModel
from tabular_insights.operators.regression import LinearModel
from tabular_insights.plans import mix_jobs, propensity_jobs, regression_jobs, rescoring, saved_models, segmentation
from tabular_insights.sources import store
from tabular_insights.sources.tables import read_table


def test_own_models_keep_their_state():
    transforms = {"tv": mix.Transform("peaked", 0.3, 1e-4, 2)}
    for model in (
        LinearModel(("a", "b"), 0.1, (1 / 3, -2e-17), {"alpha": 0.7}),
        CentroidModel(("a",), [[0.1], [2.0]], [[1 / 3]], [0.2]),
        trees.Ensemble(("a",), "logistic", 0.1, [trees.Tree({0: ("leaf", 0.3)})], [0.1]),
        mix.MixModel(("tv",), ("promo",), transforms, {"tv": 1 / 7}, {"promo": 0.2}, 3.0),
    ):
        again = type(model).from_json(model.to_json())
        assert again == model


def test_unknown_run_is_an_error(spark):
    with pytest.raises(store.UnknownRun):
        saved_models.load_model(spark, "no-such-run")


def test_segmentation_reload_equals_saved_labels(spark, small):
    rows = segmentation.cluster_model_reload(spark, small).collect()
    assert rows and all(r["cluster_id"] == r["saved_cluster_id"] for r in rows)
    run_id = store.latest_run(spark, "prospect_segmentation", store.dataset_key(spark, small, ["prospects"]))["run_id"]
    loud = read_table(spark, small, "prospects").where("prospect_id % 9 = 0").withColumn("segment", F.concat(F.lit(" "), F.upper("segment"), F.lit("\t")))
    part = {r["prospect_id"]: r["cluster_id"] for r in segmentation.assign(spark, loud, run_id).collect()}
    assert part == {r["prospect_id"]: r["cluster_id"] for r in rows if r["prospect_id"] in part}
    new = loud.where("segment is not null").withColumn("segment", F.lit("a segment never seen"))
    assert segmentation.assign(spark, new, run_id).where("cluster_id between 0 and 4").count() == len(part)


def test_saved_regressions_repeat_their_predictions(spark, small):
    forest = regression_jobs.regression_random_forest(spark, small)
    key = regression_jobs.study_key(spark, small)
    model, _ = saved_models.load_model(spark, store.latest_run(spark, "regression_random_forest", key)["run_id"])
    again = regression_jobs.predictions(regression_jobs.complete_records(spark, small), {"forest": model, "flat": LinearModel(("w0",), 2.0, (0.0,))})
    both = forest.join(again, "record_id").collect()
    assert len(both) == forest.count() and all(r["y_pred"] == r["forest"] and r["flat"] == 2.0 for r in both)


def test_conversion_models_are_compared_on_the_same_rows(spark, small):
    prospects, key = read_table(spark, small, "prospects"), propensity_jobs.prospects_key(spark, small)
    first = {r["prospect_id"]: r["y_pred"] for r in rescoring.CANDIDATES["extra_trees"](spark, small).collect()}
    rescoring.CANDIDATES["logistic"](spark, small)
    runs = {name: store.latest_run(spark, f"propensity_{name}", key)["run_id"] for name in ("logistic", "extra_trees")}
    again = propensity_jobs.PropensityRun.load(spark, runs["extra_trees"]).score(propensity_jobs.complete_prospects(prospects))
    assert first.items() <= {r["prospect_id"]: r["y_pred"] for r in again.collect()}.items()
    rows = rescoring.compare_models(spark, prospects, runs, key).collect()
    assert {r["n_test"] for r in rows} == {len(first)}
    assert [r["model"] for r in rows if r["chosen"]] == [max(rows, key=lambda r: (r["auc"], -ord(r["model"][0])))["model"]]
    saved = store.load_table(spark, store.latest_run(spark, "propensity_model_choice", key)["run_id"], "open_scores")
    assert saved.count() == propensity_jobs.complete_prospects(prospects).where("converted is null").count()


def test_balanced_training_adds_rows_to_the_rarer_class(spark, small):
    rows = propensity_jobs.with_split(propensity_jobs.modelling_rows(read_table(spark, small, "prospects"))).where("is_train")
    both = rows.unionByName(propensity_jobs.synthetic_rows(rows), allowMissingColumns=True)
    counts = [r["count"] for r in both.groupBy("converted").count().collect()]
    assert len(counts) == 2 and counts[0] == counts[1]
    table = {r["metric"]: r for r in rescoring.propensity_train_balanced(spark, small).collect()}
    assert set(table) == {"accuracy", "precision", "recall", "f1", "auc", "gini", "log_loss"}
    assert table["gini"]["balanced"] == pytest.approx(2 * table["auc"]["balanced"] - 1)


def test_rescoring_changes_only_changed_prospects(spark, small):
    rows = rescoring.prospect_rescore(spark, small).collect()
    assert len({r["prospect_id"] for r in rows}) == len(rows) > 0
    assert any(r["features_changed"] for r in rows)
    assert all(r["score"] == r["previous_score"] for r in rows if not r["features_changed"])


def test_media_mix_reload_adds_up(spark, small):
    contributions = {r["channel"]: r["contribution"] for r in mix_jobs.media_mix_model(spark, small).collect()}
    rows = mix_jobs.media_mix_reload(spark, small).collect()
    saved = store.load_table(spark, mix_jobs.saved_mix(spark, small), "fitted_series")
    fitted = {(r["geo_code"], r["week_start"]): r["fitted"] for r in saved.collect()}
    assert len(fitted) == len(rows)
    for r in rows:
        assert r["fitted"] == pytest.approx(fitted[r["geo_code"], r["week_start"]])
        assert r["fitted"] == pytest.approx(r["baseline"] + sum(r[c] for c in contributions))
        assert min(r[c] for c in contributions) >= 0
    for channel, total in contributions.items():
        assert sum(r[channel] for r in rows) == pytest.approx(total)


def test_budget_plan_beats_the_current_split(spark, small):
    rows = mix_jobs.media_budget_plan(spark, small).collect()
    assert sum(r["spend_after"] for r in rows) == pytest.approx(sum(r["spend_before"] for r in rows))
    assert sum(r["response_after"] for r in rows) >= sum(r["response_before"] for r in rows) - 1e-9
    assert all(r["spend_after"] == 0 for r in mix_jobs.media_budget_plan(spark, small, 0.0).collect())


def test_best_split_equals_a_fine_search():
    curves = {"a": (300.0, 0.005), "b": (100.0, 0.02), "c": (0.0, 0.1)}
    got = mix.best_split(curves, 1_000.0)

    def total(a, b):
        return mix.response(300.0, 200.0, a) + mix.response(100.0, 50.0, b)

    assert sum(got.values()) == pytest.approx(1_000.0) and got["c"] == 0
    assert total(got["a"], got["b"]) >= max(total(x, 1_000.0 - x) for x in range(1_001)) - 1e-9
    assert mix.best_split({"a": (0.0, 1.0), "b": (0.0, 1.0)}, 10.0) == {"a": 5.0, "b": 5.0}
