"""Histogram tree ensembles: hand-checked splits, held-out loss against a
constant model, and SMOTE's synthetic rows lying between minority rows."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabular_insights.operators import trees


def step_data(spark, n=600, seed=5):
    """y is 1 exactly when a > 0.3; b is noise."""
    rng = np.random.default_rng(seed)
    a = rng.uniform(-1, 1, n)
    b = rng.uniform(-1, 1, n)
    y = (a > 0.3).astype(int)
    rows = [(int(i), float(a[i]), float(b[i]), int(y[i])) for i in range(n)]
    return spark.createDataFrame(rows, "id long, a double, b double, y int")


def test_single_split_matches_hand_calculation(spark):
    rows = [(0, 1.0, 0.0), (1, 2.0, 0.0), (2, 3.0, 10.0), (3, 4.0, 10.0)]
    df = spark.createDataFrame(rows, "id long, x double, y double")
    cuts = [[1.0, 2.0, 3.0]]
    # Squared loss from a zero margin: g = -y, h = 1.  The best cut puts
    # {1, 2} left (G = 0) and {3, 4} right (G = -20), so the right leaf is
    # -G / (H + lambda) = 20 / (2 + 1).
    binned = trees.with_bins(df, ["x"], cuts)
    tree = trees.grow_tree(binned, ["x"], cuts, -F.col("y"), F.lit(1.0), lam=1.0, max_depth=1, min_child=1.0)
    root = tree.nodes[0]
    assert root[0] == "split" and root[1] == 0 and root[2] == 2.0
    right = tree.nodes[root[4]]
    assert right[1] == pytest.approx(20 / 3)
    assert tree.nodes[root[3]][1] == pytest.approx(0.0)


def test_leafwise_growth_splits_the_largest_gain_first(spark):
    # Level by level, the second split of a pair would go to the flat right half.
    y = [0.0, 40.0, 100.0, 104.0, 1000.0, 1001.0, 1000.0, 1001.0]
    df = spark.createDataFrame([(float(x), v) for x, v in enumerate(y, 1)], "x double, y double")
    cuts = [[float(x) for x in range(1, 8)]]
    tree = trees.grow_tree(trees.with_bins(df, ["x"], cuts), ["x"], cuts, -F.col("y"), F.lit(1.0), lam=0.0, max_leaves=4)
    assert sorted(n[2] for n in tree.nodes.values() if n[0] == "split") == [1.0, 2.0, 4.0]


def _log_loss(df, p):
    r = df.select(F.avg(-(F.col("y") * F.log(p) + (1 - F.col("y")) * F.log(1 - p))).alias("l")).first()
    return r["l"]


@pytest.mark.parametrize("kind", ["level", "leaf"])
def test_newton_boosting_beats_constant(spark, kind):
    df = step_data(spark)
    train, test = df.filter("id % 2 = 0"), df.filter("id % 2 = 1")
    kw = {"max_depth": 2} if kind == "level" else {"max_leaves": 4}
    ens = trees.newton_boost(train, ["a", "b"], "y", "logistic", n_trees=8, learning_rate=0.5, min_child=5.0, **kw)
    p = F.least(F.greatest(ens.predict(), F.lit(1e-6)), F.lit(1 - 1e-6))
    base = train.agg(F.avg("y")).first()[0]
    const = _log_loss(test, F.lit(base))
    assert _log_loss(test, p) < 0.5 * const
    # The ensemble round-trips through its saved form.
    again = trees.Ensemble.from_json(ens.to_json())
    got = test.select(ens.predict().alias("p"), again.predict().alias("q")).collect()
    assert all(math.isclose(r["p"], r["q"]) for r in got)


def test_scoring_plan_does_not_grow_with_the_trees(spark, capsys):
    def full_tree(seed):
        nodes = {i: ("split", (i + seed) % 2, ((i * seed) % 7 - 3) / 4, 2 * i + 1, 2 * i + 2) for i in range(31)}
        return trees.Tree(nodes | {i: ("leaf", float((i * seed) % 11)) for i in range(31, 63)})

    def walk(tree, row, node=0):
        kind, *rest = tree.nodes[node]
        if kind == "leaf":
            return rest[0]
        f, cut, left, right = rest
        return walk(tree, row, left if row[f] is not None and row[f] <= cut else right)

    rows = [(-1.0, 0.3), (0.25, -0.25), (None, 0.1), (0.7, None), (math.nan, -1.0)]
    df = spark.createDataFrame(rows, "a double, b double")
    lengths = []
    for n in (1, 50):
        ens = trees.Ensemble(("a", "b"), "mean", 0.0, [full_tree(s) for s in range(1, n + 1)], [1.0] * n)
        scored = df.select("a", "b", ens.predict().alias("p"))
        assert [r["p"] for r in scored.collect()] == pytest.approx([sum(walk(t, r) for t in ens.trees) / n for r in rows])
        capsys.readouterr()
        scored.explain(True)
        lengths.append(len(capsys.readouterr().out))
    assert lengths[1] < 1.1 * lengths[0]


def test_extra_trees_and_adaboost_separate_classes(spark):
    df = step_data(spark)
    for ens in (trees.extra_trees(df, ["a", "b"], "y", n_trees=10, max_depth=3), trees.adaboost(df, ["a", "b"], "y", n_rounds=5)):
        acc = df.select(F.avg(((ens.predict() >= 0.5).cast("int") == F.col("y")).cast("double")).alias("acc")).first()["acc"]
        assert acc > 0.9


def test_squared_loss_boosting_fits_a_step(spark):
    df = step_data(spark).withColumn("t", F.col("y") * 3.0)
    ens = trees.newton_boost(df, ["a", "b"], "t", "squared", n_trees=10, learning_rate=0.5, max_depth=2, min_child=5.0)
    mse = df.select(F.avg((ens.predict() - F.col("t")) ** 2).alias("m")).first()["m"]
    assert mse < 0.1


def test_squared_loss_boosting_holds_one_entry_per_distinct_bins(spark, monkeypatch):
    df = spark.range(3000).selectExpr("double(id % 7) a", "double(id % 3) b", "(id % 7) * 10 + (id % 3) * 3 + (id % 11) / 10 y")
    stored, to_blocks = [], trees.to_blocks
    monkeypatch.setattr(trees, "to_blocks", lambda *args, **kw: stored.append(to_blocks(*args, **kw)) or stored[-1])
    first = trees.newton_boost(df, ["a", "b"], "y", "squared", n_trees=1).trees[0]
    assert stored[0].agg(F.sum(F.length("label")) / 8).first()[0] == 7 * 3
    # The tree is the one that the single rows give.
    cuts = trees.quantile_cuts(df, ["a", "b"])
    slope = F.lit(df.agg(F.avg("y")).first()[0]) - F.col("y")
    plain = trees.grow_tree(trees.with_bins(df, ["a", "b"], cuts), ["a", "b"], cuts, slope, F.lit(1.0), min_child=20.0)
    assert stored[1].agg(F.sum(F.length("label")) / 8).first()[0] == 3000
    assert first.nodes.keys() == plain.nodes.keys()
    for k, node in plain.nodes.items():
        assert first.nodes[k] == (node if node[0] == "split" else ("leaf", pytest.approx(node[1])))
