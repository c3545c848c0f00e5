"""Neighbour search and density clustering equal brute force; centroid
methods put each point at its nearest centre."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from tabular_insights.operators import clustering as cl
from tabular_insights.operators import features, ward
from tabular_insights.operators.neighbors import knn, radius_pairs
from tabular_insights.plans import segmentation
from tabular_insights.sources import store


def points(spark, n=120, seed=5):
    rng = np.random.default_rng(seed)
    centres = np.array([[0.0, 0.0], [5.0, 5.0], [10.0, 0.0]])
    pts = np.vstack([c + rng.normal(scale=0.4, size=(n // 3, 2)) for c in centres])
    pts = np.vstack([pts, [[20.0, 20.0]], [pts[0]]])  # one far outlier and one duplicate point
    rows = [(int(i), float(p[0]), float(p[1])) for i, p in enumerate(pts)]
    return spark.createDataFrame(rows, "id long, x double, y double"), pts


def test_radius_pairs_and_knn_equal_brute_force(spark):
    df, pts = points(spark)
    r = 0.5
    got = {(a, b) for a, b, _ in radius_pairs(df, df, ["x", "y"], r).collect()}
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    want = {(int(i), int(j)) for i, j in zip(*np.nonzero(d <= r))}
    assert got == want
    nn = knn(df, ["x", "y"], 3).collect()
    for q in (0, 5, len(pts) - 2):
        mine = sorted((r["rank"], r["c_id"]) for r in nn if r["q_id"] == q)
        order = sorted((d[q, j], j) for j in range(len(pts)) if j != q)[:3]
        assert [c for _, c in mine] == [j for _, j in order]


def test_dbscan_equals_brute_force(spark):
    df, pts = points(spark)
    eps, minpts = 0.6, 5
    labels = {r["id"]: r["cluster_id"] for r in cl.dbscan(df, ["x", "y"], eps, minpts, "id").collect()}
    d = np.sqrt(((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1))
    core = (d <= eps).sum(1) >= minpts
    assert labels[len(pts) - 2] == -1  # the far outlier is noise
    for i in range(len(pts)):
        for j in range(len(pts)):
            if core[i] and core[j] and d[i, j] <= eps:
                assert labels[i] == labels[j]
    assert len({v for v in labels.values() if v >= 0}) == 3


def test_kmeans_nearest_centre_and_predict(spark):
    df, pts = points(spark)
    labels, model = cl.kmeans(df.filter("id < 120"), ["x", "y"], 3, "id")
    assigned = {r["id"]: r["cluster_id"] for r in model.assign(df, "id").collect()}
    for i, p in enumerate(pts[:120]):
        dists = [math.dist(p, c) for c in model.centres]
        assert dists[assigned[i]] == min(dists)
    assert labels.select("cluster_id").distinct().count() == 3


def plain_ward(points: np.ndarray, k: int) -> set[frozenset[int]]:
    """Joins the cheapest pair of groups, one at a time."""
    groups = [[i] for i in range(len(points))]

    def cost(a: list[int], b: list[int]) -> float:
        apart = points[a].mean(axis=0) - points[b].mean(axis=0)
        return len(a) * len(b) / (len(a) + len(b)) * float(apart @ apart)

    while len(groups) > k:
        _, i, j = min((cost(a, b), i, j) for i, a in enumerate(groups) for j, b in enumerate(groups) if i < j)
        groups[i] += groups.pop(j)
    return {frozenset(g) for g in groups}


def test_agglomerative_equals_plain_ward(spark, monkeypatch):
    draw = np.random.default_rng(8)
    pts = np.concatenate([draw.normal(0, 1, (25, 2)), draw.normal(3, 0.3, (20, 2)), draw.uniform(-4, 6, (10, 2))])
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "id long, x double, y double")
    groups, plain = df.withColumn("n", F.lit(1)), {k: plain_ward(pts, k) for k in (1, 6)}
    for cell_groups in (2_000, 25):  # one cell, and several whose borders matter
        monkeypatch.setattr(ward, "CELL_GROUPS", cell_groups)
        joins = ward.hierarchy(groups, ["x", "y"]).persist()
        for k in plain:
            found: dict[int, set[int]] = {}
            for r in ward.cut(groups, joins, k).collect():
                found.setdefault(r["cluster_id"], set()).add(r["id"])
            assert {frozenset(g) for g in found.values()} == plain[k]


def test_agglomerative_with_few_or_repeated_points(spark):
    schema = "id long, x double"
    assert cl.agglomerative(spark.createDataFrame([], schema), ["x"], 3, "id").count() == 0
    rows = [(1, 0.0), (2, 0.0), (3, 5.0), (4, None)]
    got = {r["id"]: r["cluster_id"] for r in cl.agglomerative(spark.createDataFrame(rows, schema), ["x"], 3, "id").collect()}
    assert got == {1: 0, 2: 0, 3: 1}


def test_mean_shift_equals_moving_every_seed(spark):
    draw = np.random.default_rng(2)
    pts = np.concatenate([draw.normal(c, 0.7, (50, 2)) for c in ((0, 0), (4, 1), (1, 5))] + [draw.uniform(-3, 8, (15, 2))])
    modes = np.unique(np.round(pts / 1.5) * 1.5, axis=0)
    while True:
        near = np.sqrt(((modes[:, None] - pts) ** 2).sum(axis=-1)) <= 1.5
        moved = np.array([pts[n].mean(axis=0) for n in near])
        done = np.sqrt(((moved - modes) ** 2).sum(axis=1)).max() < 1.5e-3
        modes = moved
        if done:
            break
    kept: list[np.ndarray] = []
    for i in sorted(range(len(modes)), key=lambda i: (-near[i].sum(), tuple(modes[i]))):
        if all(math.dist(modes[i], m) >= 1.5 for m in kept):
            kept.append(modes[i])
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(pts)], "id long, x double, y double")
    for r in cl.mean_shift(df, ["x", "y"], 1.5, "id").collect():
        want = min(kept, key=lambda m: math.dist(m, pts[r["id"]]))
        assert np.allclose([r["mode_x"], r["mode_y"]], want, atol=1e-3)
    assert cl.mean_shift(df.limit(0), ["x", "y"], 1.5, "id").count() == 0


def test_incremental_components_do_not_depend_on_batches(spark):
    df, _ = points(spark)
    a, _, _ = cl.pca_components(df, ["x", "y"], 2)
    b, _, _ = cl.pca_components(cl.with_batches(df, "id", 7), ["x", "y"], 2, groups=["batch"])
    assert np.allclose(np.abs(a), np.abs(b))


def test_farthest_first_equals_brute_force(spark):
    df, pts = points(spark)
    got = cl.farthest_first(df, ["x", "y"], 4, "id")
    want = [pts[0]]
    for _ in range(3):
        d = np.min(np.stack([np.sqrt(((pts - c) ** 2).sum(axis=1)) for c in want]), axis=0)
        want.append(pts[int(np.argmax(d))])
    assert np.allclose(got, np.array(want))


def test_covariance_equals_numpy(spark):
    df, pts = points(spark)
    for batches in ([], ["batch"]):
        mean, cov, n = cl.covariance(cl.with_batches(df, "id", 7), ["x", "y"], batches)
        assert n == len(pts) and np.allclose(mean, pts.mean(axis=0)) and np.allclose(cov, np.cov(pts.T))


def test_segmentation_profiles_values_as_stored(spark):
    spellings = ["SMB", " smb", "Enterprise", "other", "OTHER"]
    rows = spark.createDataFrame(
        [(i, spellings[i % 5], float(i % 7), float(i % 3), float(i % 4), float(i), float(i * i)) for i in range(60)],
        "prospect_id long, segment string, " + ", ".join(f"{c} double" for c in segmentation.NUMERICAL),
    )
    run_id, labels = segmentation.segment(spark, rows, k=3)
    profile = store.load_table(spark, run_id, "cluster_profile").where("stat like 'share%'").collect()
    assert {r["stat"].removeprefix("share_segment_") for r in profile} == set(spellings)
    assert labels.count() == 60


def test_unknown_categories_compare_without_case(spark):
    rows = spark.createDataFrame([("Known",), (" known ",), ("Other",), ("OTHER",)], "segment string")
    encoder = features.fit_encoder(rows, ("segment",), (), (), {"segment": ["Known"]})
    assert sorted(encoder.names()) == ["segment_Known", "segment_other"]


def made_up_bridge(n: int = 40) -> list[tuple]:
    """Two lumps joined by a thin line of points, so the graph is one part."""
    draw = np.random.default_rng(4)
    left, right = draw.normal((0, 0), 0.5, (n, 2)), draw.normal((8, 0), 0.5, (n, 2))
    line = [(1.5 + 0.7 * i, 0.0) for i in range(8)]
    return [(i, float(x), float(y)) for i, (x, y) in enumerate([*left, *right, *line])]


def test_leading_eigenvectors_equal_a_dense_solution(spark):
    rows = made_up_bridge()
    pts = spark.createDataFrame(rows, "id long, x double, y double")
    graph = cl.neighbour_graph(pts, ["x", "y"], 0.8, 5)
    a = np.eye(len(rows))
    for r in graph.collect():
        a[r["src"], r["dst"]] = a[r["dst"], r["src"]] = r["weight"]
    d = np.sqrt(a.sum(axis=1))
    values, vectors = np.linalg.eigh(a / np.outer(d, d))
    got = cl.leading_eigenvectors(pts.select("id"), graph, 2, tol=1e-9).orderBy("id").toPandas()[["e_0", "e_1"]].to_numpy()
    # The same plane, whatever the signs.
    assert np.linalg.svd(vectors[:, -2:].T @ got)[1].min() > 0.999


def test_spectral_splits_at_the_bridge_and_between_parts(spark):
    rows = made_up_bridge()
    joined = {r["id"]: r["cluster_id"] for r in cl.spectral(spark.createDataFrame(rows, "id long, x double, y double"), ["x", "y"], 2, "id", 0.8, 5).collect()}
    assert len({joined[i] for i in range(40)}) == 1 and len({joined[i] for i in range(40, 80)}) == 1 and joined[0] != joined[40]
    parts = rows[:80] + [(99, 7.9, 3.0)]
    apart = {r["id"]: r["cluster_id"] for r in cl.spectral(spark.createDataFrame(parts, "id long, x double, y double"), ["x", "y"], 2, "id", 1.5, 5).collect()}
    assert apart[99] == apart[40] != apart[0] and set(apart.values()) == {0, 1}
