"""Nearest neighbours against all distances, on crowded, repeated and odd points."""

from __future__ import annotations

import numpy as np
import pytest

from tabular_insights.operators import neighbors


def made_up_points(n: int, seed: int = 3) -> list[tuple]:
    """A dense lump, a wide cloud, one place held by many points, ties on a lattice."""
    draw = np.random.default_rng(seed)
    lump = draw.normal(5.0, 1e-3, (n // 4, 3))
    cloud = draw.uniform(-100, 100, (n // 4, 3))
    lattice = draw.integers(0, 3, (n - 2 * (n // 4) - n // 5, 3)).astype(float)
    points = np.vstack([lump, cloud, lattice, np.tile([[1.0, 1.0, 1.0]], (n // 5, 1))])
    ids = draw.permutation(10 * n)[:n]
    return [(int(i), *map(float, p)) for i, p in zip(ids, points)]


def all_distances(rows: list[tuple], k: int) -> set[tuple]:
    ids, p = np.array([r[0] for r in rows]), np.array([r[1:] for r in rows])
    out = set()
    for i in range(len(rows)):
        d = np.sqrt(((p - p[i]) ** 2).sum(axis=1))
        near = sorted((float(d[j]), int(ids[j])) for j in range(len(rows)) if j != i)[:k]
        out |= {(int(ids[i]), c, round(dist, 9), rank) for rank, (dist, c) in enumerate(near, 1)}
    return out


@pytest.mark.parametrize("cell_points", [50, 100_000])
def test_neighbours_equal_all_distances(spark, monkeypatch, cell_points):
    monkeypatch.setattr(neighbors, "CELL_POINTS", cell_points)
    rows = made_up_points(1_200)
    df = spark.createDataFrame(rows, "id long, x double, y double, z double")
    got = {(r["q_id"], r["c_id"], round(r["dist"], 9), r["rank"]) for r in neighbors.knn(df, ["x", "y", "z"], 4).collect()}
    assert got == all_distances(rows, 4)


def test_points_without_a_place_and_few_points(spark):
    schema = "id long, x double, y double"
    odd = [(1, None, 0.0), (2, float("nan"), 1.0), (3, 0.0, 0.0), (4, 3.0, 4.0)]
    got = sorted(map(tuple, neighbors.knn(spark.createDataFrame(odd, schema), ["x", "y"], 5).collect()))
    assert got == [(3, 4, 5.0, 1), (4, 3, 5.0, 1)]
    assert neighbors.knn(spark.createDataFrame(odd[:3], schema), ["x", "y"], 5).count() == 0
    assert neighbors.knn(spark.createDataFrame([], schema), ["x", "y"], 5).count() == 0
