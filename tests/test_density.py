"""Density-connected parts against their definition, with one cell and with many."""

from __future__ import annotations

import numpy as np
import pytest

from tabular_insights.operators import clustering as cl
from tabular_insights.operators import neighbors


def plain_parts(points, radius, min_points):
    """{id: smallest core id of its part}, noise left out."""
    ids, at = np.array([p[0] for p in points]), np.array([p[1:] for p in points])
    near = np.sqrt(((at[:, None] - at[None]) ** 2).sum(axis=2)) <= radius
    core = near.sum(axis=1) >= min_points
    name = np.where(core, ids, ids.max() + 1)
    while True:
        least = np.where(near & core[None], name[None], ids.max() + 1).min(axis=1)
        new = np.where(core, np.minimum(name, least), name)
        if (new == name).all():
            return {int(i): int(n) for i, n in zip(ids, least) if n <= ids.max()}
        name = new


@pytest.mark.parametrize("cell_points", [20_000, 40])
def test_parts_and_core_distances_by_definition(spark, monkeypatch, cell_points):
    monkeypatch.setattr(neighbors, "CELL_POINTS", cell_points)
    draw = np.random.default_rng(5)
    places = np.concatenate([draw.uniform(0, 10, (350, 2)), draw.integers(0, 10, (150, 2)).astype(float), np.full((30, 2), 4.5)])
    points = [(i, float(x), float(y)) for i, (x, y) in enumerate(places)]
    df = spark.createDataFrame([*points, (900, None, 1.0), (901, float("nan"), 1.0)], "id long, x double, y double")
    for radius, min_points in ((0.45, 4), (0.3, 1)):
        got = {r.id: r.component for r in cl.density_parts(df, ["x", "y"], radius, min_points).collect()}
        assert got == plain_parts(points, radius, min_points)
    distances = np.sort(np.sqrt(((places[:, None] - places[None]) ** 2).sum(axis=2)), axis=1)[:, 3]
    got = {r.id: r.core_distance for r in cl.core_distances(df, ["x", "y"], 4, 0.5, "id").collect()}
    assert got == {**{i: float(d) if d <= 0.5 else None for i, d in enumerate(distances)}, 900: None, 901: None}


def test_graph_parts_are_those_of_the_edges(spark):
    draw = np.random.default_rng(6)
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(draw.uniform(0, 10, (200, 2)))], "id long, x double, y double")
    edges = cl.neighbour_graph(df, ["x", "y"], 0.3, 2)
    want = {tuple(r) for r in cl.connected_components(df.select("id"), edges).collect()}
    assert {tuple(r) for r in cl.graph_parts(df, ["x", "y"], 0.3, 2).collect()} == want
