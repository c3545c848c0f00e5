"""Density-connected parts of any number of points, exact.

Points at one place are counted once and weighted.  Space is cut into cells of
about equal counts; a cell also gets the points around it, finds the parts among
its own points, and names each after its smallest core point.  Only the names
that two cells give to the same point are then joined across cells, so pairs of
points are never written out.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_insights.operators.components import connected_components
from tabular_insights.operators.neighbors import cut_tree, matrix
from tabular_insights.session import cut_lineage

#: Pairs of points compared at once.
PAIRS = 1_000_000
#: Keeps rounding from parting points that lie exactly a radius apart.
SLACK = 1 + 1e-9


def close_pairs(points: np.ndarray, radius: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs of points within ``radius``, each pair once, in bounded slices."""
    # Far cells may fall together: distances decide, cells only propose.
    cells = np.minimum((points[:, :2] - points[:, :2].min(axis=0)) / (radius * SLACK), 2.0**30).astype(np.int64)
    column = cells[:, 1] + 1 if cells.shape[1] > 1 else np.ones(len(cells), np.int64)
    width = column.max() + 2
    key = cells[:, 0] * width + column
    order = np.argsort(key, kind="stable")
    key, held, at = key[order], points[order], np.arange(len(points))
    same_row = at + 1, np.searchsorted(key, key + 1, "right")
    next_row = np.searchsorted(key, key + width - 1, "left"), np.searchsorted(key, key + width + 1, "right")
    for low, high in (same_row, next_row):
        ends, start = np.cumsum(high - low), 0
        while start < len(at):
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + PAIRS, "right")))
            count = (high - low)[start:stop]
            i = np.repeat(at[start:stop], count)
            j = np.arange(len(i)) + np.repeat(low[start:stop] - (ends[start:stop] - count - before), count)
            squares = np.zeros(len(i))
            for f in range(held.shape[1]):
                squares += (held[i, f] - held[j, f]) ** 2
            near = np.sqrt(squares) <= radius
            yield order[i[near]], order[j[near]]
            start = stop


def unite(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the groups of each ``a`` and ``b`` one label, the smallest position of any member."""
    while True:
        one, other = label[a], label[b]
        apart = one != other
        if not apart.any():
            return
        a, b, one, other = a[apart], b[apart], one[apart], other[apart]
        np.minimum.at(label, np.maximum(one, other), np.minimum(one, other))
        while (label != label[label]).any():
            label[:] = label[label]


def density_parts(points: DataFrame, feats: Sequence[str], radius: float, min_points: int) -> DataFrame:
    """(id, component) of all points (id, ``feats``) but noise.

    Core points have at least ``min_points`` points within ``radius``, themselves
    included; a component is named after its smallest core point.  Other points
    near core points join the smallest component at hand.  Points with a null or
    NaN coordinate are noise.
    """
    rows = points.select("id", *[F.col(f).cast("double").alias(f) for f in feats]).dropna()
    places = cut_lineage(rows.groupBy(*feats).agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")))
    tree, reach = cut_tree(places, feats, places.count()), radius * SLACK

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, cell, off = tree.around(matrix(batch, feats), 2 * reach)
            table = pa.Table.from_batches([batch]).take(pa.array(row))
            yield from table.append_column("cell", pa.array(cell, pa.int32())).append_column("off", pa.array(off)).to_batches()

    def parts(table: pa.Table) -> pa.Table:
        held, ids, n, off = matrix(table, feats), *(table[c].to_numpy() for c in ("id", "n", "off"))
        weight = n.astype(float)
        if min_points > 1:
            for i, j in close_pairs(held, radius):
                weight += np.bincount(i, n[j], len(n)) + np.bincount(j, n[i], len(n))
        # Beyond ``reach`` of the cell, points lack some of their neighbours.
        own, core = off < 0, (weight >= min_points) & (off <= reach)
        label, border = np.arange(len(ids)), []
        for i, j in close_pairs(held, radius):
            both = core[i] & core[j]
            unite(label, i[both], j[both])
            for a, b in ((i, j), (j, i)):
                edge = own[a] & ~core[a] & core[b]
                border.append(np.stack([a[edge], b[edge]]))
        names = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(names, label[core], ids[core])
        outer, by = np.concatenate(border, axis=1) if border else np.zeros((2, 0), int)
        at = np.concatenate([np.flatnonzero(core), outer])
        name = names[label[np.concatenate([np.flatnonzero(core), by])]]
        return pa.table({"id": ids[at], "own": own[at], "core": core[at], "name": name})

    schema = ", ".join(f"`{f}` double" for f in feats) + ", id long, n long, cell int, off double"
    found = cut_lineage(places.mapInArrow(spread, schema).groupBy("cell").applyInArrow(parts, "id long, own boolean, core boolean, name long"))
    # The same core point under the names of two cells.
    links = found.where("own and core").select("id", F.col("name").alias("src")).join(found.where("not own").select("id", F.col("name").alias("dst")), "id")
    joined = connected_components(found.select(F.col("name").alias("id")).distinct(), links.where("src <> dst").select("src", "dst").distinct())
    named = found.where("own").join(joined.withColumnRenamed("id", "name"), "name").groupBy("id").agg(F.min("component").alias("component"))
    at_place = places.join(named, "id").select(*feats, "component")
    return rows.join(at_place, list(feats)).groupBy("id").agg(F.min("component").alias("component"))
