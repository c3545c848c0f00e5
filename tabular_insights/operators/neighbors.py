"""Exact neighbour search.

Within a radius: points are keyed by grid cells of side ``r`` on two blocking
coordinates; each query probes its own and the eight surrounding cells through
an equi-join and the full distance is filtered exactly.  Projection onto
coordinates never increases a distance, so every pair within ``r`` meets in
some probed cell: the search is exact with no cartesian product.

The k nearest: space is cut into cells of about equal row counts, however
dense, and a query searches only cells and blocks nearer than what it found.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabular_insights.functions.draws import uniform
from tabular_insights.session import cut_lineage


def _dist(a: str, b: str, feats: Sequence[str]) -> Column:
    s = F.lit(0.0)
    for f in feats:
        s = s + (F.col(f"{a}.{f}") - F.col(f"{b}.{f}")) ** 2
    return F.sqrt(s)


def radius_pairs(
    queries: DataFrame,
    candidates: DataFrame,
    feats: Sequence[str],
    r: float,
    id_col: str = "id",
    block: Sequence[str] | None = None,
) -> DataFrame:
    """(q_id, c_id, dist) for every candidate within ``r`` of a query,
    the query itself included when it is a candidate."""
    block = list(block or feats[:2])
    cells = [F.floor(F.col(b) / F.lit(r)).cast("long").alias(f"_c{i}") for i, b in enumerate(block)]
    c = candidates.select(F.col(id_col).alias("c_id"), *[F.col(f) for f in feats], *cells)
    offsets = [(dx, dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)] if len(block) == 2 else [(dx,) for dx in (-1, 0, 1)]
    q = queries.select(F.col(id_col).alias("q_id"), *[F.col(f) for f in feats], *cells)
    probe = F.explode(F.array(*[F.struct(*[(F.col(f"_c{i}") + F.lit(o[i])).alias(f"_p{i}") for i in range(len(block))]) for o in offsets]))
    q = q.withColumn("_probe", probe)
    for i in range(len(block)):
        q = q.withColumn(f"_p{i}", F.col(f"_probe._p{i}"))
    q = q.drop("_probe", *[f"_c{i}" for i in range(len(block))])
    cond = [F.col(f"q._p{i}") == F.col(f"c._c{i}") for i in range(len(block))]
    j = q.alias("q").join(c.alias("c"), cond)
    d = _dist("q", "c", feats)
    return j.select(F.col("q.q_id").alias("q_id"), F.col("c.c_id").alias("c_id"), d.alias("dist")).filter(F.col("dist") <= F.lit(r))


#: Points of one cell, and cells at most: beyond that cells grow with the data.
CELL_POINTS, MOST_CELLS = 20_000, 4_096
#: Sampled points per cell that place the cuts.  They decide how even cells are, not what is found.
SAMPLE_PER_CELL = 16
#: Points compared at once within a cell.
BLOCK = 256


class CutTree:
    """Cuts of space into 2^depth cells of about equal counts, each at a median of the widest coordinate."""

    def __init__(self, sample: np.ndarray, depth: int):
        self.depth, self.axis, self.at = depth, np.zeros((1 << depth) - 1, int), np.zeros((1 << depth) - 1)
        node = np.zeros(len(sample), int)
        for place in range(len(self.at)):
            here = node == place
            if here.any():
                held = sample[here]
                self.axis[place] = np.argmax(held.max(axis=0) - held.min(axis=0))
                self.at[place] = np.median(held[:, self.axis[place]])
                node[here] = self._below(held, node[here])

    def _below(self, points: np.ndarray, node: np.ndarray) -> np.ndarray:
        return 2 * node + 1 + (points[np.arange(len(points)), self.axis[node]] > self.at[node])

    def cell(self, points: np.ndarray) -> np.ndarray:
        node = np.zeros(len(points), int)
        for _ in range(self.depth):
            node = self._below(points, node)
        return node - len(self.at)

    def around(self, points: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Position, cell and distance for each point and each cell at most
        ``reach`` away along every coordinate; -1 is the distance to its own cell."""
        row, node, off = np.arange(len(points)), np.zeros(len(points), int), np.full(len(points), -1.0)
        for _ in range(self.depth):
            gap = points[row, self.axis[node]] - self.at[node]
            there, away = 2 * node + 1 + (gap > 0), np.abs(gap)
            over = away <= reach
            node = np.concatenate([there, (4 * node + 3 - there)[over]])
            row, off = np.concatenate([row, row[over]]), np.concatenate([off, np.maximum(off, away)[over]])
        return row, node - len(self.at), off

    def place(self, rows: DataFrame, feats: Sequence[str]) -> DataFrame:
        """``rows`` with the column cell."""

        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                cells = pa.array(self.cell(matrix(batch, feats)), pa.int32())
                yield pa.RecordBatch.from_arrays([*batch.columns, cells], names=[*batch.schema.names, "cell"])

        return rows.mapInArrow(add, T.StructType([*rows.schema.fields, T.StructField("cell", T.IntegerType())]))


def _blocks(points: np.ndarray) -> list[np.ndarray]:
    """Positions of the points in boxes of at most BLOCK points each."""
    waiting, out = [np.arange(len(points))], []
    while waiting:
        at = waiting.pop()
        if len(at) <= BLOCK:
            out.append(at)
            continue
        held = points[at]
        order = np.argsort(held[:, np.argmax(held.max(axis=0) - held.min(axis=0))], kind="stable")
        waiting += [at[order[: len(at) // 2]], at[order[len(at) // 2 :]]]
    return out


def _gap(low: np.ndarray, high: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Distance between boxes, never above that of any two points in them."""
    apart = np.maximum(np.maximum(lows - high, low - highs), 0.0)
    return np.sqrt((apart**2).sum(axis=-1)) * (1 - 1e-12)


def nearest(queries: np.ndarray, points: np.ndarray, ids: np.ndarray, k: int, within: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distances and ids of each query's ``k`` nearest points, nearest first and ties by id.

    Places that stay open hold an infinite distance.  Blocks of points are
    visited by distance, until the next one lies beyond what every query of
    the block at hand has found (or beyond ``within``).
    """
    distance = np.full((len(queries), k), np.inf)
    found = np.full((len(queries), k), np.iinfo(np.int64).max)
    limit = np.full(len(queries), np.inf) if within is None else within
    boxes = [b for b in _blocks(points) if len(b)]
    if not boxes:
        return distance, found
    lows, highs = (np.array([f(points[b], axis=0) for b in boxes]) for f in (np.min, np.max))
    for mine in _blocks(queries):
        if not len(mine):
            continue
        q = queries[mine]
        gaps = _gap(q.min(axis=0), q.max(axis=0), lows, highs)
        for box in np.argsort(gaps, kind="stable"):
            if gaps[box] > np.minimum(distance[mine, -1], limit[mine]).max():
                break
            squares = np.zeros((len(mine), len(boxes[box])))
            for f in range(points.shape[1]):
                squares += (q[:, f, None] - points[boxes[box], f]) ** 2
            both = np.concatenate([distance[mine], np.sqrt(squares)], axis=1)
            names = np.concatenate([found[mine], np.broadcast_to(ids[boxes[box]], squares.shape)], axis=1)
            # Only places up to the k-th distance, ties included, need an order.
            few = (both <= np.partition(both, k - 1, axis=1)[:, k - 1 : k]).sum(axis=1).max()
            at = np.argpartition(both, few - 1, axis=1)[:, :few]
            both, names = np.take_along_axis(both, at, 1), np.take_along_axis(names, at, 1)
            best = np.lexsort((names, both), axis=1)[:, :k]
            distance[mine], found[mine] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
    return distance, found


def _lists(distance: np.ndarray, ids: np.ndarray) -> pa.Array:
    """One list of (dist, c_id) per query, without open places."""
    filled = np.isfinite(distance)
    pairs = pa.StructArray.from_arrays([pa.array(distance[filled]), pa.array(ids[filled])], names=["dist", "c_id"])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], filled.sum(axis=1).cumsum()]), pa.int32()), pairs)


def matrix(rows: pa.Table | pa.RecordBatch, feats: Sequence[str]) -> np.ndarray:
    return np.stack([rows[f].to_numpy() for f in feats], axis=1) if rows.num_rows else np.zeros((0, len(feats)))


def cut_tree(sites: DataFrame, feats: Sequence[str], n: int) -> CutTree:
    """Cells of about CELL_POINTS each for ``n`` sites."""
    depth = max(0, min(math.ceil(math.log2(max(n, 1) / CELL_POINTS)), int(math.log2(MOST_CELLS))))
    share = SAMPLE_PER_CELL * 2**depth / max(n, 1)
    sample = sites.where(uniform("cells", "id") < share).select(*feats).collect() if depth else []
    return CutTree(np.array([tuple(r) for r in sample], float).reshape(-1, len(feats)), depth)


def nearest_lists(sites: DataFrame, feats: Sequence[str], k: int) -> DataFrame:
    """``feats`` and ``near``, the ``k`` nearest (dist, c_id), for each site marked ``asks``.

    Every cell first answers its own queries.  A query then visits only the
    cells whose box lies within the distance it has found.
    """
    tree = cut_tree(sites, feats, sites.count())
    placed = cut_lineage(tree.place(sites, feats))
    # At most MOST_CELLS boxes.
    bounds = placed.groupBy("cell").agg(*(f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in feats)).collect()
    cells = np.array([r["cell"] for r in bounds], int)
    lows, highs = (np.array([[r[f"{f}_{c}"] for c in feats] for r in bounds], float).reshape(-1, len(feats)) for f in ("min", "max"))

    def own(rows: pa.Table) -> pa.Table:
        points, asks = matrix(rows, feats), rows["asks"].to_numpy()
        distance, ids = nearest(points[asks], points, rows["id"].to_numpy(), k)
        others = np.flatnonzero(cells != rows["cell"][0].as_py())
        visits = [cells[others[_gap(p, p, lows[others], highs[others]) <= reach]].tolist() for p, reach in zip(points[asks], distance[:, -1])]
        queries = [pa.array(points[asks, i]) for i in range(len(feats))]
        return pa.table([*queries, _lists(distance, ids), pa.array(distance[:, -1]), pa.array(visits, pa.list_(pa.int32()))], names=[*feats, "near", "reach", "visits"])

    def visit(asked: pa.Table, rows: pa.Table) -> pa.Table:
        queries = matrix(asked, feats)
        distance, ids = nearest(queries, matrix(rows, feats), rows["id"].to_numpy(), k, asked["reach"].to_numpy())
        return pa.table([*(pa.array(queries[:, i]) for i in range(len(feats))), _lists(distance, ids)], names=[*feats, "near"])

    answer = ", ".join(f"`{f}` double" for f in feats) + ", near array<struct<dist: double, c_id: bigint>>"
    first = cut_lineage(placed.groupBy("cell").applyInArrow(own, answer + ", reach double, visits array<int>"))
    if tree.depth == 0:
        return first.select(*feats, "near")
    asked = first.select(*feats, "reach", F.explode("visits").alias("cell"))
    second = asked.groupBy("cell").cogroup(placed.groupBy("cell")).applyInArrow(visit, answer)
    both = first.select(*feats, "near").unionByName(second).groupBy(*feats).agg(F.flatten(F.collect_list("near")).alias("near"))
    return both.select(*feats, F.slice(F.array_sort("near"), 1, k).alias("near"))


def neighbour_lists(points: DataFrame, feats: Sequence[str], k: int, id_col: str = "id") -> DataFrame:
    """(id, near): the ``k`` nearest (dist, c_id) of each point, itself included, exact, ties by id.

    Points with a null or NaN coordinate neither ask nor answer.  Of points at
    one place only the first k ids can be among anyone's nearest, so a place
    crowded with repeats costs no more than others.
    """
    rows = points.select(F.col(id_col).cast("long").alias("id"), *(F.col(f).cast("double").alias(f) for f in feats)).dropna()
    order = Window.partitionBy(*feats).orderBy("id")
    sites = rows.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k)
    lists = nearest_lists(cut_lineage(sites.select("id", *feats, (F.col("_n") == 1).alias("asks"))), feats, k)
    return rows.join(lists, list(feats)).select("id", "near")


def knn(points: DataFrame, feats: Sequence[str], k: int, id_col: str = "id", include_self: bool = False) -> DataFrame:
    """(q_id, c_id, dist, rank) of each point's ``k`` nearest points, exact, ties by id.

    Where fewer than ``k`` others exist, all of them are returned.
    """
    near = F.col("near") if include_self else F.filter("near", lambda n: n["c_id"] != F.col("id"))
    found = neighbour_lists(points, feats, k + 1, id_col).select(F.col("id").alias("q_id"), F.posexplode(F.slice(near, 1, k)).alias("rank", "n"))
    return found.select("q_id", "n.c_id", "n.dist", (F.col("rank") + 1).alias("rank"))
