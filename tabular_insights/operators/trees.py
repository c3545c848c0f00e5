"""Histogram tree ensembles: regularised second-order boosting (level-wise
or leaf-wise), extremely randomised trees and boosted stumps.

Features are cut once at approximate quantiles, and the rows are stored as
blocks of bin numbers.  Growing one level of every tree is one pass over the
blocks: a task sums gradients, hessians and counts per (node, feature, bin)
cell and Spark adds up the tasks' cells, so only the histograms reach the
driver, where splits are chosen.  Margins are stored with the blocks and
renewed every few trees.  Under squared loss, rows with the same bin numbers
are merged into one counted entry before the first tree.  A fitted ensemble scores whole batches of rows, so
scoring is a projection.
"""

from __future__ import annotations

import bisect
import hashlib
import heapq
import json
import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.session import cut_lineage

MAX_BINS = 32
#: Merged entries that one task of a pass takes.
TASK_ENTRIES = 200_000


def quantile_cuts(df: DataFrame, feats: Sequence[str], bins: int = MAX_BINS) -> list[list[float]]:
    """Cut points per feature: distinct approximate quantiles, the top one dropped."""
    probs = [i / bins for i in range(1, bins)]
    if not feats:
        return []
    qs = df.approxQuantile(list(feats), probs, 0.001)
    highs = df.agg(*[F.max(f).alias(f) for f in feats]).first()
    out = []
    for f, q in zip(feats, qs, strict=True):
        hi = highs[f]
        cuts = sorted({float(v) for v in q if v is not None and v == v and (hi is None or v < hi)})
        out.append(cuts)
    return out


def bin_of(col: str, cuts: Sequence[float]) -> Column:
    """Number of cut points below the value (bin 0 holds values up to the first cut)."""
    e = F.lit(0)
    for c in cuts:
        e = e + (F.col(col) > F.lit(c)).cast("int")
    return e


@dataclass
class Paths:
    """Arrays by node id: the feature compared (-1: not split), its cut, both children, the leaf value."""

    feature: np.ndarray
    cut: np.ndarray
    below: np.ndarray
    value: np.ndarray

    def ends(self, rows: np.ndarray) -> np.ndarray:
        """Id of the leaf or not yet split node that each row reaches; a missing value goes right."""
        node = np.zeros(len(rows), int)
        moving = np.arange(len(rows))
        while True:
            moving = moving[self.feature[node[moving]] >= 0]
            if not len(moving):
                return node
            at = node[moving]
            right = ~(rows[moving, self.feature[at]] <= self.cut[at])
            node[moving] = self.below[at, right.astype(int)]


def add_trees(margin: np.ndarray, rows: np.ndarray, trees: Sequence[tuple[float, Paths]]) -> np.ndarray:
    """``margin`` plus the weighted leaf values of the rows."""
    for weight, paths in trees:
        margin = margin + weight * paths.value[paths.ends(rows)]
    return margin


@dataclass
class Tree:
    """Nodes: id -> ("split", feature, threshold, left, right) or ("leaf", value)."""

    nodes: dict[int, tuple] = field(default_factory=dict)

    def paths(self, cuts: list[list[float]] | None = None) -> Paths:
        """The tree as arrays; with ``cuts`` it compares bin numbers instead of values:
        a value is at most ``cuts[f][b]`` exactly when its bin number is at most ``b``."""
        size = 1 + max((max(k, *n[3:]) if n[0] == "split" else k for k, n in self.nodes.items()), default=0)
        paths = Paths(np.full(size, -1), np.zeros(size), np.zeros((size, 2), int), np.zeros(size))
        for k, n in self.nodes.items():
            if n[0] == "leaf":
                paths.value[k] = n[1]
            else:
                _, f, thr, *below = n
                paths.feature[k], paths.below[k] = f, below
                paths.cut[k] = thr if cuts is None else bisect.bisect_left(cuts[f], thr)
        return paths

    def to_json(self) -> list:
        return [[k, *v] for k, v in sorted(self.nodes.items())]

    @staticmethod
    def from_json(rows: list) -> Tree:
        return Tree({int(r[0]): tuple(r[1:]) for r in rows})


@dataclass
class Ensemble:
    feats: tuple[str, ...]
    kind: str
    base: float
    trees: list[Tree]
    weights: list[float]

    def margin(self) -> Column:
        base, width = self.base, len(self.feats)
        trees = [(w, t.paths()) for t, w in zip(self.trees, self.weights, strict=True)]

        @F.arrow_udf("double")
        def margin(features: pa.Array) -> pa.Array:
            rows = features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), width)
            return pa.array(add_trees(np.full(len(rows), base), rows, trees))

        return margin(F.array(*[F.col(f).cast("double") for f in self.feats]))

    def predict(self) -> Column:
        m = self.margin()
        if self.kind == "logistic":
            return 1 / (1 + F.exp(-m))
        if self.kind == "mean":
            return m / F.lit(float(max(len(self.trees), 1)))
        if self.kind == "adaboost":
            return 1 / (1 + F.exp(-2 * m))
        return m

    def to_json(self) -> str:
        return json.dumps({"feats": self.feats, "kind": self.kind, "base": self.base, "trees": [t.to_json() for t in self.trees], "weights": self.weights})

    @staticmethod
    def from_json(text: str) -> Ensemble:
        d = json.loads(text)
        return Ensemble(tuple(d["feats"]), d["kind"], d["base"], [Tree.from_json(t) for t in d["trees"]], d["weights"])


def bin_column(i: int) -> str:
    return f"_b{i}"


def with_bins(df: DataFrame, feats: Sequence[str], cuts: list[list[float]]) -> DataFrame:
    """``df`` plus each feature's bin number as a stored int column; binning
    once keeps every later aggregate a small, quickly compiled plan."""
    return df.select("*", *[bin_of(f, cuts[i]).alias(bin_column(i)) for i, f in enumerate(feats)])


#: ``rows`` holds how many rows each entry stands for; null where each is one row.
BLOCK_SCHEMA = "bins binary, label binary, margin binary, rows binary"
#: (bin numbers, labels, margins) of a block -> (gradients, hessians)
Slopes = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def to_blocks(df: DataFrame, cuts: list[list[float]], label: Column, margin: Column, merge: bool = False) -> DataFrame:
    """The rows of :func:`with_bins` as stored blocks.  A missing feature has the number past its last bin.

    With ``merge``, rows that agree in every bin number and the margin become
    one entry with their mean label and their count.  A sum of gradients that
    are linear in the label stays the same, and the entries are bounded by the
    bins, not by the rows.
    """
    bins = [F.coalesce(bin_column(i), F.lit(len(c) + 1)).alias(bin_column(i)) for i, c in enumerate(cuts)]
    values = [F.coalesce(v.cast("double"), F.lit(0.0)).alias(n) for v, n in ((label, "label"), (margin, "margin"))]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [c.to_numpy(zero_copy_only=False) for c in batch.columns]
            binned, (y, m, *rows) = columns[: len(cuts)], columns[len(cuts) :]
            yield block(np.stack(binned, axis=1).astype(np.int16), y, m, *rows or [None])

    entries = df.select(*bins, *values)
    if merge:
        keys = [*map(bin_column, range(len(cuts))), "margin"]
        merged = entries.groupBy(*keys).agg(F.avg("label").alias("label"), F.count("*").cast("double").alias("rows"))
        merged = cut_lineage(merged.select(*keys[:-1], "label", "margin", "rows"))
        # Every pass starts a task per partition, so a few entries are not left spread over all of them.
        entries = merged.coalesce(1 + merged.count() // TASK_ENTRIES)
    return cut_lineage(entries.mapInArrow(pack, BLOCK_SCHEMA))


def block(*arrays: np.ndarray | None) -> pa.RecordBatch:
    stored = [pa.array([None if a is None else a.tobytes()], pa.binary()) for a in arrays]
    return pa.RecordBatch.from_arrays(stored, names=["bins", "label", "margin", "rows"])


def open_blocks(batches: Iterator[pa.RecordBatch], n_feats: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray | None]]:
    for batch in batches:
        for bins, y, m, n in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            yield np.frombuffer(bins, np.int16).reshape(-1, n_feats), np.frombuffer(y), np.frombuffer(m), None if n is None else np.frombuffer(n)


def renew_margins(blocks: DataFrame, n_feats: int, trees: Sequence[tuple[float, Paths]]) -> DataFrame:
    """The blocks with ``trees`` added to their stored margins."""

    def renew(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bins, y, m, n in open_blocks(batches, n_feats):
            yield block(bins, y, add_trees(m, bins, trees), n)

    return cut_lineage(blocks.mapInArrow(renew, BLOCK_SCHEMA))


def histograms(blocks: DataFrame, cuts: list[list[float]], trees: Sequence[Tree], wanted: Sequence[Sequence[int]], slopes: Slopes) -> dict:
    """{(tree, node, feature): (G[bins], H[bins], N[bins])} of the ``wanted``
    nodes of every tree from one pass.  What is collected grows with nodes,
    features and bins, not with the rows."""
    first = np.cumsum([0, *[len(c) + 2 for c in cuts]])
    width, n_feats = int(first[-1]), len(cuts)
    paths = [t.paths(cuts) for t in trees]
    slots = []
    for p, nodes in zip(paths, wanted, strict=True):
        slot = np.full(len(p.feature), -1)
        slot[list(nodes)] = np.arange(len(nodes))
        slots.append(slot)
    start = np.cumsum([0, *[len(nodes) * width for nodes in wanted]])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((3, int(start[-1])))
        for bins, y, m, n in open_blocks(batches, n_feats):
            g, h = slopes(bins, y, m)
            if n is not None:
                g, h = n * g, n * h
            cells = bins + first[:-1]
            for t, nodes in enumerate(wanted):
                if not nodes:
                    continue
                slot = slots[t][paths[t].ends(bins)]
                rows = np.flatnonzero(slot >= 0)
                at = (slot[rows, None] * width + cells[rows]).ravel()
                here = sums[:, start[t] : start[t + 1]]
                for total, weights in zip(here, (g, h, n), strict=True):
                    total += np.bincount(at, None if weights is None else np.repeat(weights[rows], n_feats), len(total))
        held = np.flatnonzero(sums[2])
        yield pa.RecordBatch.from_arrays([pa.array(held), *map(pa.array, sums[:, held])], names=["cell", "g", "h", "n"])

    found = blocks.mapInArrow(add_up, "cell long, g double, h double, n double").groupBy("cell").agg(F.sum("g"), F.sum("h"), F.sum("n")).toArrow()
    cell, *totals = (c.to_numpy() for c in found.columns)
    sums = np.zeros((3, int(start[-1])))
    sums[:, cell] = totals
    out: dict = {}
    for t, nodes in enumerate(wanted):
        for i, node in enumerate(nodes):
            for f in range(n_feats):
                low = start[t] + i * width + first[f]
                held = sums[:, low : low + len(cuts[f]) + 1]
                if held[2].any():
                    out[t, node, f] = held
    return out


def _score(G, H, lam):
    return G * G / (H + lam)


def best_split(hist: dict, t: int, node: int, n_feats: int, lam: float, min_child: float, rng_pick=None):
    """(gain, feature, bin) of the best split of a node; None when none is
    valid.  ``rng_pick(t, node, f, lo, hi)`` draws one candidate bin per
    feature (randomised trees)."""
    best = None
    for f in range(n_feats):
        if (t, node, f) not in hist:
            continue
        G, H, N = hist[(t, node, f)]
        gl, hl, nl = np.cumsum(G), np.cumsum(H), np.cumsum(N)
        gt, ht, nt = gl[-1], hl[-1], nl[-1]
        cand = np.arange(len(G) - 1)
        if rng_pick is not None:
            present = np.nonzero(N)[0]
            if len(present) < 2:
                continue
            cand = np.array([rng_pick(t, node, f, int(present[0]), int(present[-1]) - 1)])
        gl, hl, nl = gl[cand], hl[cand], nl[cand]
        valid = (nl >= min_child) & (nt - nl >= min_child) & (hl > 0) & (ht - hl > 0)
        if not valid.any():
            continue
        cand, gl, hl = cand[valid], gl[valid], hl[valid]
        gains = _score(gl, hl, lam) + _score(gt - gl, ht - hl, lam) - _score(gt, ht, lam)
        at = int(np.argmax(gains >= gains.max() - 1e-12))
        if best is None or gains[at] > best[0] + 1e-12:
            best = (float(gains[at]), f, int(cand[at]))
    return best


def node_totals(hist: dict, t: int, node: int, n_feats: int) -> tuple[float, float, float]:
    for f in range(n_feats):
        if (t, node, f) in hist:
            G, H, N = hist[t, node, f]
            return float(G.sum()), float(H.sum()), float(N.sum())
    return 0.0, 0.0, 0.0


def grow_best_first(blocks: DataFrame, cuts: list[list[float]], slopes: Slopes, max_leaves: int, lam: float, min_child: float, value, rng_pick=None) -> Tree:
    """Split the leaf of the largest gain until the tree has ``max_leaves`` leaves.

    The order depends on gains not yet known, so each aggregate looks at the
    children of all leaves that the growth would split by what is known, and
    the growth is gone through again.  It is final once it meets no unknown.
    """
    tree, found, totals = Tree(), {}, {}

    def children(node: int) -> tuple[int, int]:
        if node not in tree.nodes:
            _, f, b = found[node][:3]
            left = 2 * len(tree.nodes) + 1
            tree.nodes[node] = ("split", f, cuts[f][b], left, left + 1)
        return tree.nodes[node][3:]

    unknown, chosen = [0], set()
    while unknown:
        hist = histograms(blocks, cuts, [tree], [unknown], slopes)
        for node in unknown:
            split = best_split(hist, 0, node, len(cuts), lam, min_child, rng_pick)
            found[node] = split if split is not None and split[0] > 1e-12 else None
            totals[node] = node_totals(hist, 0, node, len(cuts))
        open_ = [(-found[0][0], 0)] if found[0] else []
        unknown, chosen = [], set()
        while open_ and len(chosen) + 1 < max_leaves:
            _, node = heapq.heappop(open_)
            chosen.add(node)
            for child in children(node):
                if child not in found:
                    unknown.append(child)
                elif found[child]:
                    heapq.heappush(open_, (-found[child][0], child))
        if unknown:
            # Another pass is due anyway: let it look below the other open leaves too.
            unknown += [child for _, node in open_ for child in children(node) if child not in found]
    grown, below = Tree(), [0]
    while below:
        node = below.pop()
        grown.nodes[node] = tree.nodes[node] if node in chosen else ("leaf", value(*totals[node]))
        below += tree.nodes[node][3:] if node in chosen else []
    return grown


def grow_forest(
    blocks: DataFrame,
    cuts: list[list[float]],
    n_trees: int,
    slopes: Slopes,
    lam: float = 1.0,
    max_depth: int = 3,
    max_leaves: int | None = None,
    min_child: float = 1.0,
    leaf_value=None,
    rng_pick=None,
) -> list[Tree]:
    """Grow ``n_trees`` trees together on the blocks of :func:`to_blocks`, one pass per round.

    Level-wise: every open leaf is split each round up to ``max_depth``.
    With ``max_leaves`` each tree grows best leaf first instead.
    """
    value = leaf_value or (lambda G, H, N: -G / (H + lam))
    if max_leaves is not None:
        return [grow_best_first(blocks, cuts, slopes, max_leaves, lam, min_child, value, rng_pick) for _ in range(n_trees)]
    trees = [Tree() for _ in range(n_trees)]
    frontier = [[0] for _ in range(n_trees)]
    next_id = [1] * n_trees
    # (tree, node) -> (G, H, N) of a child, known from its parent's histogram.
    totals: dict[tuple[int, int], tuple[float, float, float]] = {}
    for depth in range(max_depth + 1):
        if not any(frontier):
            break
        if depth == max_depth:
            # The deepest level only needs leaf values, and those come from
            # the parent split's sums: no pass over the rows.
            for ti, tree in enumerate(trees):
                for node in frontier[ti]:
                    tree.nodes[node] = ("leaf", value(*totals.get((ti, node), (0.0, 0.0, 0.0))))
            break
        hist = histograms(blocks, cuts, trees, frontier, slopes)
        for ti, tree in enumerate(trees):
            splits = []
            for node in frontier[ti]:
                s = best_split(hist, ti, node, len(cuts), lam, min_child, rng_pick)
                if s is not None and s[0] > 1e-12:
                    splits.append((s[0], node, s[1], s[2]))
                else:
                    tree.nodes[node] = ("leaf", value(*node_totals(hist, ti, node, len(cuts))))
            splits.sort(key=lambda s: (-s[0], s[1]))
            new = []
            for _, node, f, b in splits:
                left, right = next_id[ti], next_id[ti] + 1
                next_id[ti] += 2
                tree.nodes[node] = ("split", f, cuts[f][b], left, right)
                G, H, N = hist[(ti, node, f)]
                lo = (float(G[: b + 1].sum()), float(H[: b + 1].sum()), float(N[: b + 1].sum()))
                totals[(ti, left)] = lo
                totals[(ti, right)] = (float(G.sum()) - lo[0], float(H.sum()) - lo[1], float(N.sum()) - lo[2])
                new += [left, right]
            frontier[ti] = new
    return trees


def grow_tree(df, feats, cuts, g: Column, h: Column, lam=1.0, max_depth=3, max_leaves=None, min_child=1.0, leaf_value=None, rng_pick=None) -> Tree:
    """One tree on the rows of :func:`with_bins` for given gradients and hessians."""
    blocks = to_blocks(df, cuts, g, h)
    return grow_forest(blocks, cuts, 1, lambda bins, g, h: (g, h), lam, max_depth, max_leaves, min_child, leaf_value, rng_pick)[0]


def newton_boost(
    df: DataFrame,
    feats: Sequence[str],
    label: str,
    loss: str = "logistic",
    n_trees: int = 20,
    learning_rate: float = 0.1,
    max_depth: int = 3,
    max_leaves: int | None = None,
    lam: float = 1.0,
    min_child: float = 20.0,
    bins: int = MAX_BINS,
    refresh: int = 5,
) -> Ensemble:
    """Second-order boosting: splits score G^2 / (H + lambda), leaves are
    -G / (H + lambda), shrunk by the learning rate.  The margin is the
    stored margin plus the trees grown since it was stored; it is written
    out (lineage cut) every ``refresh`` trees, so expressions stay small."""
    cuts = quantile_cuts(df, feats, bins)
    y = F.col(label).cast("double")
    mean = df.agg(F.avg(y)).first()[0]
    if loss == "logistic":
        p0 = min(max(mean, 1e-6), 1 - 1e-6)
        base = math.log(p0 / (1 - p0))
    else:
        base = float(mean)
    ens = Ensemble(tuple(feats), loss if loss == "logistic" else "identity", base, [], [])
    # Squared loss has gradients linear in the label, and margins that depend on the bins alone.
    work = to_blocks(with_bins(df.select(*feats, label), feats, cuts), cuts, y, F.lit(base), merge=loss != "logistic")
    pending: list[tuple[float, Paths]] = []

    def slopes(bins: np.ndarray, y: np.ndarray, margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        m = add_trees(margin, bins, pending)
        if loss != "logistic":
            return m - y, np.ones(len(y))
        p = 1 / (1 + np.exp(-m))
        return p - y, p * (1 - p)

    for _ in range(n_trees):
        tree = grow_forest(work, cuts, 1, slopes, lam, max_depth, max_leaves, min_child)[0]
        ens.trees.append(tree)
        ens.weights.append(learning_rate)
        pending.append((learning_rate, tree.paths(cuts)))
        if len(pending) >= refresh:
            work = renew_margins(work, len(feats), pending)
            pending.clear()
    return ens


def _hash_unit(*parts) -> float:
    d = hashlib.sha1(":".join(map(str, parts)).encode()).hexdigest()
    return int(d[:8], 16) / 2**32


def extra_trees(
    df: DataFrame, feats: Sequence[str], label: str, n_trees: int = 50, max_depth: int = 6, min_child: float = 10.0, seed: int = 0, bins: int = MAX_BINS
) -> Ensemble:
    """Extremely randomised trees on the full training set, all grown in the
    same passes: at each node one threshold per feature is drawn (seeded),
    the best of those kept; leaves hold the class-1 share; the prediction
    is the mean over trees."""
    cuts = quantile_cuts(df, feats, bins)
    y = F.col(label).cast("double")

    def pick(t, node, f, lo, hi):
        if hi < lo:
            return lo
        return lo + int(_hash_unit(seed, t, node, f) * (hi - lo + 1))

    # With g = -y and h = 1 the split score is the variance reduction of y.
    trees = grow_forest(
        to_blocks(with_bins(df.select(*feats, label), feats, cuts), cuts, y, F.lit(0.0)), cuts, n_trees, lambda bins, y, m: (-y, np.ones(len(y))),
        lam=0.0, max_depth=max_depth, min_child=min_child, leaf_value=lambda G, H, N: (-G / N) if N else 0.0, rng_pick=pick,
    )
    return Ensemble(tuple(feats), "mean", 0.0, trees, [1.0] * n_trees)


def adaboost(df: DataFrame, feats: Sequence[str], label: str, n_rounds: int = 30, bins: int = MAX_BINS, refresh: int = 5) -> Ensemble:
    """Boosted one-split trees (discrete AdaBoost): each stump minimises the
    weighted error; misclassified rows gain weight exp(alpha); the stump's
    vote is alpha = ln((1 - err) / err) / 2.  The vote total is the stored
    margin plus the stumps since, so row weights need no separate state."""
    cuts = quantile_cuts(df, feats, bins)
    stumps: list[Tree] = []
    alphas: list[float] = []
    work = to_blocks(with_bins(df.select(*feats, label), feats, cuts), cuts, 2 * F.col(label).cast("double") - 1, F.lit(0.0))
    pending: list[tuple[float, Paths]] = []

    def slopes(bins: np.ndarray, s: np.ndarray, margin: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # With g = -w s and h = w the best split maximises (sum w s)^2 / (sum w)
        # per side, the weighted classification margin.
        w = np.exp(-s * add_trees(margin, bins, pending))
        return -w * s, w

    for _ in range(n_rounds):
        tree = grow_forest(work, cuts, 1, slopes, lam=0.0, max_depth=1, min_child=1.0, leaf_value=lambda G, H, N: 1.0 if -G >= 0 else -1.0)[0]
        paths = tree.paths(cuts)

        def weigh(batches: Iterator[pa.RecordBatch], paths: Paths = paths) -> Iterator[pa.RecordBatch]:
            for rows, s, margin, _ in open_blocks(batches, len(cuts)):
                _, w = slopes(rows, s, margin)
                wrong = paths.value[paths.ends(rows)] * s < 0
                yield pa.RecordBatch.from_arrays([pa.array([w[wrong].sum()]), pa.array([w.sum()])], names=["wrong", "all"])

        err_row = work.mapInArrow(weigh, "wrong double, all double").agg((F.sum("wrong") / F.sum("all")).alias("e")).first()["e"]
        err = min(max(float(err_row), 1e-10), 1 - 1e-10)
        if err >= 0.5:
            break
        alpha = 0.5 * math.log((1 - err) / err)
        stumps.append(tree)
        alphas.append(alpha)
        pending.append((alpha, paths))
        if len(pending) >= refresh:
            work = renew_margins(work, len(feats), pending)
            pending.clear()
    return Ensemble(tuple(feats), "adaboost", 0.0, stumps, alphas)
