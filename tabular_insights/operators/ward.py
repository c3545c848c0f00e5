"""Ward clustering: join, again and again, the two groups whose union adds
least to the within-group sum of squares.

Pairs of groups that are each other's cheapest partner may join in any order
without changing the hierarchy, so many join at once.  Space is cut into cells
of bounded size.  A cell's task joins the pairs that no group of another cell
could come between, then the groups left ask the cells that might hold a
cheaper partner.  Rounds go on until one cell holds all groups and joins them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_insights.functions.draws import uniform
from tabular_insights.operators.neighbors import BLOCK, MOST_CELLS, SAMPLE_PER_CELL, CutTree
from tabular_insights.session import cut_lineage

#: Groups of one cell, up to ``MOST_CELLS`` cells: beyond that cells grow with the data.
CELL_GROUPS = 2_000


def cheapest(n: np.ndarray, centres: np.ndarray, others: np.ndarray, places: np.ndarray, own: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Position and cost of each group's cheapest partner; ``others`` are counts, ``places`` centres,
    and a group's ``own`` position among them is passed over."""
    best, cost = np.zeros(len(n), int), np.full(len(n), np.inf)
    for at in range(0, len(n), BLOCK):
        some = slice(at, at + BLOCK)
        squares = sum((centres[some, f, None] - places[:, f]) ** 2 for f in range(centres.shape[1]))
        price = squares / (1 / n[some, None] + 1 / others)
        if own is not None:
            price[np.arange(len(price)), own[some]] = np.inf
        best[some] = price.argmin(axis=1)
        cost[some] = price[np.arange(len(price)), best[some]]
    return best, cost


def join_within(n: np.ndarray, centres: np.ndarray, outside: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[list, np.ndarray, np.ndarray, np.ndarray]:
    """Join the groups of one cell; changes ``n`` and ``centres``.

    ``outside`` tells for counts and centres the least cost at which a group
    of another cell could join.  Returns the joins (into, joined, cost), which
    groups are left, and the cheapest partner and cost of each of those.  Ties
    go to the earlier group.
    """
    places, alive = np.arange(len(n)), np.ones(len(n), bool)
    best, cost = np.zeros(len(n), int), np.full(len(n), np.inf)
    joins, stale = [], places
    while alive.sum() > 1:
        live = np.flatnonzero(alive)
        at, cost[stale] = cheapest(n[stale], centres[stale], n[live], centres[live], np.searchsorted(live, stale))
        best[stale] = live[at]
        a = np.flatnonzero(alive & (best[best] == places) & (places < best))
        b = best[a]
        sure = cost[a] <= np.minimum(outside(n[a], centres[a]), outside(n[b], centres[b]))
        a, b = a[sure], b[sure]
        if not len(a):
            if len(stale) == len(live):
                break
            # Equal costs can leave a ring of partners: look at all groups afresh.
            stale = live
            continue
        joins.append((a, b, cost[a]))
        both = n[a] + n[b]
        centres[a] = (n[a, None] * centres[a] + n[b, None] * centres[b]) / both[:, None]
        n[a], alive[b] = both, False
        # Joined groups are never cheaper partners than their parts, so other groups keep theirs.
        stale = np.flatnonzero(alive & np.isin(best, np.concatenate([a, b])))
    return joins, alive, best, np.where(alive.sum() > 1, cost, np.inf)


def hierarchy(groups: DataFrame, feats: Sequence[str]) -> DataFrame:
    """``id, into, n, height`` of every group but the last: which group it joined, how many
    points they then had and at what cost.

    ``groups`` has a unique long id, a count n and the centre ``feats``.  No
    group is higher than the one it becomes part of.
    """
    columns = ["id", "n", "height", *feats]
    shape = "id long, n double, height double, " + ", ".join(f"`{f}` double" for f in feats)
    groups = cut_lineage(groups.select("id", F.col("n").cast("double").alias("n"), F.lit(0.0).alias("height"), *feats))
    done: list[DataFrame] = []
    while True:
        count = groups.count()
        depth = max(0, min(math.ceil(math.log2(max(count, 1) / CELL_GROUPS)), int(math.log2(MOST_CELLS))))
        share = SAMPLE_PER_CELL * 2**depth / max(count, 1)
        sample = groups.where(uniform("ward", "id") < share).select(*feats).collect() if depth else []
        placed = CutTree(np.array([tuple(r) for r in sample], float).reshape(-1, len(feats)), depth).place(groups, feats)
        placed = cut_lineage(placed) if depth else placed
        # At most MOST_CELLS boxes.
        boxes = placed.groupBy("cell").agg(F.min("n").alias("n"), *(f(c).alias(f"{f.__name__}_{c}") for f in (F.min, F.max) for c in feats)).collect() if depth else []
        cells, lightest = np.array([r["cell"] for r in boxes], int), np.array([r["n"] for r in boxes], float)
        lows, highs = (np.array([[r[f"{f}_{c}"] for c in feats] for r in boxes], float).reshape(-1, len(feats)) for f in ("min", "max"))

        def bounds(n: np.ndarray, centres: np.ndarray, others: np.ndarray) -> np.ndarray:
            """Least cost of joining a group of each other cell, a little below the true one."""
            squares = sum(np.maximum(np.maximum(lows[others, f] - centres[:, f, None], centres[:, f, None] - highs[others, f]), 0.0) ** 2 for f in range(len(feats)))
            return squares / (1 / n[:, None] + 1 / lightest[others]) * (1 - 1e-9)

        def join(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by("id")
            centres = np.stack([rows[f].to_numpy() for f in feats], axis=1)
            ids, n, height = (rows[c].to_numpy().copy() for c in ("id", "n", "height"))
            others = np.flatnonzero(cells != rows["cell"][0].as_py())
            joins, alive, best, cost = join_within(n, centres, lambda n, c: bounds(n, c, others).min(axis=1, initial=np.inf))
            partner = np.where(np.isfinite(cost), ids[best], -1)
            into = np.full(len(ids), -1)
            for a, b, price in joins:
                height[a] = np.maximum(price, np.maximum(height[a], height[b]))
                # A joined group keeps the count and the height at which it joined.
                into[b], height[b], n[b] = ids[a], height[a], n[a]
            visits = [cells[others[bounds(n[[i]], centres[[i]], others)[0] <= cost[i]]].tolist() if alive[i] else [] for i in range(len(ids))]
            return pa.table([ids, n, height, *centres.T, pa.array(into, mask=into < 0), partner, cost, pa.array(visits, pa.list_(pa.int32())), rows["cell"]], names=[*columns, "into", "partner", "cost", "visits", "cell"])

        def ask(asked: pa.Table, rows: pa.Table) -> pa.Table:
            if not len(asked) or not len(rows):
                return pa.table({"id": pa.array([], pa.int64()), "partner": pa.array([], pa.int64()), "cost": pa.array([], pa.float64())})
            rows = rows.sort_by("id")
            (n, centres), (others, places) = ((t["n"].to_numpy(), np.stack([t[f].to_numpy() for f in feats], axis=1)) for t in (asked, rows))
            best, cost = cheapest(n, centres, others, places)
            return pa.table({"id": asked["id"], "partner": rows["id"].to_numpy()[best], "cost": cost})

        joined = cut_lineage(placed.groupBy("cell").applyInArrow(join, shape + ", into long, partner long, cost double, visits array<int>, cell int"))
        done.append(joined.where("into is not null").select("id", "into", "n", "height"))
        if depth == 0:
            return reduce(DataFrame.unionByName, done)
        left = joined.where("into is null")
        asked = left.select("id", "n", *feats, F.explode("visits").alias("cell")).groupBy("cell")
        answers = asked.cogroup(left.select("id", "n", *feats, "cell").groupBy("cell")).applyInArrow(ask, "id long, partner long, cost double")
        offers = left.where("partner >= 0").select("id", "partner", "cost").unionByName(answers)
        best = cut_lineage(offers.groupBy("id").agg(F.min(F.struct("cost", "partner")).alias("best")).select("id", "best.*"))
        mutual = best.join(best.select(F.col("partner").alias("id"), F.col("id").alias("partner")), ["id", "partner"]).where("id > partner")
        pairs = mutual.select("id", F.col("partner").alias("into"), "cost")
        member = left.select(*columns).join(pairs, "id", "left").withColumn("to", F.coalesce("into", "id"))
        total = [(F.sum(F.col("n") * F.col(f)) / F.sum("n")).alias(f) for f in feats]
        top = F.greatest(F.max("height"), F.max("cost")).alias("height")
        merged = cut_lineage(member.groupBy("to").agg(F.sum("n").alias("n"), top, *total, F.max(F.when(F.col("into").isNotNull(), F.col("id"))).alias("joined")))
        done.append(merged.where("joined is not null").select(F.col("joined").alias("id"), F.col("to").alias("into"), "n", "height"))
        groups = merged.select(F.col("to").alias("id"), "n", "height", *feats)


def cut(groups: DataFrame, joins: DataFrame, k: int) -> DataFrame:
    """``id, cluster_id`` of every group: the ``k`` parts left without the k - 1 highest joins."""
    highest = joins.orderBy(F.desc("height"), F.desc("n"), F.desc("id")).limit(k - 1).select("id", F.lit(True).alias("top"))
    above = groups.select("id").join(joins.select("id", "into"), "id", "left").join(F.broadcast(highest), "id", "left")
    heads = cut_lineage(above.select("id", F.when(F.col("top").isNull(), F.col("into")).alias("into")).select("id", F.coalesce("into", "id").alias("head")))
    while True:
        # Every step doubles the joins passed at once.
        ahead = heads.select(F.col("id").alias("head"), F.col("head").alias("next"))
        heads = cut_lineage(heads.join(ahead, "head").select("id", F.col("next").alias("head"), (F.col("next") != F.col("head")).alias("moved")))
        if heads.where("moved").isEmpty():
            return heads.select("id", F.col("head").alias("cluster_id"))
        heads = heads.drop("moved")
