"""Clustering of feature columns: k-means and its PCA variants, mini-batch
and incremental methods, Gaussian mixtures, summary-based methods (BIRCH
cells, Ward on cell summaries), density methods (DBSCAN, OPTICS cut,
mean shift) and graph-based spectral clustering.

Inputs are DataFrames with an id column and numeric feature columns.
Passes over rows run on Spark; only model-sized state (centres, moments,
final modes, the highest joins) reaches the driver.
Cluster ids are renumbered by descending size, then smallest id.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import GaussianMixture, KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabular_insights.functions.draws import uniform
from tabular_insights.operators import linalg, ward
from tabular_insights.operators import masking as mk
from tabular_insights.operators.components import connected_components
from tabular_insights.operators.density import density_parts
from tabular_insights.operators.neighbors import knn, neighbour_lists, radius_pairs
from tabular_insights.operators.ordering import global_position
from tabular_insights.session import cut_lineage

SEED = 7


def standardised(df: DataFrame, feats: Sequence[str], keep: Sequence[str]) -> tuple[DataFrame, dict]:
    mom = mk.moments(mk.fit_scales(df, feats))
    return df.select(*keep, *[mk.standardise(F.col(f), *mom[f]).alias(f) for f in feats]), mom


def vectorise(df: DataFrame, feats: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(feats), outputCol=out).transform(df)


def renumber(labels: DataFrame, id_col: str, label: str = "cluster_id", keep_negative: bool = True) -> DataFrame:
    """Relabel clusters 0.. by descending size, then smallest member id;
    negative labels (noise) are kept as they are."""
    summary = labels.filter(F.col(label) >= 0).groupBy(label).agg(F.count(F.lit(1)).alias("_n"), F.min(id_col).alias("_m"))
    # One row per cluster: a bounded table.
    order = summary.select(label, F.row_number().over(Window.orderBy(F.col("_n").desc(), F.col("_m"))).alias("_new"))
    out = labels.join(F.broadcast(order), label, "left")
    out = out.withColumn(label, F.when(F.col(label) < 0, F.col(label)).otherwise(F.col("_new") - 1).cast("int"))
    return out.select(*labels.columns)


def nearest_centre(feats: Sequence[str], centres: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """(index, distance) of the nearest centre, ties to the lower index, as
    column expressions (no join)."""
    dists = []
    for c in centres:
        s = F.lit(0.0)
        for f, v in zip(feats, c, strict=True):
            s = s + (F.col(f) - F.lit(float(v))) ** 2
        dists.append(F.sqrt(s))
    ranked = [F.struct(d.alias("distance"), F.lit(i).alias("index")) for i, d in enumerate(dists)]
    best = F.least(*ranked) if len(ranked) > 1 else ranked[0]
    return best["index"].cast("int"), best["distance"]


# ------------------------------------------------------------ k-means family


@dataclass
class CentroidModel:
    feats: tuple[str, ...]
    centres: list[list[float]]
    projection: list[list[float]] | None = None
    mean: list[float] | None = None

    def project(self, df: DataFrame, keep: Sequence[str]) -> tuple[DataFrame, list[str]]:
        if self.projection is None:
            return df.select(*keep, *self.feats), list(self.feats)
        comps = []
        for j, vec in enumerate(self.projection):
            e = F.lit(0.0)
            for f, m, w in zip(self.feats, self.mean, vec, strict=True):
                e = e + (F.col(f) - F.lit(m)) * F.lit(float(w))
            comps.append(e.alias(f"pc_{j}"))
        return df.select(*keep, *comps), [f"pc_{j}" for j in range(len(self.projection))]

    def to_json(self) -> str:
        return json.dumps([self.feats, self.centres, self.projection, self.mean])

    @staticmethod
    def from_json(text: str) -> CentroidModel:
        feats, *rest = json.loads(text)
        return CentroidModel(tuple(feats), *rest)

    def assign(self, df: DataFrame, id_col: str) -> DataFrame:
        proj, cols = self.project(df, [id_col])
        idx, dist = nearest_centre(cols, self.centres)
        return proj.select(id_col, idx.alias("cluster_id"), dist.alias("distance"))


def kmeans(df: DataFrame, feats: Sequence[str], k: int, id_col: str, seed: int = SEED, weight: str | None = None) -> tuple[DataFrame, CentroidModel]:
    vec = vectorise(df, feats)
    km = KMeans(k=k, seed=seed, maxIter=100, tol=1e-8, featuresCol="features", initMode="k-means||")
    if weight:
        km = km.setWeightCol(weight)
    model = km.fit(vec)
    cm = CentroidModel(tuple(feats), [list(map(float, c)) for c in model.clusterCenters()])
    # Number the centres by falling size, then smallest member, so that the
    # saved model gives the same labels again.
    sizes = cm.assign(df, id_col).groupBy("cluster_id").agg(F.count(F.lit(1)).alias("n"), F.min(id_col).alias("first")).collect()
    order = [r["cluster_id"] for r in sorted(sizes, key=lambda r: (-r["n"], r["first"]))]
    order += sorted(set(range(len(cm.centres))) - set(order))
    cm.centres = [cm.centres[i] for i in order]
    return cm.assign(df, id_col).select(id_col, "cluster_id"), cm


def covariance(df: DataFrame, feats: Sequence[str], groups: Sequence[str] = ()) -> tuple[np.ndarray, np.ndarray, float]:
    """Mean, covariance and row count from moment sums.  Those of groups
    (batches) add up in Spark, so one row reaches the driver and the result
    does not depend on batching."""
    moments = linalg.gram(df.withColumn("_one", F.lit(1.0)), list(feats), "_one", groups=groups)
    total = moments.agg(*[F.sum(c).alias(c) for c in moments.columns if c not in groups]).first()
    n, sx, sxx, _, _, _ = linalg.gram_matrices(total, len(feats))
    mean = sx / max(n, 1.0)
    return mean, (sxx - n * np.outer(mean, mean)) / max(n - 1, 1), n


def pca_components(df: DataFrame, feats: Sequence[str], n_components: int | None = None, keep_variance: float = 0.9, groups: Sequence[str] = ()) -> tuple[list[list[float]], list[float], np.ndarray]:
    mean, cov, _ = covariance(df, feats, groups)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    if n_components is None:
        share = np.cumsum(vals) / max(vals.sum(), 1e-300)
        n_components = int(np.searchsorted(share, keep_variance - 1e-12) + 1)
    # Fix each component's sign so results do not flip between runs.
    comps = []
    for j in range(n_components):
        v = vecs[:, j]
        if v[np.argmax(np.abs(v))] < 0:
            v = -v
        comps.append([float(x) for x in v])
    return comps, [float(m) for m in mean], vals


def pca_kmeans(
    df: DataFrame, feats: Sequence[str], k: int, id_col: str, n_components: int | None = None, keep_variance: float = 0.9, groups: Sequence[str] = ()
) -> tuple[DataFrame, CentroidModel]:
    comps, mean, _ = pca_components(df, feats, n_components, keep_variance, groups)
    model = CentroidModel(tuple(feats), [], comps, mean)
    proj, cols = model.project(df, [id_col])
    labels, inner = kmeans(proj, cols, k, id_col)
    model.centres = inner.centres
    return labels, model


def with_batches(df: DataFrame, id_col: str, batch_size: int, salt: str = "batch") -> DataFrame:
    """Batch number 0.. of at most ``batch_size`` rows, in a hash order of ids."""
    ordered = global_position(df.withColumn("_h", uniform(salt, id_col)), ["_h", id_col], out="_pos")
    return ordered.withColumn("batch", ((F.col("_pos") - 1) / F.lit(batch_size)).cast("int")).drop("_h", "_pos")


def incremental_pca_kmeans(df: DataFrame, feats: Sequence[str], k: int, id_col: str, n_components: int, batch_size: int = 1000) -> tuple[DataFrame, CentroidModel]:
    """Components merged from per-batch moment summaries, then k-means."""
    batched = with_batches(df, id_col, batch_size)
    return pca_kmeans(batched, feats, k, id_col, n_components=n_components, groups=["batch"])


def farthest_first(df: DataFrame, feats: Sequence[str], k: int, id_col: str) -> np.ndarray:
    """k seeds over the whole table: the row with the smallest id, then
    each time the row farthest from the seeds so far (ties to the smaller
    id).  One aggregate per seed; only the k seed points reach the driver."""
    point = F.struct(*[F.col(f).cast("double").alias(f) for f in feats])
    first = df.agg(F.min_by(point, F.col(id_col)).alias("p")).first()["p"]
    if first is None:
        raise ValueError("no rows to seed k-means")
    seeds = [[first[f] for f in feats]]
    for _ in range(1, k):
        _, dist = nearest_centre(feats, seeds)
        far = df.agg(F.max_by(point, F.struct(dist.alias("d"), (-F.col(id_col)).alias("i"))).alias("p")).first()["p"]
        seeds.append([far[f] for f in feats])
    return np.array(seeds, dtype=float)


def minibatch_update(batch: DataFrame, feats: Sequence[str], centres: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One count-weighted update: per-centre sums of the batch's nearest
    points move each centre by n_b / (n_seen + n_b) towards the batch mean."""
    idx, _ = nearest_centre(feats, centres.tolist())
    agg = batch.select(idx.alias("_c"), *feats).groupBy("_c").agg(F.count(F.lit(1)).alias("_n"), *[F.sum(f).alias(f) for f in feats]).collect()
    centres, counts = centres.copy(), counts.copy()
    for r in agg:
        c, n = r["_c"], r["_n"]
        mean = np.array([r[f] for f in feats]) / n
        counts[c] += n
        centres[c] = centres[c] + (mean - centres[c]) * (n / counts[c])
    return centres, counts


def minibatch_kmeans(
    df: DataFrame, feats: Sequence[str], k: int, id_col: str, batch_size: int = 1000, tol: float = 1e-4, max_batches: int = 100
) -> tuple[DataFrame, CentroidModel]:
    batched = cut_lineage(with_batches(df, id_col, batch_size))
    n_batches = batched.agg(F.max("batch")).first()[0] + 1
    centres = farthest_first(batched.filter(F.col("batch") == 0), feats, k, id_col)
    counts = np.zeros(k)
    for step in range(max_batches):
        b = batched.filter(F.col("batch") == step % n_batches)
        new, counts = minibatch_update(b, feats, centres, counts)
        moved = float(np.sqrt(((new - centres) ** 2).sum(axis=1)).max())
        centres = new
        if moved < tol and step >= n_batches - 1:
            break
    model = CentroidModel(tuple(feats), centres.tolist())
    return renumber(model.assign(df, id_col).select(id_col, "cluster_id"), id_col), model


def gaussian_mixture(df: DataFrame, feats: Sequence[str], k: int, id_col: str, seed: int = SEED) -> DataFrame:
    gm = GaussianMixture(k=k, seed=seed, featuresCol="features", maxIter=200, tol=1e-6).fit(vectorise(df, feats))
    out = gm.transform(vectorise(df, feats)).select(
        id_col, F.col("prediction").cast("int").alias("cluster_id"), F.array_max(vector_to_array("probability")).alias("probability")
    )
    return renumber(out, id_col)


# --------------------------------------------------------- summaries


def grid_summary(df: DataFrame, feats: Sequence[str], side: float) -> DataFrame:
    """Count, sum and sum of squares per grid cell of the given side."""
    keys = [F.floor(F.col(f) / F.lit(side)).cast("long").alias(f"_k{i}") for i, f in enumerate(feats)]
    return df.select(*keys, *feats).groupBy(*[f"_k{i}" for i in range(len(feats))]).agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f"s_{f}") for f in feats], *[F.sum(F.col(f) ** 2).alias(f"q_{f}") for f in feats]
    )


def birch(df: DataFrame, feats: Sequence[str], k: int, id_col: str, radius: float = 0.5) -> DataFrame:
    """Rows summarised into grid subclusters whose points all lie within
    ``radius`` of the subcluster centroid, then weighted k-means on the
    centroids; each row takes its subcluster's cluster."""
    side = radius / np.sqrt(len(feats)) / 1.0
    cells = grid_summary(df, feats, side)
    cent = cells.select("*", *[(F.col(f"s_{f}") / F.col("n")).alias(f) for f in feats]).withColumn(
        "cell", F.concat_ws(":", *[F.col(f"_k{i}").cast("string") for i in range(len(feats))])
    )
    vec = vectorise(cent, feats)
    model = KMeans(k=k, seed=SEED, weightCol="n", maxIter=100, tol=1e-8, featuresCol="features").fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    idx, _ = nearest_centre(feats, centres)
    labels = cent.select("cell", idx.alias("cluster_id"))
    rows = df.select(id_col, F.concat_ws(":", *[F.floor(F.col(f) / F.lit(side)).cast("long").cast("string") for f in feats]).alias("cell"))
    return renumber(rows.join(labels, "cell").select(id_col, "cluster_id"), id_col)


def agglomerative(df: DataFrame, feats: Sequence[str], k: int, id_col: str, side: float = 0.05) -> DataFrame:
    """Ward clustering cut at ``k`` clusters, from summaries of the points in
    grid cells of the given side.  Rows with a null feature are left out."""
    keys = [f"_k{i}" for i in range(len(feats))]
    centres = [(F.col(f"s_{f}") / F.col("n")).alias(f) for f in feats]
    cells = cut_lineage(grid_summary(df.dropna(subset=list(feats)), feats, side).select(F.monotonically_increasing_id().alias("id"), *keys, "n", *centres))
    labels = ward.cut(cells, ward.hierarchy(cells, feats), k)
    keyed = df.select(id_col, *[F.floor(F.col(f) / F.lit(side)).cast("long").alias(key) for f, key in zip(feats, keys)])
    return renumber(keyed.join(cells.select("id", *keys).join(labels, "id").drop("id"), keys).select(id_col, "cluster_id"), id_col)


# ------------------------------------------------------------- density


def dbscan(df: DataFrame, feats: Sequence[str], eps: float, min_points: int, id_col: str) -> DataFrame:
    """Core points have at least ``min_points`` points (themselves included)
    within ``eps``; clusters are connected components of core points linked
    within eps plus border points attached to the smallest such cluster;
    the rest are noise (-1)."""
    pts = df.select(F.col(id_col).alias("id"), *feats)
    out = pts.select("id").join(density_parts(pts, feats, eps, min_points), "id", "left").select(
        F.col("id").alias(id_col), F.coalesce(F.col("component"), F.lit(-1)).cast("long").alias("cluster_id")
    )
    return renumber(cut_lineage(out), id_col)


def core_distances(df: DataFrame, feats: Sequence[str], min_points: int, max_radius: float, id_col: str) -> DataFrame:
    """Distance to the ``min_points``-th nearest point counting the point
    itself, exact; null when fewer points lie within ``max_radius``."""
    last = F.get("near", F.lit(min_points - 1))["dist"]
    kth = neighbour_lists(df, feats, min_points, id_col).where(last <= max_radius).groupBy(F.col("id").alias(id_col)).agg(F.min(last).alias("core_distance"))
    return df.select(id_col).join(kth, id_col, "left")


def optics(df: DataFrame, feats: Sequence[str], min_points: int, max_radius: float, cut: float, id_col: str) -> DataFrame:
    """Core distances up to ``max_radius`` and the clusters of the
    reachability ordering cut at ``cut``: core points with core distance
    at most ``cut`` linked within it, border points attached, rest noise."""
    labels = dbscan(df, feats, cut, min_points, id_col)
    return labels.join(core_distances(df, feats, min_points, max_radius, id_col), id_col)


def strongest_modes(modes: DataFrame, feats: Sequence[str], bandwidth: float) -> DataFrame:
    """Modes (id, n, ``feats``) left when, from the most populated one on, each
    removes all others closer than the bandwidth.

    A mode that outranks all its neighbours stays and removes them at once;
    rounds go on with the rest.
    """
    kept, left = modes.limit(0), cut_lineage(modes)
    while not left.isEmpty():
        near = radius_pairs(left, left, feats, bandwidth, "id").where((F.col("dist") < bandwidth) & (F.col("q_id") != F.col("c_id")))
        rank = left.select("id", F.struct((-F.col("n")).alias("n"), *feats, "id").alias("rank"))
        ranked = near.join(rank.toDF("q_id", "q_rank"), "q_id").join(rank.toDF("c_id", "c_rank"), "c_id")
        first = cut_lineage(left.join(ranked.where("c_rank < q_rank").select(F.col("q_id").alias("id")), "id", "left_anti"))
        removed = near.join(first.select(F.col("id").alias("q_id")), "q_id", "left_semi").select(F.col("c_id").alias("id")).unionByName(first.select("id"))
        left, kept = cut_lineage(left.join(removed, "id", "left_anti")), kept.unionByName(first)
    return kept


def mean_shift(df: DataFrame, feats: Sequence[str], bandwidth: float, id_col: str, max_iter: int = 300) -> DataFrame:
    """Flat-kernel mean shift from binned seeds; modes closer than the
    bandwidth merge (the more populated one kept); each point joins its
    nearest mode.  Only the final modes reach the driver."""
    pts = df.select(F.col(id_col).alias("id"), *feats)
    seeds = pts.select(*[(F.round(F.col(f) / F.lit(bandwidth)) * F.lit(bandwidth)).alias(f) for f in feats]).distinct()
    modes = cut_lineage(seeds.select(F.monotonically_increasing_id().alias("id"), *feats, F.lit(0).cast("long").alias("n")))
    for _ in range(max_iter):
        pairs = radius_pairs(modes, pts, feats, bandwidth, "id").join(pts.withColumnRenamed("id", "c_id"), "c_id")
        means = pairs.groupBy(F.col("q_id").alias("id")).agg(F.count(F.lit(1)).alias("n"), *[F.avg(f).alias(f) for f in feats])
        before = modes.select("id", *[F.col(f).alias(f"_{f}") for f in feats])
        step = F.sqrt(sum(((F.col(f) - F.col(f"_{f}")) ** 2 for f in feats), F.lit(0.0)))
        moved = cut_lineage(means.join(before, "id").select("id", *feats, "n", step.alias("step")))
        # Seeds that have met go on as one.
        place = [F.round(F.col(f) / F.lit(1e-6 * bandwidth)).alias(f"_{f}") for f in feats]
        modes = moved.groupBy(*place).agg(F.min(F.struct("id", *feats, "n")).alias("mode")).select("mode.*")
        if (moved.agg(F.max("step")).first()[0] or 0.0) < 1e-3 * bandwidth:
            break
    final = sorted(strongest_modes(modes, feats, bandwidth).collect(), key=lambda r: (-r["n"], [r[f] for f in feats]))
    kept = [[float(r[f]) for f in feats] for r in final]
    if not kept:
        return df.select(id_col, F.lit(0).alias("cluster_id"), *[F.lit(None).cast("double").alias(f"mode_{f}") for f in feats]).limit(0)
    idx, _ = nearest_centre(feats, kept)
    lookup = F.array(*[F.array(*[F.lit(v) for v in m]) for m in kept])
    out = df.select(id_col, idx.alias("cluster_id"), *feats)
    return out.select(id_col, "cluster_id", *[F.element_at(F.element_at(lookup, F.col("cluster_id") + 1), j + 1).alias(f"mode_{f}") for j, f in enumerate(feats)])


def mutual_neighbours(pts: DataFrame, feats: Sequence[str], radius: float, neighbours: int) -> DataFrame:
    """(q_id, c_id, dist), each pair once: points farther apart than ``radius``
    but among each other's ``neighbours`` nearest."""
    far = knn(pts, feats, neighbours, "id").where(F.col("dist") > F.lit(radius))
    pairs = far.groupBy(F.least("q_id", "c_id").alias("q_id"), F.greatest("q_id", "c_id").alias("c_id"))
    return pairs.agg(F.count(F.lit(1)).alias("_n"), F.min("dist").alias("dist")).where("_n = 2").drop("_n")


def neighbour_graph(pts: DataFrame, feats: Sequence[str], radius: float, neighbours: int) -> DataFrame:
    """(src, dst, weight), each pair once: points within ``radius`` or among
    each other's ``neighbours`` nearest, with Gaussian affinities."""
    near = radius_pairs(pts, pts, feats, radius, "id").filter(F.col("q_id") < F.col("c_id"))
    edges = near.unionByName(mutual_neighbours(pts, feats, radius, neighbours))
    affinity = F.exp(-(F.col("dist") ** 2) / F.lit(2 * radius * radius))
    return cut_lineage(edges.select(F.col("q_id").alias("src"), F.col("c_id").alias("dst"), affinity.alias("weight")))


def graph_parts(pts: DataFrame, feats: Sequence[str], radius: float, neighbours: int) -> DataFrame:
    """(id, component): the connected parts of :func:`neighbour_graph`, found
    without its edges; a part is named after its smallest point."""
    close = pts.select("id").join(density_parts(pts, feats, radius, 1), "id", "left")
    close = cut_lineage(close.select("id", F.coalesce("component", "id").alias("part")))
    links = mutual_neighbours(pts, feats, radius, neighbours)
    for end, name in (("q_id", "src"), ("c_id", "dst")):
        links = links.join(close.toDF(end, name), end)
    links = cut_lineage(links.where("src <> dst").select("src", "dst").distinct())
    joined = connected_components(close.select(F.col("part").alias("id")).distinct(), links)
    return close.join(joined.withColumnRenamed("id", "part"), "part").select("id", "component")


def leading_eigenvectors(points: DataFrame, graph: DataFrame, k: int, spare: int = 4, steps: int = 4, tol: float = 1e-4) -> DataFrame:
    """(id, e_0 .. e_{k-1}): eigenvectors of the normalised affinity matrix
    with the largest eigenvalues, by subspace iteration.

    A round multiplies k + ``spare`` vectors by the sparse matrix ``steps``
    times and makes them orthonormal; only their Gram matrix reaches the
    driver.  It ends when no leading eigenvalue moves by more than ``tol``.
    """
    loops = points.select(F.col("id").alias("src"), F.col("id").alias("dst"), F.lit(1.0).alias("weight"))
    both = graph.unionByName(graph.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")).unionByName(loops)
    root = both.groupBy("src").agg(F.sqrt(F.sum("weight")).alias("root"))
    scaled = both.join(root, "src").join(root.select(F.col("src").alias("dst"), F.col("root").alias("other")), "dst")
    # Half the identity on top keeps all eigenvalues positive, in the same order.
    half = F.when(F.col("src") == F.col("dst"), 0.5).otherwise(0.0)
    matrix = cut_lineage(scaled.select("src", "dst", (F.col("weight") / F.col("root") / F.col("other") / 2 + half).alias("weight")))
    names = [f"e_{j}" for j in range(k + spare)]
    vectors = points.select("id", *[(uniform(f"eigen{j}", "id") - 0.5).alias(c) for j, c in enumerate(names)])
    before = np.zeros(k)
    while True:
        for _ in range(steps):
            sums = [F.sum(F.col("weight") * F.col(c)).alias(c) for c in names]
            vectors = matrix.join(vectors.withColumnRenamed("id", "dst"), "dst").groupBy(F.col("src").alias("id")).agg(*sums)
        vectors = cut_lineage(vectors)
        row = vectors.agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{i}_{j}") for i, a in enumerate(names) for j, b in enumerate(names) if i <= j]).first()
        gram = np.array([[row[f"{min(i, j)}_{max(i, j)}"] for j in range(len(names))] for i in range(len(names))])
        values, turn = np.linalg.eigh(gram)
        values, turn = np.maximum(values[::-1], 1e-300), turn[:, ::-1] / np.sqrt(np.maximum(values[::-1], 1e-300))
        mixed = [sum((F.col(b) * F.lit(float(turn[i, j])) for i, b in enumerate(names)), F.lit(0.0)).alias(c) for j, c in enumerate(names)]
        vectors = vectors.select("id", *mixed)
        leading = values[:k] ** (1 / (2 * steps))
        if np.abs(leading - before).max() <= tol:
            return vectors.select("id", *names[:k])
        before = leading


def spectral(df: DataFrame, feats: Sequence[str], k: int, id_col: str, radius: float, neighbours: int = 10) -> DataFrame:
    """Clusters by the leading eigenvectors of the neighbour graph.

    Where the graph falls into k or more parts, the leading eigenvectors are
    the parts themselves: the k largest are the clusters, and points of lesser
    parts join the one whose centre is nearest to their part's.  Otherwise the
    eigenvectors are computed and their rows, of length one, clustered by
    k-means.
    """
    pts = cut_lineage(df.select(F.col(id_col).alias("id"), *feats))
    parts = cut_lineage(graph_parts(pts, feats, radius, neighbours))
    means = pts.join(parts, "id").groupBy("component").agg(F.count(F.lit(1)).alias("_n"), *[F.avg(f).alias(f) for f in feats])
    largest = means.orderBy(F.desc("_n"), "component").limit(k).collect()
    if len(largest) == k:
        named = F.create_map(*[F.lit(x) for i, r in enumerate(largest) for x in (r["component"], i)])
        nearest, _ = nearest_centre(feats, [[r[f] for f in feats] for r in largest])
        labels = parts.join(means.select("component", F.coalesce(named[F.col("component")], nearest).alias("cluster_id")), "component")
    else:
        vectors = leading_eigenvectors(pts.select("id"), neighbour_graph(pts, feats, radius, neighbours), k)
        names = vectors.columns[1:]
        length = F.sqrt(sum((F.col(c) ** 2 for c in names), F.lit(1e-300)))
        labels, _ = kmeans(vectors.select("id", *[(F.col(c) / length).alias(c) for c in names]), names, k, "id")
    return renumber(labels.select(F.col("id").alias(id_col), F.col("cluster_id").cast("int").alias("cluster_id")), id_col)
