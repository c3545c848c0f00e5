"""Marketing-mix modelling on a weekly geography panel.

Media act through a carry-over over the last ``L`` weeks and a
saturation curve ``1 - exp(-a x)``.  Parameter search works on one
candidate Gram matrix: every geography's series is transformed for every
candidate (theta, delay, a) of every channel inside ``applyInPandas``,
centred within the geography (which absorbs a per-geography intercept),
and emitted as partial cross-products that a grouped sum adds up.  The
resulting matrix is sized by the candidate grid, not by the data, so
all model fits of the coordinate search are exact solves on the driver.
Final transforms, fitted series and contributions are Spark window
expressions (``lag`` over a geography-partitioned window).
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_insights.operators import linalg

LAGS = 7
THETAS = tuple(round(0.1 * i, 1) for i in range(10))
SATURATIONS = (1e-5, 3e-5, 1e-4, 3e-4, 1e-3)


@dataclass(frozen=True)
class Transform:
    """Carry-over and saturation of one channel.

    ``kind`` is ``geometric`` (weights theta^l) or ``peaked`` (weights
    proportional to theta^((l - delay)^2), summing to 1).
    """

    kind: str
    theta: float
    a: float
    delay: int = 0
    lags: int = LAGS

    def weights(self) -> np.ndarray:
        l = np.arange(self.lags + 1, dtype=float)
        if self.kind == "geometric":
            return np.power(self.theta, l)
        w = np.power(self.theta, (l - self.delay) ** 2)
        return w / w.sum()

    def stock(self, spend: Column, series: str, time: str) -> Column:
        w = Window.partitionBy(series).orderBy(time)
        total = F.lit(0.0)
        for lag, wt in enumerate(self.weights()):
            if wt != 0:
                total = total + F.lit(float(wt)) * F.coalesce(F.lag(spend, lag).over(w), F.lit(0.0))
        return total

    def column(self, spend: Column, series: str, time: str) -> Column:
        return saturation(self.stock(spend, series, time), self.a)


def carryover(spend: Column, theta: float, lags: int, series: str, time: str) -> Column:
    """Sum over l = 0..lags of theta^l x spend l weeks earlier (0 before the series)."""
    w = Window.partitionBy(series).orderBy(time)
    total = F.lit(0.0)
    for lag in range(lags + 1):
        total = total + F.lit(theta**lag) * F.coalesce(F.lag(spend, lag).over(w), F.lit(0.0))
    return total


def saturation(spend: Column, a: float) -> Column:
    """1 - exp(-a x) with negative spend (refunds) counting 0."""
    return 1 - F.exp(-F.lit(a) * F.greatest(spend, F.lit(0.0)))


def lag_profile(spark: SparkSession, transforms: dict[str, Transform]) -> DataFrame:
    """(channel, lag, weight, cumulative_weight), weights normalised to 1."""
    rows = []
    for ch, t in transforms.items():
        w = t.weights()
        w = w / w.sum() if w.sum() > 0 else w
        cum = np.cumsum(w)
        rows += [(ch, i, float(w[i]), float(cum[i])) for i in range(len(w))]
    return spark.createDataFrame(rows, "channel string, lag int, weight double, cumulative_weight double")


# ------------------------------------------------------------- candidates


def candidate_grid(kind: str, thetas=None, saturations=SATURATIONS, delays=(0,)) -> list[Transform]:
    if kind == "geometric":
        return [Transform("geometric", th, a) for th in (thetas or THETAS) for a in saturations]
    return [Transform("peaked", th, a, d) for th in (thetas or (0.2, 0.4, 0.6, 0.8)) for d in delays for a in saturations]


def _model_inputs(panel: DataFrame, channels: Sequence[str], controls: Sequence[str], train: Column | None) -> DataFrame:
    cols = [
        "geo_code",
        "week_start",
        F.col("sales").cast("double").alias("sales"),
        *[F.col(c).cast("double").alias(c) for c in controls],
        *[F.col(c).cast("double").alias(c) for c in channels],
        (train if train is not None else F.lit(True)).alias("_train"),
    ]
    return panel.select(*cols)


def candidate_gram(
    panel: DataFrame,
    channels: Sequence[str],
    controls: Sequence[str],
    candidates: dict[str, list[Transform]],
    train: Column | None = None,
) -> tuple[np.ndarray, np.ndarray, float, int]:
    """Pooled within-geography Gram of every candidate column and the
    controls: returns (XtX, Xty, yty, n) with columns ordered channel by
    channel, candidates in grid order, then the controls."""
    specs = [(ci, t.weights(), t.a) for ci, ch in enumerate(channels) for t in candidates[ch]]
    d = len(specs) + len(controls)
    data = _model_inputs(panel, channels, controls, train)
    ctrl = list(controls)
    chs = list(channels)

    def per_geo(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("week_start")
        n = len(pdf)
        spend = np.nan_to_num(pdf[chs].to_numpy(dtype=float))
        x = np.empty((n, d))
        for k, (ci, w, a) in enumerate(specs):
            stock = np.convolve(spend[:, ci], w)[:n]
            x[:, k] = 1.0 - np.exp(-a * np.maximum(stock, 0.0))
        if ctrl:
            x[:, len(specs):] = pdf[ctrl].to_numpy(dtype=float)
        y = pdf["sales"].to_numpy(dtype=float)
        use = pdf["_train"].to_numpy(dtype=bool) & ~np.isnan(y)
        x, y = x[use], y[use]
        if len(y) == 0:
            return pd.DataFrame({"i": [], "j": [], "v": []})
        x = x - x.mean(axis=0)
        y = y - y.mean()
        g = x.T @ x
        iu, ju = np.triu_indices(d)
        xy = x.T @ y
        i = np.concatenate([iu, np.arange(d), [-1], [-2]])
        j = np.concatenate([ju, np.full(d, -1), [-1], [-2]])
        v = np.concatenate([g[iu, ju], xy, [y @ y], [float(len(y))]])
        return pd.DataFrame({"i": i.astype("int32"), "j": j.astype("int32"), "v": v})

    parts = data.groupBy("geo_code").applyInPandas(per_geo, "i int, j int, v double")
    rows = parts.groupBy("i", "j").agg(F.sum("v").alias("v")).collect()
    xtx = np.zeros((d, d))
    xty = np.zeros(d)
    yty, n = 0.0, 0
    for r in rows:
        i, j, v = r["i"], r["j"], r["v"]
        if i == -2:
            n = int(v)
        elif i == -1:
            yty = v
        elif j == -1:
            xty[i] = v
        else:
            xtx[i, j] = xtx[j, i] = v
    return xtx, xty, yty, n


def _fit(xtx, xty, yty, cols, nonneg_mask):
    a = xtx[np.ix_(cols, cols)]
    b = xty[cols]
    if nonneg_mask is None:
        beta = np.linalg.lstsq(a, b, rcond=None)[0]
    else:
        beta = linalg.nnls(a, b, nonneg_mask)
    sse = float(yty - 2 * beta @ b + beta @ a @ beta)
    return beta, sse


def coordinate_search(
    xtx: np.ndarray,
    xty: np.ndarray,
    yty: float,
    sizes: Sequence[int],
    n_controls: int,
    start: Sequence[int],
    nonneg: bool,
) -> tuple[list[int], np.ndarray, float]:
    """Choose one candidate per channel by exact coordinate descent on SSE,
    starting from ``start``; never worse than the start."""
    offsets = np.cumsum([0, *sizes])
    ctrl_cols = list(range(offsets[-1], offsets[-1] + n_controls))
    mask = np.array([True] * len(sizes) + [False] * n_controls) if nonneg else None
    choice = list(start)

    def cols_of(ch):
        return [int(offsets[c] + ch[c]) for c in range(len(sizes))] + ctrl_cols

    beta, best = _fit(xtx, xty, yty, cols_of(choice), mask)
    changed = True
    while changed:
        changed = False
        for c in range(len(sizes)):
            for k in range(sizes[c]):
                if k == choice[c]:
                    continue
                trial = choice.copy()
                trial[c] = k
                b, sse = _fit(xtx, xty, yty, cols_of(trial), mask)
                if sse < best - 1e-9 * max(1.0, abs(best)):
                    choice, beta, best, changed = trial, b, sse, True
    return choice, beta, best


@dataclass
class MixModel:
    """Chosen transforms, media and control coefficients."""

    channels: tuple[str, ...]
    controls: tuple[str, ...]
    transforms: dict[str, Transform]
    media_coef: dict[str, float]
    control_coef: dict[str, float]
    sse: float

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> MixModel:
        state = json.loads(text)
        transforms = {ch: Transform(**t) for ch, t in state["transforms"].items()}
        return MixModel(**{**state, "channels": tuple(state["channels"]), "controls": tuple(state["controls"]), "transforms": transforms})

    def steady_curves(self) -> dict[str, tuple[float, float]]:
        """(b, s) per channel: spending x every week yields b (1 - exp(-s x)) a week, carry-over included."""
        return {ch: (self.media_coef[ch], float(self.transforms[ch].a * self.transforms[ch].weights().sum())) for ch in self.channels}

    def features(self, panel: DataFrame) -> DataFrame:
        """Panel plus ``m_<channel>`` transformed media columns."""
        out = panel
        for ch in self.channels:
            out = out.withColumn(f"m_{ch}", self.transforms[ch].column(F.col(ch), "geo_code", "week_start"))
        return out

    def linear(self) -> Column:
        e = F.lit(0.0)
        for ch in self.channels:
            e = e + F.lit(self.media_coef[ch]) * F.col(f"m_{ch}")
        for c in self.controls:
            e = e + F.lit(self.control_coef[c]) * F.col(c)
        return e

    def intercepts(self, panel: DataFrame, train: Column | None = None) -> DataFrame:
        """(geo_code, _icpt): what the linear part leaves of mean sales, over training rows with sales."""
        f = self.features(panel).withColumn("_lin", self.linear())
        tr = f.filter(F.col("sales").isNotNull() & (train if train is not None else F.lit(True)))
        return tr.groupBy("geo_code").agg((F.avg("sales") - F.avg("_lin")).alias("_icpt"))

    def fitted(self, panel: DataFrame, train: Column | None = None, intercepts: DataFrame | None = None) -> DataFrame:
        """Panel rows with ``fitted``: the geography's intercept (saved, or
        from training rows) plus the linear part."""
        icpt = self.intercepts(panel, train) if intercepts is None else intercepts
        f = self.features(panel).withColumn("_lin", self.linear())
        return f.join(icpt, "geo_code", "left").withColumn("fitted", F.col("_icpt") + F.col("_lin"))

    def params(self, spark: SparkSession) -> DataFrame:
        rows = [
            (ch, float(self.transforms[ch].theta), int(self.transforms[ch].delay), float(self.transforms[ch].a), float(self.media_coef[ch]))
            for ch in self.channels
        ]
        return spark.createDataFrame(rows, "channel string, theta double, delay int, a double, coefficient double")


def fit_mix(
    panel: DataFrame,
    channels: Sequence[str],
    controls: Sequence[str],
    kind: str = "geometric",
    candidates: dict[str, list[Transform]] | None = None,
    start: dict[str, Transform] | None = None,
    nonneg: bool = True,
    train: Column | None = None,
) -> MixModel:
    """Search carry-over and saturation per channel and fit the coefficients."""
    if candidates is None:
        grid = candidate_grid(kind) if kind == "geometric" else candidate_grid(kind, delays=range(LAGS + 1))
        candidates = {ch: grid for ch in channels}
    xtx, xty, yty, _ = candidate_gram(panel, channels, controls, candidates, train)
    sizes = [len(candidates[ch]) for ch in channels]
    init = [candidates[ch].index(start[ch]) if start and ch in start else 0 for ch in channels]
    # Several starts, since each search ends in a minimum near its own.
    starts = [init, [n // 2 for n in sizes], [n - 1 for n in sizes]]
    choice, beta, sse = min((coordinate_search(xtx, xty, yty, sizes, len(controls), s, nonneg) for s in starts), key=lambda found: found[2])
    transforms = {ch: candidates[ch][choice[i]] for i, ch in enumerate(channels)}
    media = {ch: float(beta[i]) for i, ch in enumerate(channels)}
    ctl = {c: float(beta[len(channels) + j]) for j, c in enumerate(controls)}
    return MixModel(tuple(channels), tuple(controls), transforms, media, ctl, sse)


# ---------------------------------------------------------- budget


ALLOCATION_SCHEMA = "channel string, spend_after double"


def allocate_budget(spark: SparkSession, curves: list[tuple[str, float, float]], budget: float, step: float = 1000.0) -> DataFrame:
    """(channel, spend_after): ``budget`` split in ``step`` units over
    concave response curves b (1 - exp(-x / k)), each step to the largest
    marginal gain, ties to the earlier channel.

    For concave curves the greedy sequence is the top budget/step marginal
    gains of all channels' step tables, so the split is one query: explode
    the steps, rank the gains, keep the top ones and count them per
    channel.  A remainder below one step goes to the channel with the
    largest gain for it.
    """
    if budget < 0:
        raise ValueError("budget must be at least 0")
    n_steps = int(budget // step)
    rest = budget - n_steps * step
    cv = spark.createDataFrame(
        [(i, ch, float(b), float(k)) for i, (ch, b, k) in enumerate(curves)], "ord int, channel string, b double, k double"
    )
    b, k = F.col("b"), F.col("k")
    if n_steps > 0:
        j = F.col("j").cast("double")
        steps = cv.select("ord", "channel", "b", "k", F.explode(F.sequence(F.lit(1), F.lit(n_steps))).alias("j"))
        gains = steps.select("ord", "channel", "j", (b * (F.exp(-(j - 1) * F.lit(step) / k) - F.exp(-j * F.lit(step) / k))).alias("gain"))
        # The limit is the allocation itself: the n_steps best marginal gains.
        chosen = gains.orderBy(F.col("gain").desc(), "ord", "j").limit(n_steps)
        counts = chosen.groupBy("channel").agg((F.count(F.lit(1)) * F.lit(step)).alias("spend"))
        alloc = cv.join(counts, "channel", "left").select("ord", "channel", "b", "k", F.coalesce("spend", F.lit(0.0)).alias("spend"))
    else:
        alloc = cv.select("ord", "channel", "b", "k", F.lit(0.0).alias("spend"))
    if rest > 0:
        x = F.col("spend")
        gain = b * (F.exp(-x / k) - F.exp(-(x + F.lit(rest)) / k))
        best = alloc.withColumn("_g", gain).orderBy(F.col("_g").desc(), "ord").limit(1).select("channel", F.lit(True).alias("_best"))
        alloc = alloc.join(best, "channel", "left").withColumn("spend", F.when(F.col("_best"), x + F.lit(rest)).otherwise(x))
    return alloc.select("channel", F.col("spend").alias("spend_after"))


def best_split(curves: dict[str, tuple[float, float]], budget: float) -> dict[str, float]:
    """The split of ``budget`` that maximises the sum of b (1 - exp(-s x)).

    At the best split all funded channels have the same marginal response,
    which is found by bisection.  Channels without response get nothing,
    unless none has any: then all get the same.
    """
    if budget < 0:
        raise ValueError("budget must be at least 0")
    useful = {ch: (b, s) for ch, (b, s) in curves.items() if b * s > 0}
    if not useful:
        return {ch: budget / len(curves) for ch in curves}

    def spend(log_margin: float) -> dict[str, float]:
        return {ch: max(0.0, (np.log(b * s) - log_margin) / s) for ch, (b, s) in useful.items()}

    high = max(float(np.log(b * s)) for b, s in useful.values())
    low = high - 1.0
    while sum(spend(low).values()) < budget:
        low = high - 2 * (high - low)
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if sum(spend(middle).values()) >= budget else (low, middle)
    found = spend(low)
    total = sum(found.values())
    return {ch: float(found.get(ch, 0.0) * budget / total) if total > 0 else 0.0 for ch in curves}


def response(b: float, k: float, x: float) -> float:
    return float(b * (1 - np.exp(-x / k)))
