"""Treatment effect estimators over a table with a propensity score.

Every estimator takes the kept rows with columns for the treatment (1/0),
the outcome, the score ``e`` and covariates, and returns a small table.
Matching collapses each arm to one row per distinct score and finds the
nearest score of the other arm with windows inside score buckets plus a
bucket boundary table, so it is exact without a global sort.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_insights.functions.stats import normal_two_sided_p
from tabular_insights.operators import linalg
from tabular_insights.operators.ordering import exact_quantiles, global_position, range_buckets

EFFECT_SCHEMA = "estimand string, estimate double"
ESTIMANDS = ("ATT", "ATC", "ATE")
Z95 = 1.959964


def balance(df: DataFrame, treated: str, variables: Sequence[str]) -> DataFrame:
    """Means, sample deviations and (normalised) differences by arm."""
    t = F.col(treated).cast("int") == 1
    aggs = []
    for v in variables:
        x = F.col(v).cast("double")
        aggs += [
            F.avg(F.when(t, x)).alias(f"mt_{v}"),
            F.avg(F.when(~t, x)).alias(f"mc_{v}"),
            F.stddev_samp(F.when(t, x)).alias(f"st_{v}"),
            F.stddev_samp(F.when(~t, x)).alias(f"sc_{v}"),
        ]
    row = df.agg(*aggs)
    parts = F.array(
        *[
            F.struct(
                F.lit(v).alias("variable"),
                F.col(f"mt_{v}").alias("mean_treated"),
                F.col(f"mc_{v}").alias("mean_control"),
                F.col(f"st_{v}").alias("sd_treated"),
                F.col(f"sc_{v}").alias("sd_control"),
            )
            for v in variables
        ]
    )
    out = row.select(F.explode(parts).alias("r")).select("r.*")
    diff = F.col("mean_treated") - F.col("mean_control")
    pooled = F.sqrt((F.col("sd_treated") ** 2 + F.col("sd_control") ** 2) / 2)
    return out.select(
        "*", diff.alias("diff"), F.when(pooled != 0, diff / pooled).alias("norm_diff")
    )


def fit_propensity(df: DataFrame, treated: str, covariates: Sequence[str], out: str = "e") -> tuple[DataFrame, object]:
    """Logistic model of treatment on covariates; adds the score ``out``."""
    va = VectorAssembler(inputCols=list(covariates), outputCol="_x")
    data = va.transform(df.withColumn("_t", F.col(treated).cast("double")))
    model = LogisticRegression(featuresCol="_x", labelCol="_t", maxIter=100, regParam=0.0, standardization=True).fit(data)
    scored = model.transform(data).withColumn(out, vector_to_array("probability")[1])
    return scored.drop("_x", "_t", "rawPrediction", "probability", "prediction"), model


# ------------------------------------------------------------- matching


def _collapse(df: DataFrame, y: str, e: str, id_col: str) -> DataFrame:
    """One row per distinct score: count, outcome sum, and the smallest id
    with its outcome (the tie-break for a match)."""
    return df.groupBy(F.col(e).alias("e")).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col(y)).alias("sum_y"),
        F.min(F.col(id_col)).alias("id"),
        F.min_by(F.col(y), F.col(id_col)).alias("y"),
    )


def _candidate() -> Column:
    return F.struct(F.col("e").alias("ce"), F.col("id").alias("cid"), F.col("y").alias("cy"))


def nearest_matches(treated: DataFrame, control: DataFrame, bucket_rows: int | None = None) -> DataFrame:
    """For each distinct score of either arm, the score of the other arm at
    the least distance, ties to the smaller candidate id.

    Both inputs are collapsed arms (e, n, sum_y, id, y).  The two arms are
    bucketed together by score once; windows inside each bucket carry the
    latest and next candidate of each arm, and a boundary table (one row
    per bucket) carries candidates into buckets where an arm has none, so
    the search is exact without a global sort.  Returns arm (1 treated,
    0 control), e, n, sum_y, m_id, m_y.
    """
    cols = ["e", "n", "sum_y", "id", F.col("y").cast("double").alias("y")]
    both = treated.select(F.lit(1).alias("_arm"), *cols).unionByName(control.select(F.lit(0).alias("_arm"), *cols))
    both = range_buckets(both, "e", bucket_rows)
    # At an equal score a control row sorts before a treated row; either
    # way the equal-score candidate is found at distance 0.
    # Both frames grow from their first row: one that shrinks towards the end
    # of a bucket is computed anew for every row.
    before = Window.partitionBy("_bucket").orderBy("e", "_arm").rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy("_bucket").orderBy(F.desc("e"), F.desc("_arm")).rowsBetween(Window.unboundedPreceding, 0)
    found, aggs = {}, []
    for arm in (0, 1):
        cand = F.when(F.col("_arm") == arm, _candidate())
        found[f"_prev{arm}"] = F.last(cand, ignorenulls=True).over(before)
        found[f"_next{arm}"] = F.last(cand, ignorenulls=True).over(after)
        key = F.when(F.col("_arm") == arm, F.col("e"))
        aggs += [F.max_by(cand, key).alias(f"_blast{arm}"), F.min_by(cand, key).alias(f"_bfirst{arm}")]
    # Boundary table: one row per bucket.
    both = both.withColumns(found)
    bounds = both.groupBy("_bucket").agg(*aggs)
    wprev = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    wnext = Window.orderBy(F.desc("_bucket")).rowsBetween(Window.unboundedPreceding, -1)
    carry = bounds.select(
        "_bucket",
        *[F.last(f"_blast{a}", ignorenulls=True).over(wprev).alias(f"_cprev{a}") for a in (0, 1)],
        *[F.last(f"_bfirst{a}", ignorenulls=True).over(wnext).alias(f"_cnext{a}") for a in (0, 1)],
    )
    m = both.join(F.broadcast(carry), "_bucket", "left")
    treated_row = F.col("_arm") == 1
    prev = F.when(treated_row, F.coalesce("_prev0", "_cprev0")).otherwise(F.coalesce("_prev1", "_cprev1"))
    nxt = F.when(treated_row, F.coalesce("_next0", "_cnext0")).otherwise(F.coalesce("_next1", "_cnext1"))
    dp = F.col("e") - prev["ce"]
    dn = nxt["ce"] - F.col("e")
    take_prev = nxt.isNull() | (prev.isNotNull() & ((dp < dn) | ((dp == dn) & (prev["cid"] <= nxt["cid"]))))
    best = F.when(take_prev, prev).otherwise(nxt)
    return m.select(F.col("_arm").alias("arm"), "e", "n", "sum_y", best["cid"].alias("m_id"), best["cy"].alias("m_y"))


def nearest_match(queries: DataFrame, candidates: DataFrame, bucket_rows: int | None = None) -> DataFrame:
    """Query rows (e, n, sum_y, m_id, m_y) with their nearest candidate."""
    return nearest_matches(queries, candidates, bucket_rows).filter(F.col("arm") == 1).drop("arm")


def matching_effects(df: DataFrame, treated: str, y: str, e: str, id_col: str) -> DataFrame:
    """ATT, ATC and ATE by nearest-score matching with replacement, both
    directions from one pass."""
    spark = df.sparkSession
    t = F.col(treated).cast("int") == 1
    ctr, cco = _collapse(df.filter(t), y, e, id_col), _collapse(df.filter(~t), y, e, id_col)
    m = nearest_matches(ctr, cco)
    arm = F.col("arm")
    r = m.agg(
        F.sum(F.when(arm == 1, F.col("n"))).alias("n1"),
        F.sum(F.when(arm == 1, F.col("sum_y") - F.col("n") * F.col("m_y"))).alias("s1"),
        F.sum(F.when(arm == 0, F.col("n"))).alias("n0"),
        F.sum(F.when(arm == 0, F.col("n") * F.col("m_y") - F.col("sum_y"))).alias("s0"),
    ).first()
    n1, n0 = r["n1"] or 0, r["n0"] or 0
    if n1 == 0 or n0 == 0:
        att = atc = ate = None
    else:
        att, atc = r["s1"] / n1, r["s0"] / n0
        ate = (n1 * att + n0 * atc) / (n1 + n0)
    return spark.createDataFrame([("ATT", att), ("ATC", atc), ("ATE", ate)], EFFECT_SCHEMA)


# ------------------------------------------------------------- weighting


def clip(e: str, lo: float = 0.01, hi: float = 0.99):
    return F.least(F.greatest(F.col(e), F.lit(lo)), F.lit(hi))


def ipw_effects(df: DataFrame, treated: str, y: str, e: str) -> DataFrame:
    """Normalised inverse-propensity weighted means (score clipped)."""
    t = F.col(treated).cast("double")
    yy = F.col(y).cast("double")
    p = clip(e)
    r = df.agg(
        F.sum(t * yy / p).alias("a1"),
        F.sum(t / p).alias("b1"),
        F.sum((1 - t) * yy / (1 - p)).alias("a0"),
        F.sum((1 - t) / (1 - p)).alias("b0"),
        F.sum((1 - t) * yy * p / (1 - p)).alias("c0"),
        F.sum((1 - t) * p / (1 - p)).alias("d0"),
        F.sum(t * yy * (1 - p) / p).alias("c1"),
        F.sum(t * (1 - p) / p).alias("d1"),
        F.avg(F.when(t == 1, yy)).alias("m1"),
        F.avg(F.when(t == 0, yy)).alias("m0"),
    ).first()
    if not r["b1"] or not r["b0"]:
        vals = [None, None, None]
    else:
        ate = r["a1"] / r["b1"] - r["a0"] / r["b0"]
        att = r["m1"] - r["c0"] / r["d0"]
        atc = r["c1"] / r["d1"] - r["m0"]
        vals = [att, atc, ate]
    return df.sparkSession.createDataFrame(list(zip(ESTIMANDS, vals, strict=True)), EFFECT_SCHEMA)


def weighted_regression_effect(df: DataFrame, treated: str, y: str, e: str, covariates: Sequence[str]) -> DataFrame:
    """ATE as the treatment coefficient of a 1/e, 1/(1-e) weighted fit."""
    t = F.col(treated).cast("double")
    p = clip(e)
    data = df.withColumn("_t", t).withColumn("_w", F.when(t == 1, 1 / p).otherwise(1 / (1 - p)))
    fit = linalg.ols(data, ["_t", *covariates], y, weight="_w")
    est = float(fit.coef[0]) if fit.n > 0 else None
    return df.sparkSession.createDataFrame([("ATE", est)], EFFECT_SCHEMA)


# ----------------------------------------------------------- regression


def ols_effects(df: DataFrame, treated: str, y: str, covariates: Sequence[str], min_rows: int = 4) -> DataFrame:
    """Regression adjustment: one linear model per arm, effects averaged
    over all rows, the treated and the controls.  Because the models are
    linear, the averages need only the covariate means of each population."""
    spark = df.sparkSession
    t = F.col(treated).cast("int")
    fits = linalg.grouped_ols(df.withColumn("_arm", t), covariates, y, ["_arm"])
    f1, f0 = fits.get((1,)), fits.get((0,))
    if f1 is None or f0 is None or f1.n < min_rows or f0.n < min_rows:
        return spark.createDataFrame([(k, None) for k in ESTIMANDS], EFFECT_SCHEMA)
    means = df.agg(
        *[F.avg(F.col(c)).alias(f"all_{c}") for c in covariates],
        *[F.avg(F.when(t == 1, F.col(c))).alias(f"t_{c}") for c in covariates],
        *[F.avg(F.when(t == 0, F.col(c))).alias(f"c_{c}") for c in covariates],
    ).first()

    def effect(prefix: str) -> float:
        mx = [means[f"{prefix}_{c}"] for c in covariates]
        return float((f1.intercept - f0.intercept) + sum((b1 - b0) * m for b1, b0, m in zip(f1.coef, f0.coef, mx, strict=True)))

    return spark.createDataFrame([("ATT", effect("t")), ("ATC", effect("c")), ("ATE", effect("all"))], EFFECT_SCHEMA)


# ------------------------------------------------------------- strata


def stratify(df: DataFrame, e: str, n_strata: int = 10) -> tuple[DataFrame, list[float]]:
    """Assign stratum k: e above cut k-1 and at most cut k, cuts at the
    exact 1/n .. (n-1)/n quantiles of e over all rows."""
    cuts = exact_quantiles(df, e, [k / n_strata for k in range(1, n_strata)])
    s = F.lit(n_strata)
    for k in range(n_strata - 1, 0, -1):
        c = cuts[k - 1]
        if c is not None:
            s = F.when(F.col(e) <= F.lit(c), F.lit(k)).otherwise(s)
    return df.withColumn("stratum", s.cast("int")), cuts


def stratum_summary(df: DataFrame, treated: str, y: str) -> list:
    t = F.col(treated).cast("int") == 1
    yy = F.col(y).cast("double")
    return (
        df.groupBy("stratum")
        .agg(
            F.count(F.when(t, 1)).alias("n1"),
            F.count(F.when(~t, 1)).alias("n0"),
            F.avg(F.when(t, yy)).alias("m1"),
            F.avg(F.when(~t, yy)).alias("m0"),
            F.stddev_samp(F.when(t, yy)).alias("s1"),
            F.stddev_samp(F.when(~t, yy)).alias("s0"),
        )
        .orderBy("stratum")
        .collect()
    )


def stratified_effects(df: DataFrame, treated: str, y: str, e: str, n_strata: int = 10) -> tuple[DataFrame, DataFrame]:
    """(effects with n_dropped, effects with standard errors and intervals)."""
    spark = df.sparkSession
    st, _ = stratify(df, e, n_strata)
    rows = stratum_summary(st, treated, y)
    kept = [r for r in rows if r["n1"] > 0 and r["n0"] > 0]
    dropped = len(rows) - len(kept)
    weights = {
        "ATE": [r["n1"] + r["n0"] for r in kept],
        "ATT": [r["n1"] for r in kept],
        "ATC": [r["n0"] for r in kept],
    }
    eff, se_rows = [], []
    for k in ESTIMANDS:
        tot = sum(weights[k])
        if not kept or tot == 0:
            eff.append((k, None, dropped))
            se_rows.append((k, None, None, None, None, None, None))
            continue
        w = [x / tot for x in weights[k]]
        est = sum(wi * (r["m1"] - r["m0"]) for wi, r in zip(w, kept, strict=True))
        var = sum(
            wi * wi * (((r["s1"] or 0.0) ** 2) / r["n1"] + ((r["s0"] or 0.0) ** 2) / r["n0"])
            for wi, r in zip(w, kept, strict=True)
        )
        se = math.sqrt(var)
        z = est / se if se > 0 else None
        eff.append((k, est, dropped))
        se_rows.append((k, est, se, z, normal_two_sided_p(z), est - Z95 * se, est + Z95 * se))
    return (
        spark.createDataFrame(eff, "estimand string, estimate double, n_dropped int"),
        spark.createDataFrame(
            se_rows,
            "estimand string, estimate double, std_error double, z double, p_value double, ci_low double, ci_high double",
        ),
    )


def blocked_effects(
    df: DataFrame, treated: str, y: str, e: str, id_col: str, covariates: Sequence[str], n_blocks: int = 5
) -> DataFrame:
    """Equal-size blocks in (e, id) order; a covariate-adjusted fit per
    block from one grouped Gram aggregate; size-weighted mean of kept blocks."""
    spark = df.sparkSession
    pos = global_position(df, [e, id_col])
    n = df.count()
    blocked = pos.withColumn("block", (F.floor(F.lit(n_blocks) * (F.col("position") - 1) / F.lit(max(n, 1))) + 1).cast("int"))
    t = F.col(treated).cast("double")
    blocked = blocked.withColumn("_t", t)
    counts = {
        r["block"]: (r["n1"], r["n0"])
        for r in blocked.groupBy("block").agg(F.count(F.when(t == 1, 1)).alias("n1"), F.count(F.when(t == 0, 1)).alias("n0")).collect()
    }
    fits = linalg.grouped_ols(blocked, ["_t", *covariates], y, ["block"])
    rows, num, den = [], 0.0, 0
    for b in sorted(counts):
        n1, n0 = counts[b]
        effect = None
        if n1 > 0 and n0 > 0 and (b,) in fits:
            effect = float(fits[(b,)].coef[0])
            num += effect * (n1 + n0)
            den += n1 + n0
        rows.append((b, n1, n0, effect))
    total = (None, sum(c[0] for c in counts.values()), sum(c[1] for c in counts.values()), num / den if den else None)
    return spark.createDataFrame([*rows, total], "block int, n_treated bigint, n_control bigint, effect double")


def score_histogram(df: DataFrame, treated: str, e: str, bins: int = 10) -> DataFrame:
    """Counts per arm in ``bins`` equal-width score bins; all bins shown."""
    spark = df.sparkSession
    b = F.least(F.floor(F.col(e) * F.lit(bins)) + 1, F.lit(bins)).cast("int")
    t = F.col(treated).cast("int") == 1
    counts = df.groupBy(b.alias("bin")).agg(
        F.count(F.when(t, 1)).alias("count_treated"), F.count(F.when(~t, 1)).alias("count_untreated")
    )
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return F.broadcast(grid).join(counts, "bin", "left").select(
        "bin",
        F.coalesce("count_treated", F.lit(0)).cast("bigint").alias("count_treated"),
        F.coalesce("count_untreated", F.lit(0)).cast("bigint").alias("count_untreated"),
    )


def arm_counts(df: DataFrame, treated: str) -> tuple[int, int]:
    t = F.col(treated).cast("int") == 1
    r = df.agg(F.count(F.when(t, 1)).alias("n1"), F.count(F.when(~t, 1)).alias("n0")).first()
    return int(r["n1"]), int(r["n0"])


def effects_with_counts(effects: DataFrame, n1: int, n0: int, spark: SparkSession) -> DataFrame:
    return effects.select(
        "estimand", "estimate", F.lit(n1).cast("bigint").alias("n_treated"), F.lit(n0).cast("bigint").alias("n_control")
    )
