"""Marketing-mix jobs over the weekly geography panel."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.functions.text import CHANNELS
from tabular_insights.operators import metrics
from tabular_insights.operators import mix
from tabular_insights.plans.curate import WEEKLY_PANEL_SQL, load_panel
from tabular_insights.plans.saved_models import load_model, saved_run, write_model
from tabular_insights.sources import store

CONTROLS = ("price_index", "promo")


def model_panel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The panel with controls prepared: price_index nulls as 1, promo as 1/0."""
    p = load_panel(spark, sf_dir)
    return p.withColumn("price_index", F.coalesce(F.col("price_index"), F.lit(1.0))).withColumn(
        "promo", F.coalesce(F.col("promo").cast("double"), F.lit(0.0))
    )


def _long(panel: DataFrame, value: dict[str, Column], name: str) -> DataFrame:
    """One row per geography, week and channel; window values are computed
    in a projection first, since a generator cannot hold window functions."""
    wide = panel.select("geo_code", "week_start", *CHANNELS, *[value[c].alias(f"_v_{c}") for c in CHANNELS])
    return wide.select(
        "geo_code",
        "week_start",
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("channel"), F.col(c).alias("spend"), F.col(f"_v_{c}").alias(name)) for c in CHANNELS])
        ).alias("kv"),
    ).select("geo_code", "week_start", "kv.channel", "kv.spend", f"kv.{name}")


def carryover_transform(spark: SparkSession, sf_dir: str, theta: float = 0.5, lags: int = 7) -> DataFrame:
    panel = load_panel(spark, sf_dir)
    carried = {c: mix.carryover(F.col(c), theta, lags, "geo_code", "week_start") for c in CHANNELS}
    return _long(panel, carried, "carried")


def saturation_transform(spark: SparkSession, sf_dir: str, a: float = 1e-4) -> DataFrame:
    panel = load_panel(spark, sf_dir)
    return _long(panel, {c: mix.saturation(F.col(c), a) for c in CHANNELS}, "saturated")


def lag_saturation_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per-channel theta and a for a linear fit of sales on transformed
    media, controls and a per-geography intercept (coefficients unconstrained)."""
    panel = model_panel(spark, sf_dir)
    grid = mix.candidate_grid("geometric")
    start = {c: mix.Transform("geometric", 0.0, 1e-5) for c in CHANNELS}
    model = mix.fit_mix(panel, CHANNELS, CONTROLS, candidates={c: grid for c in CHANNELS}, start=start, nonneg=False)
    return model.params(spark).select("channel", "theta", "a", "coefficient")


def _fit(spark: SparkSession, sf_dir: str, kind: str, train: Column | None = None) -> tuple[mix.MixModel, DataFrame]:
    panel = model_panel(spark, sf_dir)
    return mix.fit_mix(panel, CHANNELS, CONTROLS, kind=kind, train=train), panel


def panel_key(spark: SparkSession, sf_dir: str) -> str:
    """Key of the saved models of a panel, lost when the files behind it change."""
    return store.dataset_key(spark, sf_dir, ["media_spend", "geo_outcomes"])


def save_model(spark: SparkSession, job: str, model: mix.MixModel, sf_dir: str, extra: dict[str, DataFrame]) -> str:
    run_id = store.new_run_id()
    tables = {"params": model.params(spark), "controls": spark.createDataFrame(list(model.control_coef.items()), "control string, coefficient double"), **extra}
    write_model(spark, store.run_dir(spark, job, run_id), model)
    store.save_tables(spark, job, run_id, tables, panel_key(spark, sf_dir), {"kind": model.transforms[model.channels[0]].kind})
    return run_id


def mmm_adstock(spark: SparkSession, sf_dir: str) -> DataFrame:
    model, _ = _fit(spark, sf_dir, "geometric")
    save_model(spark, "mmm_adstock", model, sf_dir, {})
    return model.params(spark).select("channel", "theta", "a", "coefficient")


def mmm_carryover(spark: SparkSession, sf_dir: str) -> DataFrame:
    model, _ = _fit(spark, sf_dir, "peaked")
    save_model(spark, "mmm_carryover", model, sf_dir, {})
    return model.params(spark)


def holdout_flag(panel: DataFrame, share: float = 0.2) -> tuple[Column, list]:
    """Training flag: all but the latest ceil(share x W) panel weeks."""
    weeks = sorted(r[0] for r in panel.select("week_start").distinct().collect())
    n_test = math.ceil(share * len(weeks))
    cutoff = weeks[len(weeks) - n_test] if n_test else None
    flag = F.lit(True) if cutoff is None else (F.col("week_start") < F.lit(cutoff))
    return flag, weeks


def _split_fit(spark: SparkSession, sf_dir: str) -> tuple[mix.MixModel, DataFrame, Column]:
    panel = model_panel(spark, sf_dir)
    flag, _ = holdout_flag(panel)
    model = mix.fit_mix(panel, CHANNELS, CONTROLS, kind="geometric", train=flag)
    fitted = model.fitted(panel, flag).withColumn("_train", flag)
    return model, fitted, flag


def fit_stats(fitted: DataFrame) -> DataFrame:
    parts = []
    for split, cond in (("train", F.col("_train")), ("test", ~F.col("_train"))):
        rows = fitted.filter(cond & F.col("sales").isNotNull())
        st = metrics.regression_stats(rows, "sales", "fitted").filter(F.col("metric") != "p")
        parts.append(st.select(F.lit(split).alias("split"), "metric", "value"))
    return parts[0].unionByName(parts[1])


def mmm_fit_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, fitted, _ = _split_fit(spark, sf_dir)
    return fit_stats(fitted)


def fitted_series(fitted: DataFrame) -> DataFrame:
    rows = fitted.filter(F.col("_train") & F.col("sales").isNotNull())
    return rows.select(
        "geo_code",
        "week_start",
        F.col("sales").alias("actual"),
        "fitted",
        (F.col("sales") - F.col("fitted")).alias("residual"),
    )


def mmm_fitted_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, fitted, _ = _split_fit(spark, sf_dir)
    return fitted_series(fitted)


def contributions(model: mix.MixModel, fitted: DataFrame) -> DataFrame:
    """Per channel: total spend, modelled sales due to it, share, roi.
    Baseline (intercepts and controls) plus contributions is the total fit."""
    rows = fitted.filter(F.col("sales").isNotNull())
    agg = rows.agg(
        *[F.sum(F.col(c)).alias(f"s_{c}") for c in model.channels],
        *[F.sum(F.lit(model.media_coef[c]) * F.col(f"m_{c}")).alias(f"c_{c}") for c in model.channels],
    ).first()
    total = sum(agg[f"c_{c}"] or 0.0 for c in model.channels)
    out = []
    for c in model.channels:
        spend, contrib = float(agg[f"s_{c}"] or 0.0), float(agg[f"c_{c}"] or 0.0)
        out.append((c, spend, contrib, contrib / total if total > 0 else None, contrib / spend if spend != 0 else None))
    return fitted.sparkSession.createDataFrame(out, "channel string, spend double, contribution double, share double, roi double")


def media_mix_model(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fit the default geometric carry-over model on every week with sales
    and report channel contributions; the model, fit statistics, fitted
    series and lag profile are saved for budget allocation."""
    panel = model_panel(spark, sf_dir)
    model = mix.fit_mix(panel, CHANNELS, CONTROLS, kind="geometric")
    fitted = model.fitted(panel).withColumn("_train", F.lit(True))
    contrib = contributions(model, fitted)
    run_id = save_model(
        spark,
        "media_mix_model",
        model,
        sf_dir,
        {
            "contributions": contrib,
            "fit_stats": fit_stats(fitted).filter(F.col("split") == "train"),
            "fitted_series": fitted_series(fitted),
            "lag_profile": mix.lag_profile(spark, model.transforms),
            "intercepts": model.intercepts(panel),
        },
    )
    return store.load_table(spark, run_id, "contributions")


def saved_mix(spark: SparkSession, sf_dir: str) -> str:
    """Run id of the saved media mix model of a folder's tables."""
    return saved_run(spark, "media_mix_model", panel_key(spark, sf_dir), lambda: media_mix_model(spark, sf_dir))


def media_mix_reload(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fitted sales of every geography and week under the saved model, split into a baseline and the channels."""
    run_id = saved_mix(spark, sf_dir)
    model, _ = load_model(spark, run_id)
    fitted = model.fitted(model_panel(spark, sf_dir), intercepts=store.load_table(spark, run_id, "intercepts"))
    parts = {ch: F.lit(model.media_coef[ch]) * F.col(f"m_{ch}") for ch in model.channels}
    baseline = F.col("fitted") - sum(parts.values(), F.lit(0.0))
    rows = fitted.filter(F.col("sales").isNotNull())
    return rows.select("geo_code", "week_start", F.col("sales").alias("actual"), "fitted", baseline.alias("baseline"), *[v.alias(ch) for ch, v in parts.items()])


def media_budget_plan(spark: SparkSession, sf_dir: str, budget: float | None = None) -> DataFrame:
    """Weekly spend per channel and geography, now and as the saved response curves would have it.

    ``budget`` defaults to what is spent now.
    """
    model, _ = load_model(spark, saved_mix(spark, sf_dir))
    means = load_panel(spark, sf_dir).agg(*[F.avg(ch).alias(ch) for ch in model.channels]).first()
    before = {ch: max(means[ch] or 0.0, 0.0) for ch in model.channels}
    curves = model.steady_curves()
    after = mix.best_split(curves, sum(before.values()) if budget is None else budget)
    rows = [(ch, *curves[ch], before[ch], after[ch]) for ch in model.channels]
    plan = spark.createDataFrame(rows, "channel string, coefficient double, saturation double, spend_before double, spend_after double")

    def responses(spend: str) -> Column:
        return F.col("coefficient") * (1 - F.exp(-F.col("saturation") * F.col(spend)))

    return plan.withColumns({"response_before": responses("spend_before"), "response_after": responses("spend_after")})


# ------------------------------------------------------ reference SQL

_PANEL_LONG = f"""
with p as ({WEEKLY_PANEL_SQL}),
l as ({" union all ".join(f"select geo_code, week_start, '{c}' as channel, {c} as spend from p" for c in CHANNELS)})
"""

CARRIED_SPEND_SQL = _PANEL_LONG + """
select geo_code, week_start, channel, spend,
  """ + " + ".join(f"{0.5 ** k!r} * coalesce(lag(spend, {k}) over w, 0)" for k in range(8)) + """ as carried
from l window w as (partition by geo_code, channel order by week_start)
"""

SATURATED_SPEND_SQL = _PANEL_LONG + """
select geo_code, week_start, channel, spend, 1 - exp(-0.0001 * greatest(spend, 0)) as saturated from l
"""
