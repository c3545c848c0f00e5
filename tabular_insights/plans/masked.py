"""Masking jobs over the prospects table and scaling jobs over the study.

``masked_export`` writes a shareable copy of the prospects modelling
table and the keys that reverse it; ``masked_restore`` reverses it;
``masked_extend`` masks newer rows with older keys and grows the keys.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.functions.text import nan_to_null
from tabular_insights.operators import linalg
from tabular_insights.operators import masking as mk
from tabular_insights.sources import store
from tabular_insights.sources.tables import read_table

PROSPECT_ROLES = mk.MaskRoles(
    record_id="prospect_id",
    categorical=("segment", "source_type"),
    numerical=("nb_sales_activities", "nb_contacts", "demo_requests", "nb_employees", "annual_revenue"),
    boolean=("trial_request",),
)

KEYS_JOB = "mask_keys"


def save_keys(spark: SparkSession, model_id: str, keys: mk.TableKeys, key: str = "") -> None:
    """Save every key table under ``model_id`` (secret included, since
    extending the keys later must mint tokens with the same secret)."""
    tables = dict(keys.tables())
    tables["secret"] = spark.createDataFrame([(keys.secret,)], "secret string")
    store.save_tables(spark, KEYS_JOB, model_id, tables, key or model_id)


def load_keys(spark: SparkSession, model_id: str) -> mk.TableKeys:
    """Keys saved under ``model_id``; an unknown id raises ``UnknownRun``."""
    t = store.load_run_tables(spark, model_id)
    return mk.TableKeys(
        categories=t["categories"],
        records=t.get("records"),
        scales=t["scales"],
        names=t["names"],
        secret=t["secret"].first()["secret"],
    )


def export_masked(spark: SparkSession, prospects: DataFrame, secret: str | None = None) -> tuple[str, DataFrame, mk.TableKeys]:
    """Mask the prospects modelling table; returns (model id, masked table, keys)."""
    keys = mk.fit_mask(spark, prospects, PROSPECT_ROLES, secret or spark.conf.get("spark.tabular_insights.maskSecret", None))
    model_id = store.new_run_id()
    save_keys(spark, model_id, keys)
    saved = load_keys(spark, model_id)
    masked = mk.apply_mask(prospects, PROSPECT_ROLES, saved)
    base = store.save_tables(spark, "masked_export", model_id, {"masked": masked}, model_id)
    return model_id, spark.read.parquet(f"{base}/masked"), saved


def masked_export(spark: SparkSession, sf_dir: str) -> DataFrame:
    _, masked, _ = export_masked(spark, read_table(spark, sf_dir, "prospects"))
    return masked


def masked_restore(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the prospects table masked, then restore it from its saved keys."""
    _, masked, keys = export_masked(spark, read_table(spark, sf_dir, "prospects"))
    return mk.restore(masked, PROSPECT_ROLES, keys)


EXTEND_CUTOFF = _dt.datetime(2025, 1, 1)


def role_complete(df: DataFrame, roles: mk.MaskRoles) -> DataFrame:
    """Rows with no null (or NaN) in any role column, as when saved keys are reused."""
    cond = F.lit(True)
    for c in (roles.record_id, *roles.ordered):
        cond = cond & F.col(c).isNotNull()
        if c in roles.numerical:
            cond = cond & ~F.isnan(F.col(c).cast("double"))
    return df.filter(cond)


def extend_masked(spark: SparkSession, older: DataFrame, newer: DataFrame) -> tuple[DataFrame, DataFrame, mk.TableKeys]:
    """(masked newer rows, report of unseen category values, extended keys)."""
    roles = PROSPECT_ROLES
    keys = mk.fit_mask(spark, older, roles)
    kept = role_complete(newer, roles)
    report = mk.unseen_values(kept, roles.categorical, keys.categories)
    extended = mk.TableKeys(
        categories=mk.extend_keys(keys.categories, kept, roles.categorical, keys.secret),
        records=keys.records.unionByName(
            mk.record_keys(kept, roles.record_id, keys.secret).join(keys.records.select("value"), "value", "left_anti")
        ),
        scales=keys.scales,
        names=keys.names,
        secret=keys.secret,
    )
    model_id = store.new_run_id()
    save_keys(spark, model_id, extended)
    masked = mk.apply_mask(kept, roles, extended)
    base = store.save_tables(spark, "masked_extend", model_id, {"masked": masked, "unseen": report}, model_id)
    return spark.read.parquet(f"{base}/masked"), spark.read.parquet(f"{base}/unseen"), load_keys(spark, model_id)


def masked_extend(spark: SparkSession, sf_dir: str) -> DataFrame:
    p = read_table(spark, sf_dir, "prospects")
    cutoff = F.lit(EXTEND_CUTOFF).cast("timestamp_ntz")
    _, report, _ = extend_masked(spark, p.filter(F.col("created_at") < cutoff), p.filter(F.col("created_at") >= cutoff))
    return report


def category_encode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token key table of segment and source_type values as stored."""
    p = read_table(spark, sf_dir, "prospects")
    secret = spark.conf.get("spark.tabular_insights.maskSecret", None) or mk.new_secret()
    return mk.category_keys(p, ("segment", "source_type"), secret)


def dummy_name_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    p = read_table(spark, sf_dir, "prospects")
    keys = mk.fit_mask(spark, p, PROSPECT_ROLES)
    return mk.dummy_names(keys.names, keys.categories)


def keys_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Save the prospects keys under a model id and return the loaded scales."""
    p = read_table(spark, sf_dir, "prospects")
    keys = mk.fit_mask(spark, p, PROSPECT_ROLES)
    model_id = store.new_run_id()
    save_keys(spark, model_id, keys)
    return load_keys(spark, model_id).scales


def one_hot_long(df: DataFrame, id_col: str, column: str, levels: list[str]) -> DataFrame:
    """One row per id and level with a 0/1 indicator; null gives 0 everywhere."""
    lv = F.explode(F.array(*[F.lit(v) for v in levels])) if levels else F.explode(F.array().cast("array<string>"))
    return df.select(id_col, F.col(column).alias("_v")).select(
        id_col, lv.alias("level"), "_v"
    ).select(id_col, "level", F.coalesce((F.col("_v") == F.col("level")).cast("int"), F.lit(0)).alias("indicator"))


# Vocabularies above this size are not expanded into indicator columns.
MAX_LEVELS = 10_000


def distinct_levels(df: DataFrame, column: str, max_levels: int = MAX_LEVELS) -> list[str]:
    vals = df.select(F.col(column).cast("string").alias("v")).filter(F.col("v").isNotNull()).distinct().limit(max_levels + 1).collect()
    if len(vals) > max_levels:
        raise ValueError(f"{column} has more than {max_levels} levels")
    return sorted(r["v"] for r in vals)


def one_hot(spark: SparkSession, sf_dir: str) -> DataFrame:
    p = read_table(spark, sf_dir, "prospects")
    return one_hot_long(p, "prospect_id", "segment", distinct_levels(p, "segment"))


# ------------------------------------------------------------- scaling

STUDY_NUMERICS = ("outcome", "w0", "w1")


def zscore_apply(df: DataFrame, id_col: str, columns: tuple[str, ...], scales: DataFrame) -> DataFrame:
    mom = mk.moments(scales)
    return df.select(id_col, *[mk.standardise(F.col(c), *mom[c]).alias(f"z_{c}") for c in columns])


def zscore_fit(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = read_table(spark, sf_dir, "study_records")
    return zscore_apply(s, "record_id", STUDY_NUMERICS, mk.fit_scales(s, STUDY_NUMERICS))


def zscore_invert(spark: SparkSession, sf_dir: str) -> DataFrame:
    s = read_table(spark, sf_dir, "study_records")
    scales = mk.fit_scales(s, STUDY_NUMERICS)
    z = zscore_apply(s, "record_id", STUDY_NUMERICS, scales)
    mom = mk.moments(scales)
    return z.select("record_id", *[mk.unstandardise(F.col(f"z_{c}"), *mom[c]).alias(c) for c in STUDY_NUMERICS])


def slope_rescale(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Slopes fitted on standardised outcome and covariates, in original units."""
    s = read_table(spark, sf_dir, "study_records").select("outcome", "w0", "w1")
    s = s.select(*[nan_to_null(c).alias(c) for c in s.columns]).dropna()
    feats = ["w0", "w1"]
    scales = mk.fit_scales(s, ["outcome", *feats])
    mom = mk.moments(scales)
    z = s.select(*[mk.standardise(F.col(c), *mom[c]).alias(c) for c in ["outcome", *feats]])
    fit = linalg.ols(z, feats, "outcome")
    rows = [(f, float(fit.coef[i])) for i, f in enumerate(feats)]
    sd = {r["column_name"]: r["stdev"] for r in scales.collect()}
    coefs = spark.createDataFrame(rows, "feature string, z_slope double")
    sds = spark.createDataFrame([(f, sd[f], sd["outcome"]) for f in feats], "feature string, sd_x double, sd_y double")
    return coefs.join(sds, "feature").select(
        "feature", "z_slope", mk.slope_to_original(F.col("z_slope"), F.col("sd_y"), F.col("sd_x")).alias("slope")
    )


# ------------------------------------------------------ reference SQL

_MOMENTS = ", ".join(
    f"avg(case when isnan({c}) then null else {c} end) as m_{c}, stddev_samp(case when isnan({c}) then null else {c} end) as s_{c}"
    for c in STUDY_NUMERICS
)

STANDARDISED_STUDY_SQL = f"""
with k as (select {_MOMENTS} from study_records)
select record_id, {", ".join(f"(case when isnan({c}) then null else {c} end - m_{c}) / case when s_{c} > 0 then s_{c} else 1 end as z_{c}" for c in STUDY_NUMERICS)}
from study_records, k
"""

SEGMENT_INDICATORS_SQL = """
select p.prospect_id, l.level, coalesce(cast(p.segment = l.level as int), 0) as indicator
from prospects p, (select distinct segment as level from prospects where segment is not null) l
"""
