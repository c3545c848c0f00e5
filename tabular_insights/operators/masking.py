"""Reversible masking of tables for sharing: pseudonymous tokens for
categories and record ids, standardised numerics, positional column names,
and the key tables that undo all of it.

Tokens are keyed hashes of (secret, column, value): equal values get equal
tokens, a retried task computes the same token, and encoding is a plain
projection with no join.  Only decoding joins to the key tables: category
keys are small and broadcast behind a size check, record-id keys are as
large as the data and go through a shuffle join.
"""

from __future__ import annotations

import secrets as _secrets
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.functions.text import nan_to_null
from tabular_insights.operators.joins import bounded_broadcast

KEY_SCHEMA = "column_name string, value string, token string"
SCALE_SCHEMA = "column_name string, mean double, stdev double"
NAME_SCHEMA = "column_name string, masked_name string, position int"
RECORD_COLUMN = "record_token"


def new_secret() -> str:
    return _secrets.token_hex(16)


def token(secret: str, column: str, value: Column) -> Column:
    """Opaque token of ``value`` in ``column``; null stays null."""
    digest = F.sha2(F.concat_ws("\u001f", F.lit(secret), F.lit(column), value.cast("string")), 256)
    return F.when(value.isNull(), F.lit(None).cast("string")).otherwise(F.substring(digest, 1, 32))


# --------------------------------------------------------------- categories


def category_keys(df: DataFrame, columns: Sequence[str], secret: str) -> DataFrame:
    """(column_name, value, token) for every distinct non-null value."""
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("p")
    ).select("p.*")
    distinct = pairs.filter(F.col("value").isNotNull()).distinct()
    tok = F.lit(None).cast("string")
    for c in columns:
        tok = F.when(F.col("column_name") == c, token(secret, c, F.col("value"))).otherwise(tok)
    return distinct.withColumn("token", tok)


def encode_categories(df: DataFrame, columns: Sequence[str], secret: str) -> DataFrame:
    return df.select(*[token(secret, c, F.col(c)).alias(c) if c in columns else F.col(c) for c in df.columns])


def decode_categories(df: DataFrame, columns: Sequence[str], keys: DataFrame) -> DataFrame:
    """Tokens back to values; a token missing from the keys decodes to null."""
    out = df
    for c in columns:
        k = keys.filter(F.col("column_name") == c).select(F.col("token").alias(c), F.col("value").alias(f"_v_{c}"))
        out = out.join(bounded_broadcast(k), c, "left").withColumn(c, F.col(f"_v_{c}")).drop(f"_v_{c}")
    return out.select(*df.columns)


def unseen_values(df: DataFrame, columns: Sequence[str], keys: DataFrame) -> DataFrame:
    """(column_name, value, n_rows) of non-null values absent from the keys."""
    pairs = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])).alias("p")
    ).select("p.*").filter(F.col("value").isNotNull())
    new = pairs.join(keys.select("column_name", "value"), ["column_name", "value"], "left_anti")
    return new.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n_rows"))


def extend_keys(keys: DataFrame, df: DataFrame, columns: Sequence[str], secret: str) -> DataFrame:
    """Keys plus tokens for values of ``df`` they lack."""
    fresh = category_keys(df, columns, secret).join(keys.select("column_name", "value"), ["column_name", "value"], "left_anti")
    return keys.unionByName(fresh)


# --------------------------------------------------------------- record ids


def record_keys(df: DataFrame, id_col: str, secret: str) -> DataFrame:
    """(value, token) per distinct id; as large as the data, never collected."""
    ids = df.select(F.col(id_col).cast("string").alias("value")).filter(F.col("value").isNotNull()).distinct()
    return ids.select(F.lit(id_col).alias("column_name"), "value", token(secret, id_col, F.col("value")).alias("token"))


def decode_record_ids(df: DataFrame, keys: DataFrame, id_col: str, id_type: str) -> DataFrame:
    k = keys.select(F.col("token").alias(RECORD_COLUMN), F.col("value").cast(id_type).alias(id_col))
    return df.join(k, RECORD_COLUMN, "left")


# ---------------------------------------------------------------- scales


def fit_scales(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Mean and sample deviation per column over non-null, non-NaN values,
    all columns in one aggregate pass."""
    aggs = []
    for c in columns:
        v = nan_to_null(c)
        aggs += [F.avg(v).alias(f"m_{c}"), F.stddev_samp(v).alias(f"s_{c}")]
    row = df.agg(*aggs)
    return row.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("mean"), F.col(f"s_{c}").alias("stdev")) for c in columns])
        ).alias("k")
    ).select("k.*")


def scale_of(stdev: float | None) -> float:
    """Divisor for standardising: the deviation, or 1 when it is 0 or undefined."""
    if stdev is None or stdev != stdev or stdev <= 0:
        return 1.0
    return float(stdev)


def moments(scales: DataFrame) -> dict[str, tuple[float | None, float]]:
    """Collect the (tiny) scale table as {column: (mean, divisor)}."""
    return {r["column_name"]: (r["mean"], scale_of(r["stdev"])) for r in scales.collect()}


def standardise(col: Column, mean: float | None, divisor: float) -> Column:
    v = nan_to_null(col)
    if mean is None:
        return F.lit(None).cast("double")
    return (v - F.lit(mean)) / F.lit(divisor)


def unstandardise(col: Column, mean: float | None, divisor: float) -> Column:
    if mean is None:
        return F.lit(None).cast("double")
    return nan_to_null(col) * F.lit(divisor) + F.lit(mean)


def slope_to_original(z_slope: Column, sd_y: Column, sd_x: Column) -> Column:
    """Slope on standardised data to original units, when both deviations are positive."""
    ok = (sd_y > 0) & (sd_x > 0)
    return F.when(F.coalesce(ok, F.lit(False)), z_slope * sd_y / sd_x).otherwise(z_slope)


# ---------------------------------------------------------------- names


def position_names(columns: Sequence[str], prefix: str = "X_") -> list[tuple[str, str, int]]:
    return [(c, f"{prefix}{i}", i) for i, c in enumerate(columns)]


def dummy_names(names: DataFrame, keys: DataFrame) -> DataFrame:
    """expanded column_value -> masked position_token for every category key."""
    j = keys.join(F.broadcast(names.select("column_name", "masked_name")), "column_name")
    return j.select(
        F.concat(F.col("column_name"), F.lit("_"), F.col("value")).alias("expanded_name"),
        F.concat(F.col("masked_name"), F.lit("_"), F.col("token")).alias("masked_name"),
    )


# ------------------------------------------------------------ table masker


@dataclass
class TableKeys:
    """Everything needed to reverse a masked table."""

    categories: DataFrame
    records: DataFrame | None
    scales: DataFrame
    names: DataFrame
    secret: str

    def tables(self) -> dict[str, DataFrame]:
        out = {"categories": self.categories, "scales": self.scales, "names": self.names}
        if self.records is not None:
            out["records"] = self.records
        return out


@dataclass(frozen=True)
class MaskRoles:
    """Column roles of a masked table, in the order that sets positions."""

    record_id: str | None
    categorical: tuple[str, ...]
    numerical: tuple[str, ...]
    boolean: tuple[str, ...]
    scale_numerics: bool = True

    @property
    def ordered(self) -> tuple[str, ...]:
        return (*self.categorical, *self.numerical, *self.boolean)


def fit_mask(spark: SparkSession, df: DataFrame, roles: MaskRoles, secret: str | None = None) -> TableKeys:
    secret = secret or new_secret()
    cats = category_keys(df, roles.categorical, secret) if roles.categorical else spark.createDataFrame([], KEY_SCHEMA)
    recs = record_keys(df, roles.record_id, secret) if roles.record_id else None
    scales = fit_scales(df, roles.numerical) if (roles.numerical and roles.scale_numerics) else spark.createDataFrame([], SCALE_SCHEMA)
    names = spark.createDataFrame(position_names(roles.ordered), NAME_SCHEMA)
    return TableKeys(cats, recs, scales, names, secret)


def apply_mask(df: DataFrame, roles: MaskRoles, keys: TableKeys, name_map: dict[str, str] | None = None) -> DataFrame:
    """Masked projection: token id, tokens, standardised numerics, 1/0 booleans."""
    names = name_map or {r["column_name"]: r["masked_name"] for r in keys.names.collect()}
    mom = moments(keys.scales) if roles.scale_numerics else {}
    cols = []
    if roles.record_id:
        cols.append(token(keys.secret, roles.record_id, F.col(roles.record_id)).alias(RECORD_COLUMN))
    for c in roles.categorical:
        cols.append(token(keys.secret, c, F.col(c)).alias(names[c]))
    for c in roles.numerical:
        if roles.scale_numerics:
            m, s = mom[c]
            cols.append(standardise(F.col(c), m, s).alias(names[c]))
        else:
            cols.append(F.col(c).alias(names[c]))
    for c in roles.boolean:
        cols.append(F.col(c).cast("int").alias(names[c]))
    return df.select(*cols)


def restore(masked: DataFrame, roles: MaskRoles, keys: TableKeys, id_type: str = "bigint") -> DataFrame:
    """Invert :func:`apply_mask`: names first, then categories, units, ids."""
    names = {r["masked_name"]: r["column_name"] for r in keys.names.collect()}
    df = masked.select(*[F.col(c).alias(names.get(c, c)) for c in masked.columns])
    df = decode_categories(df, roles.categorical, keys.categories)
    mom = moments(keys.scales) if roles.scale_numerics else {}
    sel = []
    for c in df.columns:
        if c in roles.numerical and roles.scale_numerics:
            m, s = mom[c]
            sel.append(unstandardise(F.col(c), m, s).alias(c))
        elif c in roles.numerical:
            sel.append(F.col(c).cast("double").alias(c))
        elif c in roles.boolean:
            sel.append(F.col(c).cast("int").alias(c))
        else:
            sel.append(F.col(c))
    df = df.select(*sel)
    if roles.record_id and keys.records is not None:
        df = decode_record_ids(df, keys.records, roles.record_id, id_type).drop(RECORD_COLUMN)
    return df.select(*([roles.record_id] if roles.record_id else []), *roles.ordered)
