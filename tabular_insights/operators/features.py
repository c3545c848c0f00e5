"""Design-matrix encoding: standardised numerics, 1/0 booleans and one
indicator per category level, none dropped.

Levels come from one distinct scan of the training rows, or are declared
so no scan is needed.  Encoding is a projection of column expressions
assembled into a vector: an unseen level gives all-zero indicators, so
new spellings still score.  The encoder's state (levels and moments) is
tiny JSON saved beside the model.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.functions.text import canonical, nan_to_null, strip
from tabular_insights.operators import masking as mk

# A categorical with more distinct values than this is not one-hot encoded.
MAX_LEVELS = 10_000


@dataclass
class FeatureEncoder:
    categorical: tuple[str, ...]
    numerical: tuple[str, ...]
    boolean: tuple[str, ...]
    levels: dict[str, list[str]]
    spellings: dict[str, list[str]] = field(default_factory=dict)
    moments: dict[str, list[float | None]] = field(default_factory=dict)
    scale: bool = True

    def category_value(self, c: str) -> Column:
        """The category as compared: trimmed, in its known spelling or else in lower case."""
        if self.spellings.get(c):
            value = canonical(c, tuple(self.spellings[c]))
            return F.when(value.isin(self.spellings[c]), value).otherwise(F.lower(value))
        return strip(c)

    def names(self) -> list[str]:
        return [*self.numerical, *self.boolean, *[f"{c}_{v}" for c in self.categorical for v in self.levels[c]]]

    def columns(self) -> list[Column]:
        out = []
        for c in self.numerical:
            if self.scale:
                m, s = self.moments[c]
                out.append(mk.standardise(F.col(c), m, s))
            else:
                out.append(nan_to_null(c))
        for c in self.boolean:
            out.append(F.col(c).cast("double"))
        for c in self.categorical:
            v = self.category_value(c)
            for lv in self.levels[c]:
                out.append(F.coalesce((v == F.lit(lv)).cast("double"), F.lit(0.0)))
        return out

    def design(self, df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """``keep`` columns plus one column per expanded feature (``f_<i>``)."""
        cols = [F.col(k) for k in keep] + [c.alias(f"f_{i}") for i, c in enumerate(self.columns())]
        return df.select(*cols)

    def transform(self, df: DataFrame, keep: Sequence[str] = (), out: str = "features") -> DataFrame:
        d = self.design(df, keep)
        inputs = [f"f_{i}" for i in range(len(self.names()))]
        return VectorAssembler(inputCols=inputs, outputCol=out, handleInvalid="keep").transform(d).select(*keep, out)

    def to_json(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True)

    @staticmethod
    def from_json(text: str) -> FeatureEncoder:
        d = json.loads(text)
        d["categorical"], d["numerical"], d["boolean"] = (tuple(d[k]) for k in ("categorical", "numerical", "boolean"))
        return FeatureEncoder(**d)


def complete_rows(df: DataFrame, columns: Sequence[str], numerical: Sequence[str] = ()) -> DataFrame:
    """Rows with no null in ``columns`` and no NaN in ``numerical``."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull()
    for c in numerical:
        cond = cond & ~F.isnan(F.col(c).cast("double"))
    return df.filter(cond)


def fit_encoder(
    df: DataFrame,
    categorical: Sequence[str],
    numerical: Sequence[str],
    boolean: Sequence[str],
    spellings: dict[str, Sequence[str]] | None = None,
    declared_levels: dict[str, Sequence[str]] | None = None,
    scale: bool = True,
) -> FeatureEncoder:
    """Levels (scanned or declared) and moments from the training rows, one pass each."""
    spell = {k: list(v) for k, v in (spellings or {}).items()}
    enc = FeatureEncoder(tuple(categorical), tuple(numerical), tuple(boolean), {}, spell, {}, scale)
    declared = declared_levels or {}
    scan = [c for c in categorical if c not in declared]
    levels = {c: list(declared[c]) for c in categorical if c in declared}
    if scan:
        pairs = df.select(
            F.explode(F.array(*[F.struct(F.lit(c).alias("c"), enc.category_value(c).alias("v")) for c in scan])).alias("p")
        ).select("p.*").filter(F.col("v").isNotNull()).distinct()
        got = pairs.limit(MAX_LEVELS * len(scan) + 1).collect()
        for c in scan:
            vals = sorted(r["v"] for r in got if r["c"] == c)
            if len(vals) > MAX_LEVELS:
                raise ValueError(f"{c} has more than {MAX_LEVELS} levels")
            levels[c] = vals
    enc.levels = levels
    if scale and numerical:
        enc.moments = {k: [m, s] for k, (m, s) in mk.moments(mk.fit_scales(df, numerical)).items()}
    return enc
