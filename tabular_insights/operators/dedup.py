"""Keep the current row per key among resent and restated rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first under ``order`` (give descending columns).

    ``row_number() == 1`` over a key window lets Catalyst insert a
    per-partition group limit before the shuffle, so exact repeats and a
    hot key are cut to one row per map task before they move; a key that
    holds a third of the rows never reaches one reducer in full.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")
