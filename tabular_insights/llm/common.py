"""Helpers shared by the corpus operators."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.session import work_root

#: A table is broadcast only while its counted rows times their width stay below this.
BROADCAST_BYTES = 32 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``folder``, a file or a folder of part files."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def saved(df: DataFrame) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    The plan runs once, its lineage ends at files that every executor can
    read, and a lost executor costs no recomputation of earlier steps.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/corpus/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sized(df: DataFrame, row_bytes: int) -> DataFrame:
    """Mark a saved table for broadcast if its counted size allows it; else Spark shuffles."""
    return F.broadcast(df) if df.count() * row_bytes <= BROADCAST_BYTES else df


def shard_count(rows: int, per_shard: int) -> int:
    return max(1, math.ceil(rows / per_shard))


def whole_text(column: str = "text") -> Column:
    """The text itself; a null text is an empty one."""
    return F.coalesce(F.col(column), F.lit(""))


def text_key(column: str = "text") -> Column:
    """16-byte key of a whole text; equal texts share it whatever their ids."""
    return F.unhex(F.md5(whole_text(column)))
