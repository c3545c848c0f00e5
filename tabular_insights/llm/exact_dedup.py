"""Exact duplicates by a minimal perfect hash over known digests.

Texts are compared without white space.  Digests that are already known sit
in an index: a minimal perfect hash gives each of its n digests one of n
slots, and the slot holds the full digest and the locator of the row that
stays.  A text whose slot holds the same digest, byte for byte, repeats a
known one; all others are grouped among themselves.

The index is two plain tables joined by key, so no task or broadcast holds
all of it, and Spark can split the rows of a much repeated text over tasks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.llm.common import saved, shard_count, whole_text

KEYS_PER_SHARD = 50_000
#: Known digests per bucket; every bucket stores one displacement.
KEYS_PER_BUCKET = 1

PLACED = "shard int, bucket long, displacement long, shard_size long, slot long, digest binary, keep_id long, keep_row long, group_size long"


class DigestIndex(NamedTuple):
    """``displacements`` by (shard, bucket) and ``slots`` by (shard, slot)."""

    displacements: DataFrame
    slots: DataFrame
    shards: int


def digest(column: str = "text") -> Column:
    """SHA-256 of the text without the characters space and tab to carriage return."""
    return F.unhex(F.sha2(F.regexp_replace(whole_text(column), r"[\x20\x09-\x0D]+", ""), 256))


def digests(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One saved row per document: doc_id, digest, n_chars, a row locator and ``carry`` columns."""
    rows = docs.select(*carry, F.col("doc_id").cast("long").alias("doc_id"), digest().alias("digest"), F.length(whole_text()).cast("long").alias("n_chars"))
    return saved(rows.withColumn("row", F.monotonically_increasing_id()))


def groups(rows: DataFrame) -> DataFrame:
    """Per digest its size and the row that stays: most code points, then smallest id.

    A null id comes last; among rows equal in both, one stays.
    """
    best = F.min(F.struct((-F.col("n_chars")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id", "row"))
    found = rows.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
    return found.select("digest", F.col("best.doc_id").alias("keep_id"), F.col("best.row").alias("keep_row"), "group_size")


def _hash_long(value: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """XXH64 of 8-byte integers, as Spark's xxhash64 chains it over columns."""
    p1, p2, p3, p4, p5 = (np.uint64(x) for x in (11400714785074694791, 14029467366897019727, 1609587929392839161, 9650029242287828579, 2870177450012600261))

    def turn(x, bits):
        return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))

    with np.errstate(over="ignore"):
        h = (seed + p5 + np.uint64(8)) ^ (turn(value * p2, 31) * p1)
        h = turn(h, 27) * p1 + p4
        h = (h ^ (h >> np.uint64(33))) * p2
        h = (h ^ (h >> np.uint64(29))) * p3
        return h ^ (h >> np.uint64(32))


def _slot(key: np.ndarray, displacement: int, size: int) -> np.ndarray:
    seed = _hash_long(key.astype(np.uint64), np.full(len(key), 42, np.uint64))
    mixed = _hash_long(np.full(len(key), displacement, np.uint64), seed).view(np.int64)
    return mixed % size


def place(bucket: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Displacement and slot of every key of one shard.

    Buckets settle largest first, while most slots are free.  Those of one
    size try displacement 0, 1, 2, ... together; a bucket settles once its
    keys fall on distinct free slots that no other bucket asks for.  Buckets
    of one key take the slots left, written as a negative displacement, so
    the hash is minimal.
    """
    n = len(key)
    _, bucket, sizes = np.unique(bucket, return_inverse=True, return_counts=True)
    displacement, slot, free = np.zeros(n, np.int64), np.full(n, -1, np.int64), np.ones(n, bool)
    for size in np.unique(sizes[sizes > 1])[::-1]:
        open_, attempt = np.flatnonzero(sizes[bucket] == size), 0
        while len(open_):
            want = _slot(key[open_], attempt, n)
            clash = (np.bincount(want, minlength=n)[want] > 1) | ~free[want]
            settled = np.bincount(bucket[open_], weights=clash, minlength=len(sizes))[bucket[open_]] == 0
            if not settled.any():
                # Too many ask at once, perhaps: let one bucket choose alone.
                alone = bucket[open_] == bucket[open_[attempt % len(open_)]]
                settled = alone & (len(np.unique(want[alone])) == size) & free[want[alone]].all()
            done = open_[settled]
            slot[done], displacement[done] = want[settled], attempt
            free[want[settled]] = False
            open_, attempt = open_[~settled], attempt + 1
    single = np.flatnonzero(slot < 0)
    slot[single] = np.flatnonzero(free)
    displacement[single] = -slot[single] - 1
    return displacement, slot


def _build_shard(known: pa.Table) -> pa.Table:
    displacement, slot = place(known["bucket"].to_numpy(), known["key"].to_numpy())
    size = np.full(len(slot), len(slot), np.int64)
    return pa.table({
        "shard": known["shard"], "bucket": known["bucket"], "displacement": displacement, "shard_size": size, "slot": slot,
        "digest": known["digest"], "keep_id": known["keep_id"], "keep_row": known["keep_row"], "group_size": known["group_size"],
    })


def _addressed(df: DataFrame, shards: int) -> DataFrame:
    """Columns key, shard and bucket, all taken from the digest."""
    key = F.xxhash64("digest")
    return df.withColumns({
        "key": key,
        "shard": F.pmod(F.xxhash64("digest", F.lit(1)), F.lit(shards)).cast("int"),
        "bucket": F.pmod(F.xxhash64("digest", F.lit(2)), F.lit(KEYS_PER_SHARD // KEYS_PER_BUCKET)),
    })


def build_index(known: DataFrame) -> DigestIndex:
    """Index distinct digests as ``groups()`` gives them, a bounded shard per task."""
    shards = shard_count(known.count(), KEYS_PER_SHARD)
    placed = saved(_addressed(known, shards).groupBy("shard").applyInArrow(_build_shard, PLACED))
    displacements = placed.select("shard", "bucket", "displacement", "shard_size").distinct()
    return DigestIndex(displacements, placed.select("shard", "slot", F.col("digest").alias("held"), "keep_id", "keep_row", "group_size"), shards)


def save_index(index: DigestIndex, path: str) -> None:
    """Keep an index for later deliveries in the new folder ``path``."""
    index.displacements.write.parquet(f"{path}/displacements")
    index.slots.write.parquet(f"{path}/slots")
    index.slots.sparkSession.createDataFrame([(index.shards,)], "shards int").write.parquet(f"{path}/shards")


def load_index(spark: SparkSession, path: str) -> DigestIndex:
    """A saved index.  Its row locators belong to an earlier table, so no row at hand is the one that stays."""
    displacements, slots, shards = (spark.read.parquet(f"{path}/{part}") for part in ("displacements", "slots", "shards"))
    return DigestIndex(displacements, slots.withColumn("keep_row", F.lit(-1).cast("long")), shards.first()["shards"])


def look_up(rows: DataFrame, index: DigestIndex) -> DataFrame:
    """Add what the index knows of each row's digest; null where the slot holds another one."""
    slot = F.when(F.col("displacement") < 0, -F.col("displacement") - 1).otherwise(F.pmod(F.xxhash64("key", "displacement"), F.col("shard_size")))
    found = (
        _addressed(rows, index.shards)
        .join(index.displacements, ["shard", "bucket"], "left")
        .withColumn("slot", slot)
        .join(index.slots, ["shard", "slot"], "left")
    )
    same = F.coalesce(F.col("held") == F.col("digest"), F.lit(False))
    return found.select(*rows.columns, *(F.when(same, F.col(c)).alias(c) for c in ("keep_id", "keep_row", "group_size")))


def match_copies(rows: DataFrame, index: DigestIndex) -> DataFrame:
    """Every row of ``digests()`` with the row that stays for its text.

    Returns doc_id, keep_id, group_size, kept, digest and carried columns.  Each input row gives
    one output row; of fully equal rows one is kept.  Null and empty texts
    are copies of each other.  An empty table gives an empty result.
    """
    looked = look_up(rows, index)
    new = looked.where(F.col("keep_row").isNull()).select(*rows.columns)
    both = looked.where(F.col("keep_row").isNotNull()).unionByName(new.join(groups(new), "digest"))
    return both.withColumn("kept", F.col("keep_row") == F.col("row")).drop("keep_row", "row", "n_chars")


def exact_duplicates(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Copies within one table: the digests it holds more than once are the known ones."""
    rows = digests(docs, carry)
    return match_copies(rows, build_index(saved(groups(rows).where("group_size > 1"))))
