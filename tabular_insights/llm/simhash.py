"""Near duplicates by SimHash fingerprints and BK-trees.

A fingerprint sums up the shingles of a text in 64 bits; near copies differ
in a few.  Fingerprints at most ``RADIUS`` = 3 bits apart agree on at least
two of five bit blocks, so each pair meets in one of ten tables keyed by two
blocks.  Every key holds a BK-tree, whose children hang on their Hamming
distance to the parent, and a search follows only edges within the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabular_insights.llm.common import saved, shard_count, whole_text
from tabular_insights.llm.components import components

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
#: (first bit, bits) of the five blocks; a shared pair of blocks is a key.
BLOCKS = ((0, 13), (13, 13), (26, 13), (39, 13), (52, 12))
ROWS_PER_SHARD = 100_000
#: Fingerprints of one key per tree; a larger key is compared tree by tree.
TREE_ROWS = 20_000
#: (query, node) pairs followed at once.
FRONTIER = 2_000_000


def fingerprint(text: str) -> int:
    """Bit i is 1 if it is set in over half of the shingle hashes; 0 without words."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(SHINGLE_WORDS)))) if len(words) >= SHINGLE_WORDS else [b" ".join(words)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), ">u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 100_000):
        ones += np.unpackbits(hashes[at : at + 100_000].view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big", signed=True)


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = pa.array([fingerprint(t) for t in batch["text"].to_pylist()], pa.int64())
        kept = batch.drop_columns(["text"])
        yield pa.RecordBatch.from_arrays([*kept.columns, found], names=[*kept.schema.names, "fingerprint"])


def fingerprints(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, fingerprint`` (64 bits as a signed long) of every row's whole text, after ``carry`` columns."""
    rows = docs.select(*carry, F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return rows.mapInArrow(_fingerprint_batches, T.StructType([*rows.drop("text").schema.fields, T.StructField("fingerprint", T.LongType())]))


class BKForest:
    """One BK-tree per key over distinct (key, value) rows, held in arrays."""

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values.astype(np.uint64)
        self.child = np.full((len(keys), 65), -1, np.int32)
        self.root_keys, first, group = np.unique(keys, return_index=True, return_inverse=True)
        self.roots = first
        parent = first[group]
        rest = np.flatnonzero(parent != np.arange(len(keys)))
        parent = parent[rest]
        while len(rest):
            # All waiting rows go one level down: the first at each edge becomes its node.
            distance = np.bitwise_count(self.values[rest] ^ self.values[parent])
            _, first, edge = np.unique(parent * 65 + distance, return_index=True, return_inverse=True)
            self.child[parent[first], distance[first]] = rest[first]
            parent = rest[first][edge]
            below = parent != rest
            rest, parent = rest[below], parent[below]

    def near(self, keys: np.ndarray, values: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query, node) positions at most RADIUS bits apart, in bounded pieces."""
        at = np.searchsorted(self.root_keys, keys)
        at[at == len(self.root_keys)] = 0
        query = np.flatnonzero(self.root_keys[at] == keys)
        waiting = [(query, self.roots[at[query]])]
        values = values.astype(np.uint64)
        while waiting:
            query, node = waiting.pop()
            if len(query) > FRONTIER // 7:
                half = len(query) // 2
                waiting += [(query[:half], node[:half]), (query[half:], node[half:])]
                continue
            distance = np.bitwise_count(values[query] ^ self.values[node]).astype(np.int64)
            hit = distance <= RADIUS
            yield query[hit], node[hit]
            edges = distance[:, None] + np.arange(-RADIUS, RADIUS + 1)
            below = np.where((edges >= 0) & (edges <= 64), self.child[node[:, None], edges.clip(0, 64)], -1)
            who, which = np.nonzero(below >= 0)
            if len(who):
                waiting.append((query[who], below[who, which].astype(np.int64)))


def _roots(n: int, a: np.ndarray, b: np.ndarray, label: np.ndarray) -> np.ndarray:
    """Merge the labels of linked rows; each row's label is the least row it reaches."""
    while True:
        low = np.minimum(label[a], label[b])
        if (label[a] == label[b]).all():
            return label
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label = label[label]


def _link_shard(pdf: pd.DataFrame) -> pd.DataFrame:
    """Links a > b that join what is near within the shard: a star per group, not all pairs."""
    values, where = np.unique(pdf["fingerprint"].to_numpy(), return_inverse=True)
    keys = pdf["place"].to_numpy()
    forest, label = BKForest(keys, pdf["fingerprint"].to_numpy()), np.arange(len(values))
    for query, node in forest.near(keys, pdf["fingerprint"].to_numpy()):
        other = query > node
        if other.any():
            label = _roots(len(values), where[query[other]], where[node[other]], label)
    linked = label != np.arange(len(values))
    return pd.DataFrame({"a": values[linked], "b": values[label[linked]]})


def _placed(distinct: DataFrame) -> DataFrame:
    """A row for each of the ten keys of a fingerprint, with the shard it is compared in."""
    def block(i: int):
        start, bits = BLOCKS[i]
        return F.shiftrightunsigned("fingerprint", start).bitwiseAND(F.lit((1 << bits) - 1))

    keys = [F.shiftleft(F.shiftleft(block(i), 13).bitwiseOR(block(j)), 4).bitwiseOR(F.lit(n)) for n, (i, j) in enumerate(combinations(range(5), 2))]
    rows = distinct.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
    crowded = rows.groupBy("key").count().where(F.col("count") > TREE_ROWS).select("key", F.ceil(F.col("count") / TREE_ROWS).cast("int").alias("trees"))
    # A crowded key is dealt over several trees; each pair of them meets in one group.
    own = F.pmod(F.xxhash64("fingerprint"), F.col("trees")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("trees") - 1), lambda t: F.xxhash64(F.col("key"), F.least(t, own), F.greatest(t, own)))
    return rows.join(crowded, "key", "left").select("fingerprint", F.explode(F.when(F.col("trees").isNull(), F.array("key")).otherwise(pairs)).alias("place"))


def near_links(prints: DataFrame) -> DataFrame:
    """Links ``a > b`` whose components are those of all pairs within the radius."""
    distinct = saved(prints.select("fingerprint").distinct())
    shards = shard_count(len(list(combinations(BLOCKS, 2))) * distinct.count(), ROWS_PER_SHARD)
    rows = _placed(distinct).withColumn("shard", F.pmod(F.xxhash64("place"), F.lit(shards)))
    return rows.groupBy("shard").applyInPandas(_link_shard, "a long, b long")


def near_duplicates(docs: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """``doc_id, fingerprint, component_id, root`` of every document, and ``carry`` columns.

    component_id is the smallest doc_id reachable over links of at most
    ``RADIUS`` bits, the document's own included; root is the least
    fingerprint there.  Null and empty texts have fingerprint zero and are
    linked like any other.  Each input row gives one output row; a group
    without any id has a null component_id, but still its own root.
    """
    prints = saved(fingerprints(docs, carry))
    roots = components(near_links(prints))
    least = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("low"))
    rooted = least.join(roots, least["fingerprint"] == roots["node"], "left").select("fingerprint", "low", F.coalesce("root", "fingerprint").alias("root"))
    named = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    return prints.join(rooted.join(named, "root").select("fingerprint", "component_id", "root"), "fingerprint").select(*carry, "doc_id", "fingerprint", "component_id", "root")
