"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents become token ids, the long ones cut into full sequences.  The
pieces are dealt at random into large shards.  Within a shard best fit places
them, and a local search then exchanges pieces between underfull sequences,
one for one, two for one, or by a plain move.  Each step raises the sum of
squared fills, so the emptier sequence drains until it vanishes.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tabular_insights.llm.common import saved, shard_count, whole_text

SEQUENCE_TOKENS = 4096
END_ID = 1
PIECES_PER_SHARD = 50_000
#: Name of the passing column that deals pieces to shards.
PLACE = "_packing_shard"
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 1_200_000


class WordTokenizer:
    """Ids of a text from the remembered ids of its words.

    Holds for vocabularies that drop white space and never join characters
    across it: the ids of a text are then those of its words in order.
    """

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.known: dict[str, bytes] = {}

    def ids(self, text: str) -> bytes:
        """Little-endian 32-bit ids, without special tokens."""
        words = text.replace("\n", " ").replace("\r", " ").replace("\t", " ").split(" ")
        new = list(set(words).difference(self.known))
        if new:
            if len(self.known) > REMEMBERED_WORDS:
                self.known, new = {}, list(set(words))
            for word, got in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                self.known[word] = array("I", got.ids).tobytes()
        return b"".join(map(self.known.__getitem__, words))


_LOADED: dict[str, WordTokenizer] = {}


def _tokenizer(path: str) -> WordTokenizer:
    """One per worker process, so that its memory of words lasts from task to task."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    if path not in _LOADED:
        _LOADED[path] = WordTokenizer(path)
    return _LOADED[path]


def token_pieces(docs: DataFrame, vocabulary: str, most: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """``doc_id, piece, start, length, ids`` (32-bit little-endian) of every document.

    A document is its ids followed by ``end_id``; a null text is an empty
    one.  Only documents of more than ``most`` ids are cut.  ``vocabulary``
    is the path of a tokenizer file that all workers can open.
    """
    ending = np.array([end_id], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                out = []
                for doc_id, text in zip(rows["doc_id"].to_pylist(), rows["text"].to_pylist()):
                    ids = tokenizer.ids(text) + ending
                    out += [(doc_id, n, n * most, len(part) // 4, part) for n, i in enumerate(range(0, len(ids), 4 * most)) if (part := ids[i : i + 4 * most])]
                doc, piece, start, length, part = zip(*out)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, pa.int64()), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(part, pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), whole_text().alias("text"))
    return rows.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids binary")


class _Stock:
    """Pieces by length, with the largest length up to a limit found by bit operations."""

    def __init__(self) -> None:
        self.by_length: dict[int, list[int]] = {}
        self.mask = 0

    def add(self, length: int, item: int) -> None:
        self.by_length.setdefault(length, []).append(item)
        self.mask |= 1 << length

    def take(self, length: int) -> int:
        items = self.by_length[length]
        item = items.pop()
        if not items:
            del self.by_length[length]
            self.mask &= ~(1 << length)
        return item

    def upto(self, limit: int) -> int:
        """Largest length present that is at most ``limit``; 0 if none."""
        return max(0, (self.mask & ((1 << (limit + 1)) - 1)).bit_length() - 1) if limit > 0 else 0

    def atleast(self, limit: int) -> int:
        """Smallest length present that is at least ``limit``; 0 if none."""
        high = self.mask >> limit
        return limit + (high & -high).bit_length() - 1 if high else 0


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Longest first, each piece into the fullest sequence that still takes it."""
    bins: list[list[int]] = []
    room = _Stock()
    for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        free = room.atleast(lengths[i])
        if free:
            at = room.take(free)
            bins[at].append(i)
        else:
            at, free = len(bins), capacity
            bins.append([i])
        if free > lengths[i]:
            room.add(free - lengths[i], at)
    return bins


def drain(bins: list[list[int]], lengths: list[int], capacity: int) -> list[list[int]]:
    """Local search: fill the fuller of the underfull sequences from the emptier ones.

    A step brings one or two pieces of emptier sequences into a fuller one,
    for nothing or for one shorter piece; it is taken only if the sum of
    squared fills rises, so the search ends.
    """
    fill = [sum(lengths[i] for i in b) for b in bins]
    order = sorted((n for n, f in enumerate(fill) if f < capacity), key=lambda n: -fill[n])
    held = {n: set(bins[n]) for n in order}
    home = {i: n for n in order for i in bins[n]}
    stock = _Stock()
    for n in order:
        for i in bins[n]:
            stock.add(lengths[i], i)

    def offer(free: int, out: int) -> list[int]:
        """Lengths, one or two, that fill the room best when ``out`` leaves."""
        one = stock.upto(free + out)
        half = stock.upto((free + out) // 2)
        two = stock.upto(free + out - half) if half else 0
        if two == half and half and len(stock.by_length[half]) < 2:
            two = stock.upto(half - 1)
        return [half, two] if two and half + two > one else [one] * (one > 0)

    for n in order:
        for i in held[n]:
            stock.by_length[lengths[i]].remove(i)
            if not stock.by_length[lengths[i]]:
                stock.by_length.pop(lengths[i])
                stock.mask &= ~(1 << lengths[i])
        while fill[n] < capacity and held[n]:
            free, best = capacity - fill[n], (0, None, [])
            for out in {0, *(lengths[i] for i in held[n])}:
                got = offer(free, out)
                best = max(best, (sum(got) - out, out, got), key=lambda x: x[0])
            gain, out, got = best
            if gain <= 0:
                break
            taken = [stock.take(length) for length in got]
            leaves = next((i for i in held[n] if out and lengths[i] == out), None)
            before = {m: fill[m] for m in {n, *(home[i] for i in taken)}}
            after = dict(before)
            for i in taken:
                after[home[i]] -= lengths[i]
            if leaves is not None:
                after[home[taken[0]]] += out
            after[n] += gain
            if sum(f * f for f in after.values()) <= sum(f * f for f in before.values()) or max(after.values()) > capacity:
                for i in taken:
                    stock.add(lengths[i], i)
                break
            source = home[taken[0]]
            for i in taken:
                held[home[i]].discard(i)
                held[n].add(i)
                home[i] = n
            if leaves is not None:
                held[n].discard(leaves)
                held[source].add(leaves)
                home[leaves] = source
                stock.add(out, leaves)
            for m, f in after.items():
                fill[m] = f
    return [b for n, b in enumerate([sorted(held[n]) if n in held else bins[n] for n in range(len(bins))]) if b]


def pack(pieces: DataFrame, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of ``length`` 1 to ``most``.

    Other columns pass through unchanged, whatever their names.  A sequence
    is filled without gaps from offset 0; an empty table gives no sequence.
    """
    pieces = saved(pieces)
    shards = shard_count(pieces.count(), PIECES_PER_SHARD)
    schema = T.StructType([*pieces.schema.fields, T.StructField("sequence_id", T.LongType()), T.StructField("offset", T.LongType())])

    def place(key: tuple, table: pa.Table) -> pa.Table:
        lengths = table["length"].to_pylist()
        sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for n, items in enumerate(drain(best_fit(lengths, most), lengths, most)):
            at = np.cumsum([0, *(lengths[i] for i in items)])
            sequence[items], offset[items] = (key[0].as_py() << 32) + n, at[:-1]
        return table.drop_columns([PLACE]).append_column("sequence_id", pa.array(sequence)).append_column("offset", pa.array(offset))

    dealt = pieces.withColumn(PLACE, F.pmod(F.xxhash64("doc_id", "piece", "length"), F.lit(shards)))
    return dealt.groupBy(PLACE).applyInArrow(place, schema)
