"""Remove passages that an earlier document already holds.

A byte goes if a string of ``LENGTH`` bytes that covers it also starts in a
document with a smaller id.  Such strings are the suffixes whose longest
previous factor in an earlier document has that length: in suffix order, the
earlier matches are the previous and next smaller positions.

A suffix array of the whole corpus would have to pass through one place, so
the corpus is first cut down to what can repeat.  Every string of ``LENGTH``
bytes is assigned to its least hashed ``GRAM``-byte part, its anchor; equal
strings have equal anchors.  Anchors seen once are dropped.  The strings of
the others are gathered by anchor, and each gathering gets a suffix array of
its own, which finds all matches of its strings.

What many documents share is reduced where it is found, before any shuffle:
of equal anchors or passages in a task only the earliest travels on.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabular_insights.llm.common import shard_count, whole_text

LENGTH = 50
GRAM = 20
#: Text bytes per part of the shuffles.
PART_BYTES = 4 << 20
#: Text bytes hashed at once; positions in it take at most 23 bits of a sort key.
CHUNK_BYTES = 1 << 20
LAST_ID = np.iinfo(np.int64).max

#: Anchors only say where to look, so 32 bits of the hashes of gram and row do; the part holds more bits of the gram.
ANCHOR = np.dtype([("gram", "<u4"), ("row", "<u4"), ("at", "<i4")])
#: Read as one number, a place sorts by row and then by position.
PLACE = np.dtype([("at", "<u4"), ("row", "<u4")])
ROW_BITS = 0xFFFFFFFF
SPAN = np.dtype([("row", "<i8"), ("start", "<i4"), ("end", "<i4")])
PASSAGE = np.dtype([("doc", "<i8"), ("row", "<i8"), ("start", "<i4"), ("size", "u1"), ("anchor", "u1")])
#: A string reaches at least this far beyond its anchor on one side.
REACH = (LENGTH - GRAM) // 2

BLOBS = "part int, place int, blob binary, text binary"


def _words8(data: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position as one big-endian number."""
    x = np.concatenate([data, np.zeros(8, np.uint8)]).astype(np.uint64)
    for step in (1, 2, 4):
        x = (x[:-step] << np.uint64(8 * step)) | x[step:]
    return x[: len(data)]


def anchors(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all ``LENGTH``-byte strings of documents laid end to end.

    Returns hash and position of each anchor and the first and last start of
    the strings assigned to it.  No string crosses the end of a document.
    """
    starts = np.concatenate([[0], ends[:-1]])
    valid = np.zeros(len(data) + 1, np.int32)
    long_ = ends - starts >= LENGTH
    np.add.at(valid, starts[long_], 1)
    np.add.at(valid, ends[long_] - LENGTH + 1, -1)
    begin = np.flatnonzero(np.cumsum(valid[:-1]))
    if not len(begin):
        return (np.zeros(0, np.int64),) * 4
    x = _words8(data)
    n = len(data) - GRAM + 1
    h = x[:n] * np.uint64(0x9E3779B97F4A7C15)
    for offset, odd in ((6, 0xC2B2AE3D27D4EB4F), (12, 0x165667B19E3779F9)):
        h = (h ^ (h >> np.uint64(29)) ^ x[offset : offset + n]) * np.uint64(odd)
    h ^= h >> np.uint64(32)
    low = (h & ~np.uint64((1 << 23) - 1)) | np.arange(n, dtype=np.uint64)
    reach = 1
    while 2 * reach <= LENGTH - GRAM + 1:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    rest = LENGTH - GRAM + 1 - reach
    if rest:
        low = np.minimum(low[:-rest], low[rest:])
    at = (low[begin] & np.uint64((1 << 23) - 1)).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], at[1:] != at[:-1]]))
    last = np.concatenate([first[1:], [len(at)]]) - 1
    return h[at[first]], at[first], begin[first], begin[last]


def _chunks(rows: list[tuple[int, int, bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(doc, row, ends, data) of some documents laid end to end; a longer one is a chunk of overlapping parts."""
    held, size = [], 0
    for doc, row, text in rows:
        if held and size + len(text) > CHUNK_BYTES:
            yield _laid(held)
            held, size = [], 0
        if len(text) <= 2 * CHUNK_BYTES - 64:
            held.append((doc, row, text, 0))
            size += len(text)
            continue
        for at in range(0, len(text) - LENGTH + 1, CHUNK_BYTES):
            yield _laid([(doc, row, text[at : at + CHUNK_BYTES + LENGTH - 1], at)])
    if held:
        yield _laid(held)


def _laid(held: list[tuple[int, int, bytes, int]]):
    doc, row, texts, shift = zip(*held)
    ends = np.cumsum([len(t) for t in texts])
    starts = np.concatenate([[0], ends[:-1]]) - np.array(shift)
    return np.array(doc), np.array(row), ends, starts, np.frombuffer(b"".join(texts), np.uint8)


def _by(keys: np.ndarray, records: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(key, records, their positions) for each key."""
    order = np.argsort(keys, kind="stable")
    found, first = np.unique(keys[order], return_index=True)
    for key, some in zip(found.tolist(), np.split(order, first[1:])):
        yield key, records[some], some


def _blobs(rows: list[tuple]) -> pa.RecordBatch:
    part, place, blob, text = zip(*rows) if rows else ((), (), (), ())
    kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip((part, place, blob, text), kinds)], names=["part", "place", "blob", "text"])


def _packed(records: np.ndarray) -> bytes:
    """Compressed field by field, for ids repeat and positions rise."""
    return zstandard.compress(b"".join(records[field].tobytes() for field in records.dtype.names), 1)


def _unpacked(blob: bytes, kind: np.dtype) -> np.ndarray:
    data, at = zstandard.decompress(blob), 0
    out = np.empty(len(data) // kind.itemsize, kind)
    for field in kind.names:
        out[field] = np.frombuffer(data, kind[field], len(out), at)
        at += out[field].nbytes
    return out


def _joined(column: pa.ChunkedArray, kind: np.dtype) -> np.ndarray:
    return np.concatenate([np.zeros(0, kind), *(_unpacked(blob, kind) for blob in column.to_pylist())])


def _to_places(records: np.ndarray, parts: int) -> list[tuple]:
    """Records sent to the part of their document; a part of the next step passes them on."""
    place = (records["row"].astype(np.int64) & ROW_BITS) % parts
    return [(key, key, _packed(some), None) for key, some, _ in _by(place, records)] if len(records) else []


def _find_anchors(parts: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(zip(*(batch[c].to_pylist() for c in ("doc", "row", "data"))))
            for _, row, ends, starts, data in _chunks(rows):
                gram, at, _, _ = anchors(data, ends)
                if not len(gram):
                    continue
                which = np.searchsorted(ends, at, "right")
                found = np.zeros(len(gram), ANCHOR)
                found["gram"], found["row"], found["at"] = gram // np.uint64(parts) & np.uint64(ROW_BITS), row[which] & ROW_BITS, at - starts[which]
                _, first, group, count = np.unique(gram, return_index=True, return_inverse=True, return_counts=True)
                again = found[count[group] > 1]
                seen = np.zeros(len(again), PLACE)
                seen["row"], seen["at"] = again["row"], again["at"]
                travel = found[first]
                out = [(key, None, _packed(some), None) for key, some, _ in _by((gram[first] % np.uint64(parts)).astype(np.int64), travel)]
                yield _blobs(out + _to_places(seen, parts))

    return run


def _repeated(parts: int):
    """Places of the anchors that occur more than once."""
    def run(table: pa.Table) -> pa.Table:
        here = table["place"].is_null()
        found = _joined(table.filter(here)["blob"], ANCHOR)
        _, group, count = np.unique(found["gram"], return_inverse=True, return_counts=True)
        again = found[count[group] > 1] if len(found) else found
        seen = np.zeros(len(again), PLACE)
        seen["row"], seen["at"] = again["row"], again["at"]
        passed = table.filter(table["place"].is_valid())
        return pa.concat_tables([passed, pa.Table.from_batches([_blobs(_to_places(seen, parts))])])

    return run


def _cut_passages(parts: int):
    """Bytes of all strings whose anchor is repeated, sent on by anchor."""
    def run(docs: pa.Table, places: pa.Table) -> pa.Table:
        seen = np.unique(_joined(places["blob"], PLACE).view("<u8"))
        out: list[tuple] = []
        wanted = set(np.unique(seen >> np.uint64(32)).tolist())
        rows = list({r[1]: r for r in zip(*(docs[c].to_pylist() for c in ("doc", "row", "data"))) if r[1] & ROW_BITS in wanted}.values())
        kept: dict[bytes, int] = {}
        passages: list[tuple[int, int, int, int, int, bytes]] = []
        for doc, row, ends, starts, data in _chunks(rows):
            gram, at, low, high = anchors(data, ends)
            which = np.searchsorted(ends, at, "right")
            place = np.zeros(len(at), PLACE)
            place["row"], place["at"] = row[which] & ROW_BITS, at - starts[which]
            hit = np.flatnonzero(np.isin(place.view("<u8"), seen))
            text, which = data.tobytes(), which[hit]
            columns = gram[hit] % np.uint64(parts), doc[which], row[which], low[hit] - starts[which], at[hit] - low[hit], low[hit], high[hit] + LENGTH
            for key, d, r, s, anchor, a, b in zip(*(c.tolist() for c in columns)):
                some = text[a:b]
                passages.append((key, d, r, s, anchor, some))
                if kept.get(some, LAST_ID) >= d:
                    kept[some] = d
        covered = [(r, s, s + len(t)) for _, d, r, s, _, t in passages if kept[t] < d]
        travel = [p for p in passages if kept[p[5]] == p[1]]
        if travel:
            meta = np.array([(d, r, s, len(t), anchor) for _, d, r, s, anchor, t in travel], PASSAGE)
            for key, some, positions in _by(np.array([p[0] for p in travel]), meta):
                out.append((key, None, _packed(some), zstandard.compress(b"".join(travel[i][5] for i in positions.tolist()), 1)))
        return pa.Table.from_batches([_blobs(out + _to_places(np.array(covered, SPAN), parts))])

    return run


def smaller_before(values: np.ndarray) -> np.ndarray:
    """For each position the last one before it that holds a smaller value, or -1.

    A position that points at a value too large goes on to where that one points.
    """
    before = np.arange(-1, len(values) - 1)
    far = np.arange(len(values))
    while len(far):
        far = far[before[far] >= 0]
        far = far[values[before[far]] >= values[far]]
        before[far] = before[before[far]]
    return before


def common_length(words: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Bytes that the suffixes at ``a`` and ``b`` share from their start, at most ``LENGTH``."""
    length, same = np.zeros(len(a), np.int64), np.ones(len(a), bool)
    powers = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)
    for offset in range(0, LENGTH, 8):
        apart = words[a + offset] ^ words[b + offset]
        length[same] += 8 - np.searchsorted(powers, apart[same], "right")
        same &= apart == 0
    return np.minimum(length, LENGTH)


def previous_factors(data: np.ndarray, doc: np.ndarray, begin: np.ndarray) -> np.ndarray:
    """Longest previous factor of each suffix at ``begin``: how much of its first ``LENGTH``
    bytes also starts a suffix of a smaller ``doc``.

    Prefix doubling puts the suffixes in order of 8, 16, 32 and then ``LENGTH``
    bytes.  Among the suffixes of smaller documents, those next to a suffix in
    that order share most with it: the previous and the next smaller position.
    """
    words = _words8(data)
    _, rank = np.unique(words, return_inverse=True)
    depth = 8
    while 2 * depth <= LENGTH:
        ahead = np.concatenate([rank[depth:], np.zeros(depth, rank.dtype)])
        _, rank = np.unique((rank.astype(np.uint64) << np.uint64(32)) | ahead.astype(np.uint64), return_inverse=True)
        depth *= 2
    key = (rank[begin].astype(np.uint64) << np.uint64(32)) | rank[begin + LENGTH - depth].astype(np.uint64)
    order = np.lexsort((doc, key))
    ordered, at = doc[order], begin[order]
    previous, following = smaller_before(ordered), len(order) - 1 - smaller_before(ordered[::-1])[::-1]
    longest = np.zeros(len(order), np.int64)
    for near, found in ((previous, previous >= 0), (following, following < len(order))):
        longest[found] = np.maximum(longest[found], common_length(words, at[found], at[near[found]]))
    factors = np.empty(len(order), np.int64)
    factors[order] = longest
    return factors


def _shared(meta: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Of the passages, which may hold a string of another document.

    Equal strings share their anchor and ``REACH`` bytes before or after it.
    """
    owner: dict[tuple[bool, bytes], int] = {}
    several: set[tuple[bool, bytes]] = set()
    keys = []
    for doc, at, text in zip(meta["doc"].tolist(), meta["anchor"].tolist(), texts):
        before = (False, text[at - REACH : at + GRAM]) if at >= REACH else None
        after = (True, text[at : at + GRAM + REACH]) if at + GRAM + REACH <= len(text) else None
        keys.append((before, after))
        for key in (before, after):
            if key and owner.setdefault(key, doc) != doc:
                several.add(key)
    return np.array([before in several or after in several for before, after in keys], bool)


def _later_spans(meta: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Spans of the passages' strings that a passage of an earlier document holds."""
    size = meta["size"].astype(np.int64)
    starts = np.cumsum(size) - size
    strings = size - LENGTH + 1
    which = np.repeat(np.arange(len(meta)), strings)
    within = np.arange(len(which)) - np.repeat(np.cumsum(strings) - strings, strings)
    hit = np.flatnonzero(previous_factors(np.frombuffer(b"".join(texts), np.uint8), meta["doc"][which], starts[which] + within) == LENGTH)
    if not len(hit):
        return np.zeros(0, SPAN)
    opens = np.concatenate([[True], (hit[1:] != hit[:-1] + 1) | (which[hit[1:]] != which[hit[:-1]])])
    a, b = hit[opens], hit[np.concatenate([opens[1:], [True]])]
    return _spans(meta[which[a]], within[a], within[b] + LENGTH)


def _spans(meta: np.ndarray, begin: np.ndarray | int, end: np.ndarray) -> np.ndarray:
    spans = np.zeros(len(meta), SPAN)
    spans["row"], spans["start"], spans["end"] = meta["row"], meta["start"] + begin, meta["start"] + end
    return spans


def _match_passages(parts: int):
    """Spans of the passages' bytes that an earlier document holds.

    Of equal passages only the earliest document's go into the suffix order.
    """
    def run(table: pa.Table) -> pa.Table:
        own = table.filter(table["place"].is_null())
        meta = _joined(own["blob"], PASSAGE)
        data = b"".join(map(zstandard.decompress, own["text"].to_pylist()))
        ends = np.cumsum(meta["size"].astype(np.int64))
        texts = [data[a:b] for a, b in zip((ends - meta["size"]).tolist(), ends.tolist())]
        first: dict[bytes, int] = {}
        for doc, text in zip(meta["doc"].tolist(), texts):
            if first.get(text, LAST_ID) >= doc:
                first[text] = doc
        copy = meta["doc"] > np.fromiter(map(first.__getitem__, texts), np.int64, len(texts))
        spans = [_spans(meta[copy], 0, meta["size"][copy])]
        left = np.flatnonzero(~copy)
        left = left[_shared(meta[left], [texts[i] for i in left.tolist()])]
        if len(left):
            spans.append(_later_spans(meta[left], [texts[i] for i in left.tolist()]))
        passed = table.filter(table["place"].is_valid())
        return pa.concat_tables([passed, pa.Table.from_batches([_blobs(_to_places(np.concatenate(spans), parts))])])

    return run


def _remove(docs: pa.Table, found: pa.Table) -> pa.Table:
    """Merge the spans of each document and cut them out."""
    spans = np.unique(_joined(found["blob"], SPAN))
    out = []
    for doc_id, row, data in zip(*(docs[c].to_pylist() for c in ("doc_id", "row", "data"))):
        a, b = np.searchsorted(spans["row"], [row, row], "left")[0], np.searchsorted(spans["row"], row, "right")
        merged: list[list[int]] = []
        for start, end in zip(spans["start"][a:b].tolist(), spans["end"][a:b].tolist()):
            if merged and start <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([start, end])
        edges = [0, *(x for span in merged for x in span), len(data)]
        kept = b"".join(data[i:j] for i, j in zip(edges[::2], edges[1::2]))
        out.append((doc_id, len(data), len(data) - len(kept), len(merged), hashlib.sha256(kept).hexdigest(), kept))
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
    return pa.table([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=names)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept`` of every document.

    Whole texts are taken as UTF-8 and matched as given, not as left after
    other removals.  Null texts are empty ones.  Documents of one id do not
    count as earlier than each other; one without an id is later than all.
    """
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(int(LAST_ID))).alias("doc"),
        F.xxhash64("doc_id", "text").alias("row"),
        whole_text().cast("binary").alias("data"),
    )
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = shard_count(total, PART_BYTES)
    texts = rows.withColumn("place", (F.col("row").bitwiseAND(F.lit(ROW_BITS)) % parts).cast("int"))
    places = rows.mapInArrow(_find_anchors(parts), BLOBS).groupBy("part").applyInArrow(_repeated(parts), BLOBS)
    passages = texts.groupBy("place").cogroup(places.groupBy("place")).applyInArrow(_cut_passages(parts), BLOBS)
    spans = passages.groupBy("part").applyInArrow(_match_passages(parts), BLOBS)
    return texts.groupBy("place").cogroup(spans.groupBy("place")).applyInArrow(_remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary")
