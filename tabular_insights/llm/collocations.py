"""Phrase collocations by Toivonen's sampling method.

A phrase can only be frequent if the phrases within it are.  A sample of the
documents proposes phrases, and all words are proposed.  One pass over all
documents then counts every phrase whose inner phrases are proposed: those are
the proposed phrases and their negative border.  A frequent phrase of the border was missed by the
sample, so longer phrases may have been too; further passes count what such
phrases open up, until none is left.  All counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabular_insights.llm.common import saved, whole_text

LONGEST = 3
LEAST_COUNT = 10
#: One document in so many is sampled; a phrase found PROPOSED times there is proposed.
SAMPLE, PROPOSED = 8, 2
#: Bits of a phrase set for each proposed phrase, and at most.  A fuller set only makes more phrases count.
BITS, MOST_BITS = 32, 1 << 28
#: Bits of a set that one task puts together.
SEGMENT = 1 << 20
#: Parts in which the phrases of one language are ranked before all that remain are.
RANKED_PARTS = 64
#: Bytes of text whose phrases are counted at once.
SLICE_BYTES = 4 << 20

COUNTED = "lang string, phrase string, words int, n long, known boolean"


def _hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _longer(phrase: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Hashes of phrases one word longer."""
    h = (phrase ^ (word >> np.uint64(7))) * np.uint64(0x9E3779B97F4A7C15) + word
    return h ^ (h >> np.uint64(31))


class PhraseSet:
    """Phrases by one bit each: a phrase put in is always found, others seldom."""

    def __init__(self, bits: np.ndarray):
        self.bits, self.mask = bits, np.uint64(len(bits) * 8 - 1)

    def has(self, hashes: np.ndarray) -> np.ndarray:
        at = hashes & self.mask
        return (self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


#: Lower case for A to Z alone; what parts words; what no phrase passes.
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
BETWEEN, ENDS = b" \t", b".,;:!?\n\x0b\x0c\r"
KINDS = np.array([2 if bytes([c]) in ENDS else bytes([c]) in BETWEEN for c in range(256)], np.uint8)


def _words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words, and whether a phrase may pass from each to the next one."""
    whole = pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), "\n")[0]
    text = whole.as_buffer().to_pybytes().translate(LOWER)
    kinds = KINDS[np.frombuffer(text, np.uint8)]
    edges = np.flatnonzero(np.diff(kinds == 0, prepend=False, append=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    letters = text.translate(None, BETWEEN + ENDS)
    words = pa.StringArray.from_buffers(len(lengths), pa.py_buffer(offsets), pa.py_buffer(letters))
    piece = np.cumsum(kinds == 2, dtype=np.int32)[starts]
    return words.dictionary_encode(), piece[:-1] == piece[1:]


def _count(lang: str, texts: pa.Array, longest: int, now: PhraseSet | None, before: PhraseSet | None) -> Iterator[pa.RecordBatch]:
    """Counts of the phrases whose inner phrases ``now`` holds and ``before`` did not.

    Without ``now`` every phrase counts.  The empty phrase stands for all words.
    """
    words, joined = _words(texts)
    ids, words = words.indices.to_numpy().astype(np.int64), words.dictionary
    single = _hashes([w.encode() for w in words.to_pylist()])

    def rows(phrases: pa.Array, length: int, n: np.ndarray, known: np.ndarray) -> pa.RecordBatch:
        size = len(phrases)
        return pa.RecordBatch.from_arrays(
            [pa.repeat(lang, size), phrases, pa.repeat(pa.scalar(length, pa.int32()), size), pa.array(n, pa.int64()), pa.array(known)],
            names=["lang", "phrase", "words", "n", "known"],
        )

    # ``number`` tells which phrase starts at each place, -1 for none; words are all proposed.
    number, phrases, hashes = ids, words, _longer(_hashes([lang.encode()]), single)
    admits, admitted = np.ones(len(words), bool), np.full(len(words), before is not None)
    if before is None:
        yield rows(pa.array([""]), 0, np.array([len(ids)]), np.array([True]))
        yield rows(words, 1, np.bincount(ids, minlength=len(words)), admits)
    for length in range(2, longest + 1):
        # A phrase starts where two phrases that are one word shorter follow each other.
        at = np.flatnonzero(joined & (number[:-1] >= 0) & (number[1:] >= 0))
        at = at[admits[number[at]] & admits[number[at + 1]]]
        code = number[at] * len(words) + ids[at + length - 1]
        _, place, index, n = np.unique(code, return_index=True, return_inverse=True, return_counts=True)
        first, second, word = number[at[place]], number[at[place] + 1], ids[at[place] + length - 1]
        counted = admitted[first] & admitted[second]
        phrases = pc.binary_join_element_wise(phrases.take(pa.array(first)), words.take(pa.array(word)), " ")
        hashes = _longer(hashes[first], single[word])
        admits = np.ones(len(hashes), bool) if now is None else now.has(hashes)
        admitted = counted if before is None else counted & before.has(hashes)
        yield rows(phrases.filter(pa.array(~counted)), length, n[~counted], admits[~counted])
        number = np.full(len(ids), -1)
        number[at] = index


def _count_batches(batches: Iterable[pa.RecordBatch], longest: int, now: PhraseSet | None, before: PhraseSet | None) -> Iterator[pa.RecordBatch]:
    """Counts of all batches, taking about SLICE_BYTES of text at once, one language after the other."""
    for batch in batches:
        part = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // SLICE_BYTES
        edges = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            rows = batch.slice(a, b - a)
            for lang in pc.unique(rows["lang"]).to_pylist():
                yield from _count(lang, rows["text"].filter(pc.equal(rows["lang"], lang)), longest, now, before)
            pa.default_memory_pool().release_unused()


def _phrases(docs: DataFrame, longest: int, now: np.ndarray | None = None, before: np.ndarray | None = None) -> DataFrame:
    """Counts of phrases by language; see ``_count``."""
    shared = docs.sparkSession.sparkContext.broadcast((now, before))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _count_batches(batches, longest, *(None if bits is None else PhraseSet(bits) for bits in shared.value))

    return docs.mapInArrow(count, COUNTED).groupBy("lang", "phrase", "words", "known").agg(F.sum("n").alias("n"))


def _with_phrases(phrases: DataFrame, bits: np.ndarray) -> np.ndarray:
    """``bits`` with those of ``phrases`` (lang, phrase) set; tasks put segments of the set together."""
    mask, segment = np.uint64(len(bits) * 8 - 1), min(SEGMENT, len(bits) * 8)

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for lang, phrase in zip(batch["lang"].to_pylist(), batch["phrase"].to_pylist()):
                h = _hashes([lang.encode()])
                for word in phrase.split(" "):
                    h = _longer(h, _hashes([word.encode()]))
                found.append(int(h[0] & mask))
            at = np.array(found, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(at // segment), pa.array(at % segment)], names=["segment", "place"])

    def fill(rows: pa.Table) -> pa.Table:
        held = np.zeros(segment, np.uint8)
        held[rows["place"].to_numpy()] = 1
        return pa.table({"segment": rows["segment"][:1], "bits": [np.packbits(held, bitorder="little").tobytes()]})

    placed = phrases.select("lang", "phrase").mapInArrow(places, "segment long, place long").distinct()
    bits = bits.copy()
    for row in placed.groupBy("segment").applyInArrow(fill, "segment long, bits binary").toLocalIterator():
        start = row["segment"] * segment // 8
        bits[start : start + segment // 8] |= np.frombuffer(row["bits"], np.uint8)
    return bits


def frequent_phrases(docs: DataFrame) -> DataFrame:
    """``lang, phrase, words, n`` of all phrases of up to LONGEST words found LEAST_COUNT times in a language.

    The empty phrase (words 0) has the number of all words.
    """
    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), whole_text().alias("text"))
    sampled = rows.where(F.pmod(F.xxhash64("text", F.lit(1)), F.lit(SAMPLE)) == 0)
    proposed = saved(_phrases(sampled, LONGEST - 1).where((F.col("n") >= PROPOSED) & (F.col("words") > 1)))
    wanted = max(proposed.count() * BITS, 1 << 16)
    before, now = None, _with_phrases(proposed, np.zeros(min(1 << (wanted - 1).bit_length(), MOST_BITS) // 8, np.uint8))
    found = None
    while True:
        counted = saved(_phrases(rows, LONGEST, now, before).where((F.col("n") >= LEAST_COUNT) | (F.col("words") == 0)))
        found = counted if found is None else found.unionByName(counted)
        missed = counted.where(~F.col("known") & (F.col("words") < LONGEST))
        if missed.isEmpty():
            return found.drop("known")
        before, now = now, _with_phrases(missed, now)


def collocations(docs: DataFrame, top: int = 2_000, covered: int = 50) -> DataFrame:
    """The ``top`` phrases of each language whose words keep together most.

    A phrase of 2 to LONGEST words scores floor(1000000 a a / (l r)), where a
    is its count and l and r are those of its two parts, cut where that is
    lowest.  A phrase is left out if a longer one around it has at least
    ``covered`` percent of its count.  Returns lang, rank, phrase, a, l, r, n
    (words of the language) and score.  A null language is "und"; null texts
    count as empty; a table without frequent phrases gives an empty result.
    """
    counts = frequent_phrases(docs)
    phrases = counts.where("words >= 2").withColumn("word", F.split("phrase", " "))

    def part(start: Column | int, length: Column) -> Column:
        return F.array_join(F.slice("word", start, length), " ")

    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "word", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("first"), part(F.col("k") + 1, F.size("word") - F.col("k")).alias("rest"))
    for side, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Decimals of 38 digits hold the products exactly.
    score = F.expr("cast(a as decimal(16, 0)) * cast(a as decimal(16, 0)) * 1000000BD div (cast(l as decimal(19, 0)) * cast(r as decimal(19, 0)))")
    lowest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("words") - 1), lambda k: F.transform(F.sequence(F.lit(1), F.col("words") - k + 1), lambda i: part(i, k))))
    around = phrases.where("words > 2").select("lang", "n", F.explode(inner).alias("phrase")).groupBy("lang", "phrase").agg(F.max("n").alias("longer"))
    free = lowest.join(around, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (100 * F.col("longer") < covered * F.col("a")))

    # A language is first cut down in parts, so that the final ranking sees a bounded number of rows.
    best = free.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)))
    for group in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*group).orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
        best = best.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    best = best.join(counts.where("words = 0").select("lang", F.col("n")), "lang")
    return best.select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
