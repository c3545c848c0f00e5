"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on ordinary and one on toxic text.
A short window of a toxic document is shorter under the toxic dictionary; how
much shorter, over all windows of a text, decides its score.  Toxic documents
are mostly ordinary prose, so their dictionary holds the ordinary one as well
and adds the strings that toxic pieces hold far more often: windows without
such strings compress alike under both.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabular_insights.llm.common import saved, whole_text

#: Bytes of a window and of the part it shares with the next one.
WINDOW, OVERLAP = 48, 16
#: Characters of a training piece, and pieces drawn of each class, about.
PIECE, PIECES = 4_000, 4_000
#: Bytes of the dictionaries for ordinary text and for the strings peculiar to toxic text.
ORDINARY_BYTES, TOXIC_BYTES = 112_640, 16_384
#: A string of so many bytes is peculiar to toxic text if its surplus there reaches so many standard deviations.
STRING, SURPLUS = 8, 5.0
#: Bytes saved in one window, from which on windows are counted.
SAVINGS = (2, 3, 4, 5, 6)
#: Score of every text where the labelled ones are all of one class, as log odds.
CERTAIN = 20.0
#: Steps in which the score that separates the classes is sought.
STEPS = 1_000


class ToxicityModel(NamedTuple):
    """Two dictionaries and the weights that turn window savings into a score."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...]
    bias: float


def normalised(texts: pa.Array) -> pa.Array:
    """Lower case, white space as one space, a space at both ends; null as an empty text."""
    plain = pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"\s+", " ")
    return pc.binary_join_element_wise("", pc.utf8_trim(plain, " "), "", " ")


def _strings(text: np.ndarray) -> np.ndarray:
    """The distinct strings of STRING bytes in a text, as numbers."""
    found = np.zeros(max(len(text) - STRING + 1, 0), np.uint64)
    for k in range(STRING):
        found = (found << np.uint64(8)) | text[k : k + len(found)]
    return found


def _frequencies(pieces: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Strings and the number of pieces that hold each."""
    return np.unique(np.concatenate([np.zeros(0, np.uint64), *(np.unique(_strings(p)) for p in pieces)]), return_counts=True)


def peculiar(toxic: list[np.ndarray], ordinary: list[np.ndarray]) -> list[bytes]:
    """Stretches of toxic pieces made of strings that ordinary pieces lack or hold far less often."""
    strings, there = _frequencies(toxic)
    others, counts = _frequencies(ordinary)
    at = np.minimum(np.searchsorted(others, strings), max(len(others) - 1, 0))
    elsewhere = np.where(others[at] == strings, counts[at], 0) if len(others) else np.zeros(len(strings))
    expected = (there + elsewhere) * len(toxic) / max(len(toxic) + len(ordinary), 1)
    strings = strings[there - expected >= SURPLUS * np.sqrt(expected)]
    found = []
    for piece in toxic:
        inside = np.concatenate([[False], np.isin(_strings(piece), strings), [False]])
        edges = np.flatnonzero(np.diff(inside))
        found += sorted({piece[a : b + STRING - 1].tobytes() for a, b in zip(edges[::2], edges[1::2])})
    return found


def dictionary(samples: list[bytes], size: int) -> bytes:
    """A trained dictionary; where zstandard finds too little to train on, the samples themselves."""
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(dict.fromkeys(samples))[:size]


def train_dictionaries(toxic: list[bytes], ordinary: list[bytes]) -> tuple[bytes, bytes]:
    """Dictionaries of equal length for ordinary and for toxic text."""
    plain = dictionary([p[i : i + 256] for p in ordinary for i in range(0, len(p), 256)], ORDINARY_BYTES)
    own = dictionary(peculiar([np.frombuffer(p, np.uint8) for p in toxic], [np.frombuffer(p, np.uint8) for p in ordinary]), TOXIC_BYTES)
    # What both share lies equally far from the text, so that it costs the same in both.
    return plain + bytes(len(own)), plain + own


def compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Windows are too short for coded literals: a length is literals plus matches."""
    parameters = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY, min_match=4, window_log=18, chain_log=17, hash_log=17, search_log=8,
        write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    if len(content) < 8:
        return zstandard.ZstdCompressor(compression_params=parameters)
    held = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    held.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(compression_params=parameters, dict_data=held)


def savings(text: bytes, ordinary: zstandard.ZstdCompressor, toxic: zstandard.ZstdCompressor) -> np.ndarray:
    """Bytes that the toxic dictionary saves against the ordinary one, window by window."""
    starts = np.arange(0, max(1, len(text) - OVERLAP), WINDOW - OVERLAP, dtype=np.uint64)
    places = np.stack([starts, np.minimum(WINDOW, len(text) - starts)], axis=1).astype(np.uint64)
    saved_bytes = []
    for at in range(0, len(places), 100_000):
        windows = zstandard.BufferWithSegments(text, places[at : at + 100_000].tobytes())
        plain, own = (np.fromiter(map(len, c.multi_compress_to_buffer(windows)), np.int64, len(windows)) for c in (ordinary, toxic))
        saved_bytes.append(plain - own)
    return np.concatenate(saved_bytes)


def evidence(saving: np.ndarray) -> list[float]:
    """What a text's window savings say: shares and scaled counts of windows above each of SAVINGS."""
    n = len(saving)
    hits = [int((saving >= least).sum()) for least in SAVINGS]
    return [*(h / n for h in hits), *(h / math.sqrt(n) for h in hits), float(saving.mean()), float(saving.clip(0, 12).max()), math.log(n)]


def _drawn_pieces(labelled: DataFrame) -> DataFrame:
    """Distinct pieces of labelled texts, about PIECES of each class: toxic, piece."""
    sizes = labelled.groupBy("toxic").agg(F.sum(F.ceil(F.length("text") / PIECE)).alias("n")).collect()
    share = F.coalesce(*(F.when(F.col("toxic") == r["toxic"], F.lit(PIECES / max(r["n"], 1))) for r in sizes), F.lit(0.0))
    pieces = labelled.select("toxic", F.explode(F.regexp_extract_all("text", F.lit(f"(?s).{{1,{PIECE}}}"), 0)).alias("piece"))
    return pieces.where(F.pmod(F.xxhash64("piece"), F.lit(1 << 40)) / (1 << 40) < share).distinct()


def _train(pieces: pa.Table) -> pa.Table:
    toxic, ordinary = ([t.encode() for t in normalised(pieces.filter(pc.equal(pieces["toxic"], k))["piece"].combine_chunks()).to_pylist()] for k in (1, 0))
    plain, own = train_dictionaries(toxic, ordinary)
    return pa.table({"ordinary": [plain], "toxic": [own]})


def _evidence(docs: DataFrame, dictionaries: tuple[bytes, bytes], keep: Sequence[str]) -> DataFrame:
    """``keep`` columns and the ``evidence`` of every text."""
    shared = docs.sparkSession.sparkContext.broadcast(dictionaries)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair = tuple(map(compressor, shared.value))
        for batch in batches:
            found = [evidence(savings(text.as_py().encode(), *pair)) for text in normalised(batch["text"])]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in keep), pa.array(found, pa.list_(pa.float64()))], names=[*keep, "evidence"])

    fields = [docs.schema[c] for c in keep]
    return docs.select(*keep, whole_text().alias("text")).mapInArrow(weigh, T.StructType([*fields, T.StructField("evidence", T.ArrayType(T.DoubleType()))]))


def _separating(scored: DataFrame) -> float:
    """Log odds from which on calling a text toxic gives the best F1 over all labelled texts."""
    step = F.floor(F.col("p") * STEPS).alias("step")
    rows = scored.groupBy(step).agg(F.sum("toxic").alias("toxic"), F.count(F.lit(1)).alias("n")).collect()
    rows.sort(key=lambda r: -r["step"])
    total, hits, called, best = sum(r["toxic"] for r in rows), 0, 0, (-1.0, 0)
    for r in rows:
        hits, called = hits + r["toxic"], called + r["n"]
        best = max(best, (2 * hits / (called + total), r["step"]))
    p = min(max(best[1], 0.5), STEPS - 0.5) / STEPS
    return math.log(p / (1 - p))


def fit(labelled: DataFrame) -> ToxicityModel:
    """Fit on ``text`` and ``toxic`` (0 or 1); rows without a label teach nothing.

    Texts are split by content.  A bounded draw of pieces from two thirds of
    them trains the dictionaries; all texts of the last third, which the
    dictionaries never saw, set the weights and the separating score; if
    they are all of one class, all texts do.  With labels of one class only,
    every text gets that class; without labels, none is toxic.
    """
    rows = labelled.where("toxic in (0, 1)").select(F.col("toxic").cast("int").alias("toxic"), whole_text().alias("text"))
    judges = F.pmod(F.xxhash64("text"), F.lit(3)) == 0
    trained = _drawn_pieces(rows.where(~judges)).groupBy().applyInArrow(_train, "ordinary binary, toxic binary").collect()
    dictionaries = (bytes(trained[0]["ordinary"]), bytes(trained[0]["toxic"])) if trained else (b"", b"")
    judged = saved(_evidence(rows.where(judges), dictionaries, ["toxic"]))
    if judged.select("toxic").distinct().count() < 2:
        judged = saved(_evidence(rows, dictionaries, ["toxic"]))
    classes = {r["toxic"] for r in judged.select("toxic").distinct().collect()}
    if len(classes) < 2:
        return ToxicityModel(b"", b"", (), CERTAIN if classes == {1} else -CERTAIN)
    points = judged.select("toxic", array_to_vector("evidence").alias("features"), F.col("toxic").cast("double").alias("label"))
    logistic = LogisticRegression(regParam=1e-3, maxIter=100).fit(points)
    threshold = _separating(logistic.transform(points).select("toxic", vector_to_array("probability")[1].alias("p")))
    return ToxicityModel(*dictionaries, tuple(map(float, logistic.coefficients)), float(logistic.intercept) - threshold)


def toxicity(docs: DataFrame, model: ToxicityModel, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """``keep`` columns, ``score`` (0 to 1) and ``predicted`` (1 from a score of 0.5 on) of every whole text.

    Null texts count as empty.  An empty text is one window that saves nothing,
    and is scored like any other.  Repeated rows are scored alike.
    """
    found = _evidence(docs, (model.ordinary, model.toxic), keep)
    odds = F.lit(model.bias)
    for i, weight in enumerate(model.weights):
        odds = odds + F.col("evidence")[i] * weight
    scored = found.select(*keep, (1 / (1 + F.exp(-odds))).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
