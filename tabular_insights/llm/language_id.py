"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
A word's probability is the sum over all ways to cut it into pieces, found by
a forward pass; a text's is the product over its words.  The probabilities
are fitted by expectation maximisation over word counts, one language per
task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Labelled documents of each language that a model is fitted on, about; rarer languages give all they have.
LANGUAGE_DOCUMENTS = 2_000
#: Longer words are cut into parts of this many characters.
LONGEST_WORD = 28
ROUNDS = 4
#: Probability of a character that no piece covers.
UNSEEN = 1e-7
REMEMBERED_WORDS = 500_000
UNKNOWN_LANGUAGE = "und"


def vocabulary(path: str) -> list[str]:
    """Pieces of letters, lower case, with a leading space mark where a word begins."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = {model.id_to_piece(i) for i in range(model.get_piece_size())}
    return sorted(p for p in pieces if p == p.lower() and (p.removeprefix("▁").isalpha() or p == "▁"))


def _codes(words: list[str]) -> np.ndarray:
    """Characters of all words: (place in the word, word)."""
    width = max(map(len, words))
    return np.array(words, f"<U{width}").view("<u4").reshape(len(words), width).T.astype(np.uint64)


def _mixed(h: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of substrings one character longer."""
    h = (h ^ (codes + np.uint64(1))) * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


class Segmenter:
    """Finds the vocabulary's pieces in many words at once."""

    def __init__(self, pieces: list[str]):
        hashes = np.zeros(len(pieces), np.uint64)
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        for k, codes in enumerate(_codes(pieces)):
            hashes = np.where(lengths > k, _mixed(hashes, codes), hashes)
        self.longest = int(lengths.max())
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        # Most substrings are no piece; their hash's first bits tell without a search.
        self.prefixes = np.zeros(1 << 20, bool)
        self.prefixes[hashes >> np.uint64(44)] = True

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Words whose substring is a piece, and that piece's id."""
        words = np.flatnonzero(self.prefixes[hashes >> np.uint64(44)])
        sought = hashes[words]
        at = np.minimum(np.searchsorted(self.hashes, sought), len(self.hashes) - 1)
        right = self.hashes[at] == sought
        return words[right], self.order[at[right]]

    def cuts(self, words: list[str]) -> tuple[np.ndarray, dict[tuple[int, int], tuple[np.ndarray, np.ndarray]], np.ndarray]:
        """Words by falling length: their order, (words, pieces) by (start, length), and their lengths.

        A single character that is no piece has the id after the last piece.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        order = np.argsort(-lengths, kind="stable")
        lengths = lengths[order]
        codes = _codes([words[n] for n in order])
        reach = np.searchsorted(-lengths, -np.arange(len(codes) + 1), "right")
        found = {}
        for start in range(len(codes)):
            hashes = np.zeros(reach[start + 1], np.uint64)
            for end in range(start + 1, min(start + self.longest, len(codes)) + 1):
                hashes = _mixed(hashes[: reach[end]], codes[end - 1, : reach[end]])
                at, pieces = self._find(hashes)
                if end == start + 1:
                    single = np.full(len(hashes), len(self.hashes))
                    single[at] = pieces
                    at, pieces = np.arange(len(hashes)), single
                found[start, end - start] = at, pieces
        return order, found, lengths


def forward(p: np.ndarray, found: dict, lengths: np.ndarray) -> np.ndarray:
    """Sums over all segmentations of each prefix: (prefix length, word, language)."""
    alpha = np.zeros((int(lengths.max()) + 1, len(lengths), p.shape[1]))
    alpha[0] = 1.0
    for (start, k), (at, pieces) in found.items():
        alpha[start + k, at] += alpha[start, at] * p[pieces]
    return alpha


def fit_pieces(words: list[str], counts: np.ndarray, pieces: list[str]) -> np.ndarray:
    """Piece probabilities of one language from its counted words, then that of an uncovered character."""
    p = np.append(np.full(len(pieces), 1.0 / len(pieces)), UNSEEN)
    segmenter = Segmenter(pieces)
    parts = []
    for at in range(0, len(words), 20_000):
        order, found, lengths = segmenter.cuts(words[at : at + 20_000])
        parts.append((found, lengths, counts[at : at + 20_000][order]))
    for _ in range(ROUNDS):
        expected = np.full(len(p), 0.05)
        for found, lengths, weight in parts:
            alpha = forward(p[:, None], found, lengths)[:, :, 0]
            beta = np.zeros_like(alpha)
            beta[lengths, np.arange(len(lengths))] = 1.0
            for (start, k), (at, ids) in reversed(found.items()):
                beta[start, at] += beta[start + k, at] * p[ids]
            share = weight / beta[0]
            for (start, k), (at, ids) in found.items():
                expected += np.bincount(ids, alpha[start, at] * p[ids] * beta[start + k, at] * share[at], len(p))
        p[:-1] = expected[:-1] / expected[:-1].sum()
    return p


def _parts(word: str) -> list[str]:
    marked = "▁" + word
    return [marked[i : i + LONGEST_WORD] for i in range(0, len(marked), LONGEST_WORD)]


class LanguageModel:
    """Piece probabilities by language; its size is the vocabulary times the languages."""

    def __init__(self, languages: list[str], pieces: list[str], probabilities: np.ndarray):
        self.languages, self.pieces, self.probabilities = languages, pieces, probabilities
        self.segmenter, self.known, self.scores = None, {}, None

    def __reduce__(self):
        return LanguageModel, (self.languages, self.pieces, self.probabilities)

    def _learn(self, words: list[str]) -> None:
        """Remember the log probability of each word in each language."""
        if self.segmenter is None:
            self.segmenter = Segmenter(self.pieces)
        for at in range(0, len(words), 10_000):
            some = words[at : at + 10_000]
            parts = [(n, part) for n, word in enumerate(some) for part in _parts(word)]
            order, pieces, lengths = self.segmenter.cuts([part for _, part in parts])
            alpha = forward(self.probabilities, pieces, lengths)[lengths, np.arange(len(lengths))]
            got = np.zeros((len(some), len(self.languages)))
            np.add.at(got, np.array([n for n, _ in parts])[order], np.log(np.maximum(alpha, 1e-300)))
            self.known.update(zip(some, range(len(self.scores), len(self.scores) + len(some))))
            self.scores = np.concatenate([self.scores, got.astype(np.float32)])

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Language and its probability of each text; without letters ``und`` and 0."""
        if not len(texts) or not self.languages:
            return [UNKNOWN_LANGUAGE] * len(texts), np.zeros(len(texts))
        found = pc.split_pattern_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}]+")
        words = found.flatten().dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self.scores is None or len(self.known) > REMEMBERED_WORDS:
            # Splitting leaves an empty word beside a separator at either end; it scores 0.
            self.known, self.scores = {"": 0}, np.zeros((1, len(self.languages)), np.float32)
        self._learn([w for w in distinct if w not in self.known])
        scores = self.scores[np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))].T.astype(np.float64)
        places = words.indices.to_numpy()
        starts = np.append(0, np.cumsum(pc.list_value_length(found).to_numpy())[:-1])
        total = np.stack([np.add.reduceat(of_words[places], starts) for of_words in np.ascontiguousarray(scores)], axis=1)
        lettered = np.logical_or.reduceat(np.array([w != "" for w in distinct])[places], starts)
        sure = 1.0 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        named = [self.languages[n] if some else UNKNOWN_LANGUAGE for n, some in zip(total.argmax(axis=1), lettered)]
        return named, np.where(lettered, sure, 0.0)


def fit(labelled: DataFrame, vocabulary_path: str) -> LanguageModel:
    """Fit on ``text`` and ``lang``; rows without a language or a text teach nothing.

    The fit takes about ``LANGUAGE_DOCUMENTS`` rows of each language, drawn by
    a hash of the text and, where there is one, the id, so that copies of one
    text are not all drawn or all left.
    """
    labelled = labelled.where("lang is not null and text is not null")
    draw = F.pmod(F.xxhash64(*(c for c in ("doc_id", "text") if c in labelled.columns)), F.lit(1 << 40)) / (1 << 40)
    shares = labelled.groupBy("lang").agg((LANGUAGE_DOCUMENTS / F.count(F.lit(1))).alias("share"))
    drawn = labelled.select("lang", "text", draw.alias("draw")).join(F.broadcast(shares), "lang").where("draw < share")
    words = drawn.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word")).where("word != ''")
    pieces = vocabulary(vocabulary_path)

    def learn(key: tuple, counted: pa.Table) -> pa.Table:
        parts: dict[str, int] = {}
        for word, n in zip(counted["word"].to_pylist(), counted["count"].to_pylist()):
            for part in _parts(word):
                parts[part] = parts.get(part, 0) + n
        p = fit_pieces(list(parts), np.array(list(parts.values()), float), pieces)
        return pa.table({"lang": [key[0].as_py()], "p": pa.array([p.tolist()], pa.list_(pa.float64()))})

    rows = words.groupBy("lang", "word").count().groupBy("lang").applyInArrow(learn, "lang string, p array<double>").collect()
    rows.sort(key=lambda r: r["lang"])
    probabilities = np.array([r["p"] for r in rows]).T if rows else np.zeros((len(pieces) + 1, 0))
    return LanguageModel([r["lang"] for r in rows], pieces, np.ascontiguousarray(probabilities))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` with ``lang_pred`` and ``score`` after them.

    Null and empty texts and texts without letters get ``und`` and 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                named, sure = shared.value.predict(rows["text"])
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(named, pa.string()), pa.array(sure)], names=[*rows.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(label, T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())]))
