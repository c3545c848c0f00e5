"""Fill-in-the-middle examples by piece tables.

A document is one descriptor (buffer, start, length) over its immutable UTF-8
text.  Cutting splits descriptors, an arrangement permutes them and puts
sentinel buffers between, and the inverse permutation restores the document.
Texts are hashed descriptor by descriptor, without being put together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tabular_insights.llm.common import whole_text

PREFIX, SUFFIX, MIDDLE = SENTINELS = (b"<P>", b"<S>", b"<M>")
#: Order in which each form writes the prefix (0), the middle (1) and the suffix (2), and the sentinels before them.
FORMS = {"psm": ((0, PREFIX), (2, SUFFIX), (1, MIDDLE)), "spm": ((2, SUFFIX), (0, PREFIX), (1, MIDDLE))}


class Piece(NamedTuple):
    """A stretch of an immutable buffer."""

    buffer: bytes
    start: int
    length: int

    def cut(self, at: Sequence[int]) -> list[Piece]:
        """Pieces between the given rising offsets."""
        edges = [0, *at, self.length]
        return [Piece(self.buffer, self.start + a, b - a) for a, b in zip(edges, edges[1:])]

    def view(self) -> memoryview:
        return memoryview(self.buffer)[self.start : self.start + self.length]

    def characters(self) -> int:
        """Code points: bytes that do not continue one."""
        return int(np.count_nonzero(np.frombuffer(self.view(), np.uint8) & 0xC0 != 0x80))


def whole(buffer: bytes) -> Piece:
    return Piece(buffer, 0, len(buffer))


def digest(pieces: Sequence[Piece]) -> str:
    state = hashlib.sha256()
    for piece in pieces:
        state.update(piece.view())
    return state.hexdigest()


def line_ends(text: bytes) -> np.ndarray:
    """Offsets after each line; the last line may lack its line feed."""
    ends = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
    return ends if not text or text.endswith(b"\n") else np.append(ends, len(text))


def arrange(parts: Sequence[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each after its sentinel."""
    return [piece for part, sentinel in FORMS[form] for piece in (whole(sentinel), parts[part])]


def restore(output: bytes, form: str) -> list[Piece]:
    """The document's pieces in their first order, found in an arranged text by its sentinels."""
    if form == "plain":
        return [whole(output)]
    starts = [output.index(sentinel) for _, sentinel in FORMS[form]]
    parts = whole(output).cut(starts)[1:]
    found = {part: piece.cut([len(sentinel)])[1] for piece, (part, sentinel) in zip(parts, FORMS[form])}
    return [found[part] for part in sorted(found)]


def example(text: bytes, key: str, seed: int, rate: int, spm: int) -> tuple[int, str, list[Piece], list[Piece]]:
    """Lines, form, prefix, middle and suffix, and the arranged pieces of one document.

    The draws are 32-bit groups of a digest of seed and key, so a document is
    always cut alike.  A text that is empty or holds a sentinel stays plain.
    """
    drawn = hashlib.sha256(f"{seed}:{key}".encode()).digest()
    first, second, changed, order = (int.from_bytes(drawn[i : i + 4], "big") for i in range(0, 16, 4))
    ends = line_ends(text)
    n = len(ends)
    if not text or changed % 100 >= rate or any(s in text for s in SENTINELS):
        return n, "plain", [], [whole(text)]
    form = "spm" if order % 100 < spm else "psm"
    edges = [0, *ends.tolist()]
    parts = whole(text).cut([edges[k] for k in sorted((first % (n + 1), second % (n + 1)))])
    return n, form, parts, arrange(parts, form)


def fill_in_middle(docs: DataFrame, seed: int = 7, rate: int = 100, spm: int = 50, with_text: bool = True) -> DataFrame:
    """One example per document, cut at line ends.

    Of 100 documents about ``rate`` are rearranged, and of those ``spm`` begin
    with the suffix.  Returns doc_id, n (lines), form (psm, spm or plain),
    prefix_chars and middle_chars (null if plain), output_sha256,
    restored_sha256 (of the document as restored from the output) and, unless
    ``with_text`` is off, output.  Null texts count as empty; rows without a
    doc_id are cut alike; each input row gives one output row.
    """
    schema = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output_sha256 string, restored_sha256 string"
    fields = [*T.StructType.fromDDL(schema), *([T.StructField("output", T.StringType())] if with_text else [])]

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[list] = [[] for _ in fields]
            for key, value in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = value.as_buffer().to_pybytes()
                n, form, parts, pieces = example(text, "" if key is None else str(key), seed, rate, spm)
                output = b"".join(p.view() for p in pieces)
                sizes = [p.characters() for p in parts[:2]] or [None, None]
                row = [key, n, form, *sizes, digest(pieces), digest(restore(output, form)), output]
                for column, item in zip(rows, row):
                    column.append(item)
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.binary()]
            columns = [pa.array(column, kind) for column, kind in zip(rows, types)]
            yield pa.RecordBatch.from_arrays([c.cast(pa.string()) if c.type == pa.binary() else c for c in columns], names=[f.name for f in fields])

    rows = docs.select(docs["doc_id"].cast("long").alias("doc_id"), whole_text().alias("text"))
    return rows.mapInArrow(build, T.StructType(fields))
