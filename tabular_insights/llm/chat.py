"""Chat examples assembled from tokens.

Role names and texts are encoded one by one, and reserved ids are spliced
between them, so nothing a user writes can become a control token.  Strings
that look like control marks are also escaped inside texts, reversibly, which
keeps the written form unambiguous.  The loss mask is the prefix sum of +1
where an assistant text begins and -1 where it ends.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

#: Marks before a role, between role and text, and after a text; their ids follow the vocabulary's.
MARKS = ("<|turn|>", "<|text|>", "<|end|>")
CONTROL_STRINGS = (*MARKS, "<|endoftext|>", "<|im_start|>", "<|im_end|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
_CONTROL = re.compile("|".join(map(re.escape, CONTROL_STRINGS)))
_ESCAPED = re.compile(r"\\(.)", re.DOTALL)
LEARNED_ROLE = "assistant"


def escape(text: str) -> str:
    """Double every backslash and put one behind the first character of a control string."""
    return _CONTROL.sub(lambda m: m[0][0] + "\\" + m[0][1:], text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def _load(path: str) -> tuple[Tokenizer, int]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer, tokenizer.get_vocab_size()


def chat_examples(turns: DataFrame, vocabulary: str) -> DataFrame:
    """``conv_id, ids, mask`` of every conversation: 32-bit ids and a byte each.

    The mask is 1 on the tokens of assistant texts only.  Turns follow their
    number, then role and text; repeated turns stay.  A null role or text is
    an empty one.  ``vocabulary`` is a lossless byte-level tokenizer file.
    A conversation is one training example and is assembled in one task.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, first = _load(vocabulary)
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                rows = batch.slice(at, 1000)
                roles, texts = (tokenizer.encode_batch_fast([escape(t) for t in rows[c].to_pylist()], add_special_tokens=False) for c in ("role", "text"))
                ids = [np.array([first, *r.ids, first + 1, *t.ids, first + 2], "<u4").tobytes() for r, t in zip(roles, texts)]
                begins = pa.array([len(r.ids) + 2 for r in roles], pa.int32())
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(ids, pa.binary()), begins], names=[*rows.schema.names, "ids", "begins"])

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, masks = [], []
            for turns_ in batch["turns"].to_pylist():
                ends = np.cumsum([len(t["ids"]) // 4 for t in turns_])
                starts = np.concatenate([[0], ends[:-1]])
                learned = np.array([t["role"] == LEARNED_ROLE for t in turns_])
                change = np.zeros(ends[-1] + 1, np.int8)
                np.add.at(change, (starts + [t["begins"] for t in turns_])[learned], 1)
                np.add.at(change, (ends - 1)[learned], -1)
                ids.append(b"".join(t["ids"] for t in turns_))
                masks.append(np.cumsum(change[:-1], dtype=np.int8).tobytes())
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(ids, pa.binary()), pa.array(masks, pa.binary())], names=["conv_id", "ids", "mask"])

    empty = F.lit("")
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", empty).alias("role"), F.coalesce("text", empty).alias("text"))
    encoded = rows.mapInArrow(encode, "conv_id long, turn long, role string, text string, ids binary, begins int")
    turn = F.struct(F.col("turn").isNull().alias("no_turn"), "turn", "role", "ids", "begins")
    grouped = encoded.groupBy("conv_id").agg(F.array_sort(F.collect_list(turn)).alias("turns"))
    return grouped.mapInArrow(assemble, "conv_id long, ids binary, mask binary")


def read_turns(ids: np.ndarray, tokenizer: Tokenizer, first: int) -> list[tuple[str, str]]:
    """(role, text) of each turn, unescaped."""
    marks = np.flatnonzero(ids >= first)
    decoded = tokenizer.decode_batch([ids[a + 1 : b].tolist() for a, b in zip(marks, marks[1:]) if ids[a] != first + 2], skip_special_tokens=False)
    return [(unescape(role), unescape(text)) for role, text in zip(decoded[::2], decoded[1::2])]


def chat_digests(examples: DataFrame, vocabulary: str) -> DataFrame:
    """What the examples say when read back: turn count, digests and lengths per conversation."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, first = _load(vocabulary)
        for batch in batches:
            out = []
            for conv_id, ids, mask in zip(*(batch[c].to_pylist() for c in ("conv_id", "ids", "mask"))):
                ids, mask = np.frombuffer(ids, "<u4"), np.frombuffer(mask, np.int8)
                turns = read_turns(ids, tokenizer, first)
                edges = np.flatnonzero(np.diff(np.concatenate([[0], mask, [0]])))
                learned = "".join(unescape(tokenizer.decode(ids[a:b].tolist(), skip_special_tokens=False)) for a, b in zip(edges[::2], edges[1::2]))
                written = sum(len(escape(role)) + len(escape(text)) + sum(map(len, MARKS)) for role, text in turns)
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                out.append((conv_id, len(turns), hashlib.sha256(said.encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest(), written))
            names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 6, kinds)], names=names)

    return examples.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
