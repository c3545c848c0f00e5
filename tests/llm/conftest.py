"""Builders of small document tables for the corpus operators."""

from __future__ import annotations

import os

import pytest


@pytest.fixture
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with the other columns of the table."""

    def build(rows):
        full = [(i, t, "en", "made", len(t or "")) for i, t in rows]
        return spark.createDataFrame(full, "doc_id long, text string, lang string, source string, n_chars long")

    return build


@pytest.fixture(scope="session")
def vocabulary_dir():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of vocabulary files")
    return folder


@pytest.fixture(scope="session")
def prose():
    """Made-up prose of n words, the same for the same seed."""
    import random

    def write(seed: int, n: int) -> str:
        draw = random.Random(seed)
        return " ".join("".join(draw.choice(("ta", "ri", "mo", "len", "sha", "ve", "du")) for _ in range(draw.randint(1, 4))) for _ in range(n))

    return write
