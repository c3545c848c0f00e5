"""Toxicity scores on made-up texts: prose of random syllables, a tenth with planted slurs."""

from __future__ import annotations

import random

import pytest

from tabular_insights.llm import toxicity as tx

SLURS = ["blockhead", "nitwit", "dunderhead", "numbskull"]


@pytest.fixture(scope="module")
def texts(prose):
    """(text, toxic) rows; the slurs are made up for the test and mild."""
    draw, out = random.Random(2), []
    for i in range(900):
        words, toxic = prose(i, draw.randint(40, 200)).split(), int(i % 5 == 0)
        for _ in range(len(words) // 25 if toxic else 0):
            words[draw.randrange(len(words))] = draw.choice(SLURS)
        out.append((" ".join(words), toxic))
    return out


def table(spark, rows):
    return spark.createDataFrame([(i, t, y, "clash") for i, (t, y) in enumerate(rows)], "doc_id long, text string, toxic int, score string")


def test_unseen_texts_are_told_apart(spark, texts):
    model = tx.fit(table(spark, texts[:700]))
    found = tx.toxicity(table(spark, texts[700:]), model, ["doc_id", "toxic"]).collect()
    assert len(found) == 200
    caught = [r["predicted"] for r in found if r["toxic"] == 1]
    clean = [1 - r["predicted"] for r in found if r["toxic"] == 0]
    assert sum(caught) >= 0.85 * len(caught) and sum(clean) >= 0.95 * len(clean)
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5) for r in found)


def test_odd_texts_are_scored(spark, texts):
    model = tx.fit(table(spark, [*texts[:200], (None, 0), ("", 1), ("", None), ("x", 7)]))
    rows = [(None, None), ("", None), (" \n ", None), ("a", None), ("漢字 " * 30_000, None), ("nitwit " * 9, None), ("nitwit " * 9, None)]
    found = [r["score"] for r in tx.toxicity(table(spark, rows), model).orderBy("doc_id").collect()]
    assert len(found) == len(rows) and all(0 <= s <= 1 for s in found)
    assert found[0] == found[1] == found[2] and found[5] == found[6]


@pytest.mark.parametrize("label,expected", [(0, 0), (1, 1), (None, 0)])
def test_labels_of_one_class(spark, label, expected):
    model = tx.fit(table(spark, [("some text", label), ("more text", label)]))
    assert [r["predicted"] for r in tx.toxicity(table(spark, [("any", None)]), model).collect()] == [expected]


def test_empty_tables(spark):
    empty = table(spark, [("x", 1)]).limit(0)
    assert tx.toxicity(empty, tx.fit(empty)).count() == 0
