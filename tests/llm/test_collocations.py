"""Phrase collocations against counting every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from tabular_insights.llm import collocations as co


def counted(rows, top=2_000):
    """The same result from plain counts of all phrases."""
    phrases, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            phrases[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, f in phrases.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        around = Counter()
        for p, a in frequent.items():
            for inner in (p[:2], p[1:]) if len(p) == 3 else ():
                around[inner] = max(around[inner], a)
        ranked = []
        for p, a in frequent.items():
            if 100 * around[p] < 50 * a:
                score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, total[lang], -score))
    return sorted(out)


def made_up(spark, rows):
    return spark.createDataFrame([(i, t, lang, "x") for i, (lang, t) in enumerate(rows)], "doc_id long, text string, lang string, phrase string")


@pytest.fixture(scope="module")
def rows():
    """Made-up texts of few words, with every kind of separator, hot phrases and repeated rows."""
    draw = random.Random(5)
    words = ["New", "YORK", "city", "Éa", "éa", "b\x85c", " ", "x", "y", "z", "of", "the"]
    gaps = [" ", " ", " ", "  ", "\t", ", ", "\n", ". ", "\r", "\x0b", "!?"]
    out = [(draw.choice(["en", "fr", None]), "".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randint(0, 60)))) for _ in range(300)]
    return out + [("en", "a one time phrase here")] * 40 + [("en", None), ("en", ""), ("xx", "..."), ("de", "in der tat " * 3_000)]


def test_equals_counting_every_phrase(spark, rows):
    assert sorted(map(tuple, co.collocations(made_up(spark, rows)).collect())) == counted(rows)


def test_phrases_that_the_sample_missed_are_found(spark, rows, monkeypatch):
    monkeypatch.setattr(co, "PROPOSED", 10**9)
    assert sorted(map(tuple, co.collocations(made_up(spark, rows), top=7).collect())) == counted(rows, 7)


def test_crowded_phrase_sets_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(co, "BITS", 0)
    assert sorted(map(tuple, co.collocations(made_up(spark, rows)).collect())) == counted(rows)


def test_empty_table(spark):
    assert co.collocations(made_up(spark, [("en", "x")]).limit(0)).count() == 0


def test_products_beyond_64_bits_stay_exact(spark, monkeypatch):
    # Made-up counts: a a 1000000 and l r both pass 2 ** 64.
    a, left, right = 3_000_000_019, 7_000_000_033, 5_000_000_029
    counts = spark.createDataFrame([("en", "", 0, 10**12), ("en", "u", 1, left), ("en", "v", 1, right), ("en", "u v", 2, a)], "lang string, phrase string, words int, n long")
    monkeypatch.setattr(co, "frequent_phrases", lambda docs: counts)
    assert co.collocations(None).first()["score"] == 1_000_000 * a * a // (left * right)
