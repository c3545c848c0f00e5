"""Exact, near and passage duplicates against brute force."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabular_insights.llm import exact_dedup, filters, simhash, substring_dedup
from tabular_insights.llm.components import components


@pytest.fixture
def odd_rows(prose):
    """Nulls, empty texts, repeated rows and ids, ties and a very long text, made up for the tests."""
    long_ = prose(1, 30_000)
    shared = prose(2, 40)
    return [
        (1, "a b  c"), (2, "a\tb c"), (3, "abc"), (4, None), (5, ""), (6, " \n"), (None, "abc"), (7, long_), (8, long_ + " end"), (9, long_), (9, long_),
        (10, shared + prose(3, 30)), (11, prose(4, 30) + shared + " tail"), (12, prose(5, 5) + shared[10:90]), (12, "x" * 200), (13, "é" * 60), (14, "é" * 61), (None, None),
    ]


def test_exact_copies_match_grouping(make_docs, odd_rows):
    got = exact_dedup.exact_duplicates(make_docs(odd_rows)).collect()
    groups: dict[str, list] = {}
    for i, t in odd_rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i is None, i))
    want = []
    for text, members in groups.items():
        keep = min(members, key=lambda m: (m[0], m[1], m[2] or 0))[2]
        want += [(i, keep, len(members), hashlib.sha256(text.encode()).digest()) for _, _, i in members]
    assert sorted(map(repr, want)) == sorted(repr((r.doc_id, r.keep_id, r.group_size, bytes(r.digest))) for r in got)
    assert sum(r.kept for r in got) == len(groups)


def test_perfect_hash_is_minimal():
    draw = np.random.default_rng(0)
    for n in (1, 2, 3, 50, 50_000):
        _, slot = exact_dedup.place(draw.integers(0, n, n), draw.integers(-(2**62), 2**62, n))
        assert sorted(slot.tolist()) == list(range(n))


def test_new_digests_are_grouped_apart(make_docs):
    known = exact_dedup.build_index(exact_dedup.groups(exact_dedup.digests(make_docs([(1, "old")]))))
    rows = exact_dedup.digests(make_docs([(5, "o ld"), (6, "new"), (7, "n ew")]))
    got = {r.doc_id: r.keep_id for r in exact_dedup.match_copies(rows, known).collect()}
    assert got == {5: 1, 6: 7, 7: 7}


def test_a_saved_index_knows_earlier_deliveries(spark, make_docs, tmp_path):
    first = make_docs([(1, "old text"), (2, "oldtext"), (3, "other")])
    exact_dedup.save_index(exact_dedup.build_index(exact_dedup.groups(exact_dedup.digests(first))), f"{tmp_path}/index")
    index = exact_dedup.load_index(spark, f"{tmp_path}/index")
    later = make_docs([(11, "o l d text"), (12, "new"), (13, "n e w"), (14, "fresh"), (15, None)])
    kept = filters.without_copies(later, index)
    assert kept.columns == later.columns and {r.doc_id for r in kept.collect()} == {13, 14, 15}


def test_previous_factors_match_all_pairs():
    draw = np.random.default_rng(3)
    part = draw.integers(0, 3, 90).astype(np.uint8)
    texts = [np.concatenate([draw.integers(0, 3, 5).astype(np.uint8), part[a:b], draw.integers(0, 3, 60).astype(np.uint8)]) for a, b in ((0, 90), (10, 70), (0, 45), (30, 90))]
    data, ends = np.concatenate(texts), np.cumsum([len(t) for t in texts])
    ids, n = np.array([4, 2, 9, 2]), substring_dedup.LENGTH
    begin = np.concatenate([np.arange(end - len(t), end - n + 1) for t, end in zip(texts, ends)])
    doc = ids[np.searchsorted(ends, begin, "right")]

    def shared(a: int, b: int) -> int:
        return next((i for i in range(n) if data[a + i] != data[b + i]), n)

    want = [max((shared(a, b) for b, e in zip(begin, doc) if e < d), default=0) for a, d in zip(begin, doc)]
    assert substring_dedup.previous_factors(data, doc, begin).tolist() == want and n in want


def test_near_copies_match_all_pairs(make_docs, odd_rows, prose):
    base = prose(9, 400).split(" ")
    edited = [(100 + i, " ".join(base[:i] + ["edit"] * (i % 3) + base[i:])) for i in range(0, 60, 2)]
    rows = odd_rows + edited
    got = simhash.near_duplicates(make_docs(rows)).collect()
    prints = [simhash.fingerprint(t or "") for _, t in rows]
    label = list(range(len(rows)))
    for _ in rows:
        for a in range(len(rows)):
            for b in range(a):
                if ((prints[a] ^ prints[b]) & (2**64 - 1)).bit_count() <= 3:
                    label[a] = label[b] = min(label[a], label[b])
    low = {}
    for (i, _), g in zip(rows, label):
        low[g] = min([x for x in (low.get(g), i) if x is not None], default=None)
    want = [(i, p, low[g]) for (i, _), p, g in zip(rows, prints, label)]
    assert sorted(map(repr, want)) == sorted(repr((r.doc_id, r.fingerprint, r.component_id)) for r in got)


def test_crowded_keys_lose_no_link(make_docs, prose, monkeypatch):
    base = prose(9, 300).split(" ")
    docs = make_docs([(i, " ".join(base[:i] + ["edit"] + base[i:])) for i in range(80)])
    whole = simhash.near_duplicates(docs).select("doc_id", "component_id").collect()
    monkeypatch.setattr(simhash, "TREE_ROWS", 7)
    assert sorted(whole) == sorted(simhash.near_duplicates(docs).select("doc_id", "component_id").collect())


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 60).select(F.col("id").alias("a"), (F.col("id") - 1).alias("b"))
    assert {(r.node, r.root) for r in components(links).collect()} == {(i, 0) for i in range(1, 60)}


def test_removed_passages_match_all_strings(make_docs, odd_rows):
    n = substring_dedup.LENGTH
    texts = [((2**63 - 1 if i is None else i), (t or "").encode()) for i, t in odd_rows]
    first: dict[bytes, int] = {}
    for i, data in texts:
        for at in range(len(data) - n + 1):
            s = data[at : at + n]
            first[s] = min(i, first.get(s, i))
    want = []
    for (doc_id, _), (i, data) in zip(odd_rows, texts):
        gone = np.zeros(len(data) + 1, bool)
        for at in range(len(data) - n + 1):
            if first[data[at : at + n]] < i:
                gone[at : at + n] = True
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want.append((doc_id, len(data), int(gone.sum()), int((np.diff(gone.astype(int)) == 1).sum() + gone[0]), hashlib.sha256(kept).hexdigest()))
    got = substring_dedup.without_repeats(make_docs(odd_rows)).drop("kept").collect()
    assert sorted(map(repr, want)) == sorted(repr(tuple(r)) for r in got)


def test_filters_keep_one_of_each_group(make_docs, odd_rows):
    docs = make_docs(odd_rows).withColumn("row", F.lit(1)).withColumn("digest", F.lit("clash"))
    kept = filters.without_copies(docs)
    assert kept.columns == docs.columns
    texts = [re.sub(r"\s", "", r.text or "") for r in kept.collect()]
    assert len(texts) == len(set(texts)) == len({re.sub(r"\s", "", t or "") for _, t in odd_rows})
    near = filters.without_near_copies(docs)
    assert near.columns == docs.columns and 0 < near.count() <= len(texts)


def test_empty_tables(make_docs):
    none = make_docs([])
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert simhash.near_duplicates(none).count() == 0
    assert substring_dedup.without_repeats(none).count() == 0
    assert filters.without_copies(none).count() == 0
