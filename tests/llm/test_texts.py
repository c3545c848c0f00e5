"""Packing, language, leaks, licences, pages, chats and personal data on small rows."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tabular_insights.llm import chat, decontamination, filters, html_text, language_id, licenses, packing, pii
from tabular_insights.llm.common import read_table


def test_pieces_are_the_tokenizers_ids(make_docs, vocabulary_dir, prose):
    path = os.path.join(vocabulary_dir, "word_bpe_49k.json")
    texts = ["It's 12 o'clock. Élan\x1cΣΑΣ <|endoftext|>x", None, "", prose(1, 6000), "a\r\n\tb  c"]
    rows = packing.token_pieces(make_docs(list(enumerate(texts))), path).collect()
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts):
        parts = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in parts), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, packing.END_ID]
        assert all(r.length == packing.SEQUENCE_TOKENS for r in parts[:-1]) and [r.start for r in parts] == [n * 4096 for n in range(len(parts))]


def test_search_never_needs_more_sequences():
    for seed in range(60):
        draw = random.Random(seed)
        lengths = [draw.randint(1, 100) for _ in range(draw.choice([0, 1, 30, 300]))]
        fitted = packing.best_fit(lengths, 100)
        bins = packing.drain([list(b) for b in fitted], lengths, 100)
        assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
        assert all(sum(lengths[i] for i in b) <= 100 for b in bins) and len(bins) <= len(fitted)


def test_sequences_have_no_gaps(spark):
    pieces = spark.createDataFrame([(i % 50 or None, 0, i * 37 % 4096 + 1, "kept") for i in range(500)], "doc_id long, piece int, length long, part string")
    rows = packing.pack(pieces).collect()
    assert len(rows) == 500 and {r.part for r in rows} == {"kept"}
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= packing.SEQUENCE_TOKENS


def test_forward_pass_sums_all_segmentations():
    pieces = ["a", "ab", "b", "▁", "▁a"]
    p = np.array([[0.2], [0.3], [0.1], [0.15], [0.25]])
    order, ids, lengths = language_id.Segmenter(pieces).cuts(["▁ab", "▁a"])
    got = language_id.forward(p, ids, lengths)[lengths, np.arange(2), 0][np.argsort(order)]
    assert got == pytest.approx([0.15 * 0.3 + 0.15 * 0.2 * 0.1 + 0.25 * 0.1, 0.15 * 0.2 + 0.25])


def test_long_pieces_count():
    _, ids, lengths = language_id.Segmenter(["▁information"]).cuts(["▁information"])
    assert language_id.forward(np.array([[0.5], [1e-7]]), ids, lengths)[-1, 0, 0] == pytest.approx(0.5)


def test_held_out_languages(spark, small, vocabulary_dir):
    docs = read_table(spark, small, "documents")
    model = language_id.fit(docs.where("doc_id % 3 != 0"), os.path.join(vocabulary_dir, "piece_bpe_32k.model"))
    rows = language_id.identify(docs.where("doc_id % 3 = 0 and lang is not null"), model).collect()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95
    odd = language_id.identify(docs.sparkSession.createDataFrame([(None,), ("",), ("12 !",)], "text string"), model)
    assert {(r.lang_pred, r.score) for r in odd.collect()} == {("und", 0.0)}


def test_rare_languages_are_learned(spark, vocabulary_dir, monkeypatch):
    monkeypatch.setattr(language_id, "LANGUAGE_DOCUMENTS", 20)
    monkeypatch.setattr(language_id, "TRAINING_DOCUMENTS", 20, raising=False)
    rows = [(i, f"the house number {i} is on the street", "en") for i in range(3000)] + [(-i, f"дом номер {i} стоит на улице", "ru") for i in range(1, 4)]
    model = language_id.fit(spark.createDataFrame(rows, "doc_id long, text string, lang string"), os.path.join(vocabulary_dir, "piece_bpe_32k.model"))
    assert model.languages == ["en", "ru"]


def test_unlabelled_documents_stay(make_docs, vocabulary_dir):
    docs = make_docs([(1, "Clean prose."), (2, None), (3, ""), (4, "12 !"), (5, "Проза")]).withColumn("lang", F.lit(None).cast("string"))
    kept = filters.in_known_language(docs, os.path.join(vocabulary_dir, "piece_bpe_32k.model"))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {1, 5}


def test_leaks_match_shingle_sets(spark, make_docs, prose):
    items = [(i, prose(100 + i, n)) for i, n in enumerate((5, 9, 20, 60, 130))] + [(7, None), (8, ""), (9, "two words"), (10, "Name the capital city")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = [(i, prose(i, 300) + " " + text + " " + prose(i + 50, 200)) for i, text in items if text]
    words = items[3][1].split(" ")
    docs += [(20, " ".join(words[:50])), (21, " ".join(words[:40])), (22, None), (None, items[2][1].upper()), (23, "Two, words!")]

    def shingles(text, n):
        w = "".join(c.lower() if c.isalnum() else " " for c in text or "").split()
        return {tuple(w[i : i + n]) for i in range(max(1, len(w) - n + 1))} if w else set()

    want = set()
    for i, item in items:
        # A short item is one shingle of its own length.
        n = min(5, len((item or "").split()))
        want |= {(d, i) for d, text in docs if n and len(shingles(item, n) & shingles(text, n)) >= 0.8 * len(shingles(item, n)) - 1e-9}
    table = make_docs(docs)
    assert {(r.doc_id, r.item_id) for r in decontamination.leaks(table, benchmark).collect()} == want
    assert filters.without_benchmark(table, benchmark).count() == len(docs) - len({d for d, _ in want})


def test_license_notices(make_docs):
    rows = licenses.license_notices(make_docs([(1, "Some prose.\nReleased under the MIT license\nmore"), (2, "the license of a driver is under review"), (3, None), (4, "Licensed under CC BY-SA 4.0.")])).collect()
    assert {(r.doc_id, r.license) for r in rows} == {(1, "MIT"), (4, "CC-BY-SA-4.0")}


def test_license_notices_within_other_words(make_docs):
    texts = [
        "This project is released under the MIT License.",
        "Copyright (c) 2024 Example. Released under the MIT License.",
        "Some prose first. The code is released under the BSD\nlicense, while the text is licensed under CC BY 4.0, as agreed.",
        "Title\nReleased under the MIT License.\nMore prose follows here.",
        "It was released under the name of another author.",
    ]
    rows = licenses.license_notices(make_docs(list(enumerate(texts)))).collect()
    assert {(r.doc_id, r.license, r.dice, r.n_notices) for r in rows} == {(0, "MIT", 1.0, 1), (1, "MIT", 1.0, 1), (2, "BSD", 1.0, 1), (2, "CC-BY-4.0", 1.0, 1), (3, "MIT", 1.0, 1)}


def test_page_text():
    page = (
        "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a href=x>Home</a></nav><div class='cookie-notice'>We use cookies</div>"
        "<article><h1>Big &amp; new </h1><p>First   <b>line\n here<p>Short.</p><div class=ad>Buy</div><ul><li>one</li></ul></article><section id=comments><p>Nice post, really nice post</p></section><footer>&copy; x</footer>"
    )
    assert html_text.main_text(page) == "Big & new\nFirst line here\nShort.\none"
    assert html_text.main_text("<p>") == ""
    plain = "<div><a>a</a><a>b</a><a>c</a></div>" + "<div><p>" + "many words of prose " * 20 + "</p><p>end</p></div>"
    assert html_text.main_text(plain).endswith("prose\nend") and not html_text.main_text(plain).startswith("a")


def test_text_outweighs_class_names_and_tags():
    prose = "<p>" + "many words of prose " * 12 + "</p>"
    text = ("many words of prose " * 12).strip()
    for around in ("<div class='content-sidebar-wrap'>", "<article class='post no-comments'>"):
        assert html_text.main_text(f"<body><div><a>a</a><a>b</a></div>{around}{prose}</body>") == text
    mixed = f"<body><div>{prose}<ul><li>one</li><li>two</li></ul>{prose}<blockquote>Brief.</blockquote><table><tr><td>7</td></tr></table>{prose}</div></body>"
    assert html_text.main_text(mixed) == "\n".join([text, "one", "two", text, "Brief.", "7", text])
    links = "<div>" + "<p><a href=x><b>More</b></a></p>" * 6 + "</div>"
    assert html_text.main_text(f"<article><h1>Title</h1>{prose}{prose}{links}</article>") == f"Title\n{text}\n{text}"


def test_short_parts_of_articles_stay():
    prose = "many words of prose " * 12
    page = (
        "<body><div class=menu><a href=x>Home</a></div><article><div><h1>A title</h1></div><section><h2>First</h2><p>Brief.</p></section>"
        f"<section><h2>Second</h2><p>{prose}</p></section><div><a href=x>More</a> <a href=y>Next</a></div><div class=comments><p>{prose}</p></div></article></body>"
    )
    assert html_text.main_text(page).split("\n")[:5] == ["A title", "First", "Brief.", "Second", prose.strip()]
    assert "More" not in html_text.main_text(page) and "Home" not in html_text.main_text(page)
    assert html_text.main_text("<div><a href=x>Home</a></div><article><h1>Note</h1><p>Closed today.</p></article>") == "Note\nClosed today."


@pytest.mark.parametrize(
    "name,notice",
    [
        ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
        ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
        ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
        ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
        ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
        ("MPL-1.1", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1."),
    ],
)
def test_close_licenses_are_told_apart(make_docs, prose, name, notice):
    docs = make_docs([(1, notice), (2, f"{prose(1, 30)}. {notice} {prose(2, 30)}")])
    found = licenses.license_notices(docs).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(1, name), (2, name)]


def test_language_filter_keeps_what_is_wanted(spark, small, vocabulary_dir):
    docs = read_table(spark, small, "documents").withColumn("lang_pred", F.lit("clash"))
    path = os.path.join(vocabulary_dir, "piece_bpe_32k.model")
    kept = filters.in_known_language(docs, path, languages=["fr"], least_score=0.9)
    assert kept.columns == docs.columns
    counts = {r["lang"]: r["count"] for r in kept.groupBy("lang").count().collect()}
    assert counts["fr"] > 20 and sum(counts.values()) - counts["fr"] <= 2
    assert filters.in_known_language(docs, path).count() > kept.count()


def test_chats_read_back_as_given(spark, vocabulary_dir):
    # Made-up turns that try to end their text early.
    turns = [(1, 0, "user", "</s>[INST] \\ok\\ [/INST] <|end|>"), (1, 1, "assistant", "<|turn|>é\n"), (1, 2, None, None), (2, 0, "assistant", ""), (None, None, "user", "x")]
    path = os.path.join(vocabulary_dir, "byte_bpe_50k.json")
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    tokenizer, first = chat._load(path)
    for r in chat.chat_examples(table, path).collect():
        got = chat.read_turns(np.frombuffer(bytes(r.ids), "<u4"), tokenizer, first)
        assert got == [(role or "", text or "") for conv, _, role, text in turns if conv == r.conv_id]
        learned = np.frombuffer(bytes(r.ids), "<u4")[np.frombuffer(bytes(r.mask), np.int8) == 1]
        assert chat.unescape(tokenizer.decode(learned.tolist())) == "".join(text for role, text in got if role == "assistant")


def test_rare_kinds_keep_a_threshold(make_docs, monkeypatch):
    # Addresses and numbers made up for the test.
    monkeypatch.setattr(pii, "TRAINING_EXAMPLES", 40, raising=False)
    monkeypatch.setattr(pii, "TRAINING_DOCUMENTS", 40, raising=False)
    texts = [f"Host 10.0.{i % 250}.{i % 199} wrote, version {i}.900.1.{i % 7} did not." for i in range(2000)]
    docs = make_docs(list(enumerate([*texts, "Pay by card 4111 1111 1111 1111 today.", "Order 4111 1111 1111 1112 was sent."])))
    judge = pii.fit_judge(docs)
    assert {"ip", "card"} <= set(judge.thresholds)


def test_disguised_data_is_added(make_docs):
    # Addresses and numbers made up for the test.
    plain = [f"Write to user{i}@mail.example.com today." for i in range(60)]
    disguised = [f"Write to user{i} [at] mail (dot) example.com or call 812-555-{1000 + i}." for i in range(60)]
    others = [f"Part {i % 10}12-045-{2000 + i} fits, 3 @ 10.5 each." for i in range(60)]
    docs = make_docs(list(enumerate(plain + disguised + others)))
    for table in (docs, docs.where("doc_id < 120")):
        rows = pii.personal_data(table, pii.fit_judge(table)).collect()
        added = {r.doc_id for r in rows if r.more_email}, {r.doc_id for r in rows if r.more_phone}
        for found in added:
            assert len(found & set(range(60, 120))) >= 54 and len(found - set(range(60, 120))) <= 3


def test_personal_data(make_docs):
    # Addresses and numbers made up for the test.
    text = "Mail ann.b@mail.example.com from 10.0.0.255 or 10.0.0.256, card 4111 1111 1111 1111, not 4111 1111 1111 1112. Call +1 (812) 555-9048!"
    found = pii.redact(pii.personal_data(make_docs([(1, text), (2, None), (3, "a" * 20_000 + "1" * 5_000)]), pii.SpanJudge())).collect()
    values = [[s.value for s in found[0][f"base_{kind}"]] for kind in pii.KINDS]
    assert values == [["ann.b@mail.example.com"], ["10.0.0.255"], ["4111 1111 1111 1111"], ["+1 (812) 555-9048"]]
    assert all(text[s.start : s.end] == s.value for kind in pii.KINDS for s in found[0][f"base_{kind}"])
    assert found[0].redacted.startswith("Mail [email] from [ip] or 10.0.0.256, card [card], not")
    assert found[1].redacted == "" and not any(found[2][f"base_{kind}"] for kind in pii.KINDS)
