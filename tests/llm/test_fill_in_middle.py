"""Fill-in-the-middle examples against plain string slicing."""

from __future__ import annotations

import hashlib
import re

from tabular_insights.llm.fill_in_middle import fill_in_middle

# Made-up texts: ends with and without line feed, other line separators, wide characters, a sentinel.
TEXTS = [None, "", "\n", "one line", "a\nb\nc\n", "a\n\n\nb", "x\r\ny\rz\n", "é\n漢字\n😀 end", "has <S> inside\nand more", "\x85  not a line end\n", "long " * 5_000 + "\n" + "tail\n" * 300]


def sliced(key, text, seed=7, rate=100, spm=50):
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    drawn = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(drawn[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return key, len(lines), "plain", None, None, text
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    prefix, middle, suffix = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < spm:
        return key, len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return key, len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def sha(text):
    return hashlib.sha256((text or "").encode()).hexdigest()


def check(found, rows, **settings):
    got = sorted(map(tuple, found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "output_sha256", "restored_sha256").collect()), key=repr)
    want = []
    for key, text in rows:
        row = sliced(key, text, **settings)
        want.append((*row, sha(row[-1]), sha(text)))
    assert got == sorted(want, key=repr)


def test_every_text_is_cut_and_restored(make_docs):
    rows = [(i, TEXTS[i % len(TEXTS)]) for i in range(8 * len(TEXTS))] + [(None, "no id\nhere\n"), (3, TEXTS[3]), (3, TEXTS[3])]
    check(fill_in_middle(make_docs(rows)), rows)


def test_rates_and_seed(make_docs):
    rows = [(i, f"line {i}\nand\nmore\n") for i in range(60)]
    check(fill_in_middle(make_docs(rows), seed=3, rate=40, spm=10), rows, seed=3, rate=40, spm=10)


def test_clashing_columns_and_empty_table(spark):
    schema = "doc_id long, text string, output string, form int, n string"
    docs = spark.createDataFrame([(1, "a\nb\n", "x", 5, "y")], schema)
    check(fill_in_middle(docs), [(1, "a\nb\n")])
    assert fill_in_middle(docs.limit(0)).count() == 0
    assert "output" not in fill_in_middle(docs, with_text=False).columns
