"""Find licence notices by the Dice coefficient over word bigrams.

Known notices are compared with every line, every paragraph and, for notices
within other words, every window of a notice's length that starts with one of
its bigrams.  Two bigram sets can reach the coefficient c only if their sizes
differ by a factor of at most (2 - c) / c, so a line is compared only with
notices of a fitting size, and texts without any of the words that a match
cannot do without are passed over.  All steps are column expressions.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.llm.common import whole_text

DICE = 0.8

#: (licence, wording of its notice); a licence may have several.
NOTICES = [
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("BSD", "Released under the BSD License."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-ND-4.0", "Licensed under CC BY-ND 4.0."),
    ("CC-BY-ND-4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("CC-BY-NC-ND-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License."),
    ("CC-BY-NC-SA-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.1", "This work is licensed under the GNU Lesser General Public License, version 2.1."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MPL-1.1", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 1.1."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
]


#: Stand for the end of a line and of a paragraph among the words.
LINE_END, PARAGRAPH_END = "\x01", "\x02"


def _bigrams(words: str) -> Column:
    """Hashed word pairs in text order; fewer than two words have none."""

    def pairs(w: Column) -> Column:
        made = F.transform(F.sequence(F.lit(0), F.size(w) - 2), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1)))
        return F.when(F.size(w) > 1, made).otherwise(F.array().cast("array<long>"))

    # As a lambda's argument the words are made once, not again for every pair.
    return F.get(F.transform(F.array(words), pairs), F.lit(0))


def _notice_words(notice: str) -> list[str]:
    return re.findall(r"[^\W_]+", notice.lower())


def needed_words(notices: list[tuple[str, str]]) -> list[str]:
    """Words of which every matching text has at least one.

    A match holds at least c / (2 - c) of a notice's bigrams, so it holds one
    of any choice of more than the rest; those of long words are rare.
    """
    needed = set()
    for _, notice in notices:
        words = _notice_words(notice)
        pairs = sorted(set(zip(words, words[1:])), key=lambda pair: (-len("".join(pair)), pair))
        spare = len(pairs) - math.ceil(len(pairs) * DICE / (2 - DICE) - 1e-9)
        needed.update(max(pair, key=len) for pair in pairs[: spare + 1])
    return sorted(needed)


def templates(spark: SparkSession, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``license, n_words, known`` of every notice, known being its distinct bigrams."""
    rows = spark.createDataFrame([(name, _notice_words(text)) for name, text in notices], "license string, w array<string>")
    return rows.select("license", F.size("w").alias("n_words"), F.array_distinct(_bigrams("w")).alias("known"))


def _marked_words(text: Column) -> Column:
    """Words in lower case, with marks where lines and paragraphs end."""
    plain = F.translate(F.lower(text), LINE_END + PARAGRAPH_END, "  ")
    marked = F.regexp_replace(F.regexp_replace(plain, r"\R\s*\R", f" {PARAGRAPH_END} "), r"\R", f" {LINE_END} ")
    return F.array_remove(F.split(F.concat(marked, F.lit(f" {PARAGRAPH_END}")), rf"[^\p{{L}}\p{{N}}{LINE_END}{PARAGRAPH_END}]+"), "")


def _ranges(marks: Column) -> Column:
    """Start and end, in words, of what lies between marks, given the words before each mark."""
    starts = F.concat(F.array(F.lit(0)), F.slice(marks, F.lit(1), F.greatest(F.size(marks) - 1, F.lit(0))))
    return F.transform(F.arrays_zip(starts.alias("start"), marks.alias("end")), lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end")))


def _apart(places: Column) -> Column:
    """The closest of overlapping places, of equal ones the first by name."""
    none = F.filter(places, lambda x: F.lit(False))

    def step(kept: Column, x: Column) -> Column:
        taken = F.exists(kept, lambda o: (o["start"] < x["end"]) & (x["start"] < o["end"]))
        return F.when(taken, kept).otherwise(F.concat(kept, F.array(x)))

    return F.aggregate(F.array_sort(places), none, step)


def license_notices(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES) -> DataFrame:
    """``doc_id, license, dice, n_notices`` of every licence that a document names.

    dice is that of the closest wording; n_notices counts the distinct
    wordings that match.  Words that match several licences count for the
    closest, of equal ones the first by name.  Null and empty texts name none;
    rows of one id are reported together.
    """
    known = templates(docs.sparkSession, notices)
    text = whole_text()
    marked = docs.select("doc_id", F.xxhash64(text).alias("text_id"), _marked_words(text).alias("m"))
    marked = marked.where(F.arrays_overlap("m", F.array(*map(F.lit, needed_words(notices)))))
    texts = marked.withColumn("w", F.filter("m", lambda x: ~x.isin(LINE_END, PARAGRAPH_END))).withColumn("pairs", _bigrams("w"))

    starts = F.broadcast(known.withColumn("pair", F.explode("known")))
    met = texts.select("doc_id", "text_id", "pairs", F.posexplode_outer("pairs").alias("start", "pair")).join(starts, "pair")
    windows = met.select("doc_id", "text_id", "license", "known", "start", (F.col("start") + F.col("n_words")).alias("end"), F.array_distinct(F.slice("pairs", F.col("start") + 1, F.col("n_words") - 1)).alias("found"))

    ends = F.filter(F.transform("m", lambda x, i: F.struct(x.alias("mark"), i.alias("i"))), lambda x: x["mark"].isin(LINE_END, PARAGRAPH_END))
    before = texts.withColumn("ends", F.transform(ends, lambda x, k: F.struct(x["mark"].alias("mark"), (x["i"] - k).alias("at"))))
    paragraphs = F.filter("ends", lambda x: x["mark"] == PARAGRAPH_END)
    parts = F.array_distinct(F.concat(_ranges(F.col("ends.at")), _ranges(F.transform(paragraphs, lambda x: x["at"]))))
    lines = before.select("doc_id", "text_id", "pairs", F.explode_outer(parts).alias("part")).where("part.end - part.start > 1")
    lines = lines.select("doc_id", "text_id", "part.*", F.array_distinct(F.slice("pairs", F.col("part.start") + 1, F.col("part.end") - F.col("part.start") - 1)).alias("found"))
    least, most = F.ceil(F.size("known") * (DICE / (2 - DICE)) - 1e-9), F.floor(F.size("known") * ((2 - DICE) / DICE) + 1e-9)
    sizes = F.broadcast(known.withColumn("size", F.explode(F.sequence(least.cast("int"), most.cast("int")))))
    lines = lines.withColumn("size", F.size("found")).join(sizes, "size").select(*windows.columns)

    dice = 2 * F.size(F.array_intersect("known", "found")) / (F.size("known") + F.size("found"))
    close = windows.unionByName(lines).withColumn("dice", dice).where(F.col("dice") >= DICE)
    place = F.struct((-F.col("dice")).alias("less"), "license", "start", "end", F.xxhash64("found").alias("wording"))
    best = close.groupBy("doc_id", "text_id").agg(_apart(F.collect_set(place)).alias("places")).select("doc_id", F.inline("places"))
    return best.groupBy("doc_id", "license").agg(F.max(-F.col("less")).alias("dice"), F.count_distinct("wording").alias("n_notices"))
