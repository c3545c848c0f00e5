"""Find personal data: e-mail and IP addresses, payment cards, phone numbers.

Base spans follow fixed formats and checks.  Wider generators then propose
further spans, overlapping ones included: numbers that a neighbouring digit
spoils for the base format, phone numbers without a country code, disguised
e-mail addresses.  Boosted trees judge each proposal by its format and the
words before it.  They learn from the documents themselves: a proposal is an
example if what it stands for, once plainly written, passes the checks of its
kind, whichever format found it, and a counterexample otherwise; a threshold per kind keeps the share of false alarms among the proposals of
all documents below ``FALSE_ALARMS``.

All steps are column expressions, the fitted trees as well: the table is read
once to fit them and once to find the spans, without a shuffle of its texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabular_insights.llm.common import saved, whole_text

KINDS = ("email", "ip", "card", "phone")
#: Possessive forms and look-behinds keep the search linear in long runs; they change no match.
BASE = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Formats that the base forms miss or lose to a neighbour; look-alikes match too.
WIDER = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\x20?(?:[\[(](?:at|AT)[\])]|@)\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|[\[(](?:dot|DOT)[\])])\x20?[A-Za-z0-9-]{2,63}){1,4}",
    "ip": r"(?<![0-9])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])",
    "card": r"(?<![0-9])[0-9]{4}([\x20-]?)[0-9]{4}\2[0-9]{4}\2[0-9]{4}(?![0-9])",
    "phone": r"(?<![0-9+])\(?[0-9]{3}\)?[\x20.-]?[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
#: What people write before personal data of each kind.
CUES = {
    "email": r"(?i)(?:e-?mail|contact|write to|reach)\W*$",
    "ip": r"(?i)(?:\bip|address|host|server|from)\W*$",
    "card": r"(?i)(?:card|visa|mastercard|amex|credit|debit)\W*$",
    "phone": r"(?i)(?:phone|tel|telephone|call|fax|mobile|cell)\W*$",
}
TRAINING_EXAMPLES = 5_000
FALSE_ALARMS = 0.05
CONTEXT = 24
FEATURES = ("kind", "valid", "cue", "digits", "length", "joined", "assigned")
SPAN = "struct<start:int,end:int,value:string>"


def _located(text: Column, pattern: str) -> Column:
    """Leftmost non-overlapping matches with their code points, end exclusive.

    Matching the gap before each span as well gives its place; the match
    starts where the last one ended, so the text is gone through once.
    """
    both = F.lit(rf"(?s)\G(.*?)({pattern.replace(chr(92) + '2', chr(92) + '3')})")
    steps = F.arrays_zip(F.regexp_extract_all(text, both, F.lit(1)).alias("gap"), F.regexp_extract_all(text, both, F.lit(2)).alias("value"))

    def step(seen: Column, x: Column) -> Column:
        start = seen["at"] + F.length(x["gap"])
        end = start + F.length(x["value"])
        return F.struct(end.alias("at"), F.concat(seen["spans"], F.array(F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value")))).alias("spans"))

    none = F.array().cast(f"array<{SPAN}>")
    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda seen: seen["spans"])
    return F.when(text.rlike(pattern.replace(r"\G|", "").replace(r"\2", r"\1")), found).otherwise(none)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    """The check that belongs to a kind, beyond its format."""
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda part: F.regexp_replace(part, "^0+", "0").rlike("^0?(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.length(_digits(value)).between(16, 19) & F.call_function("luhn_check", _digits(value))
    if kind == "phone":
        return F.length(_digits(value)).between(8, 15)
    return F.lit(True)


def _plain(kind: str, value: Column) -> Column:
    """A span as it would be written without disguise."""
    if kind != "email":
        return value
    signs = F.regexp_replace(value, r"\x20?[\[(](?:at|AT)[\])]\x20?", "@")
    return F.regexp_replace(F.regexp_replace(signs, r"\x20?[\[(](?:dot|DOT)[\])]\x20?", "."), r"\x20", "")


def _confirmed(kind: str, value: Column) -> Column:
    """Whether a span of any format stands for personal data of its kind."""
    plain = _plain(kind, value)
    if kind == "email":
        return plain.rlike(r"^[A-Za-z0-9][A-Za-z0-9._%+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}$")
    if kind == "phone":
        # Without a country code, area and exchange of a ten-digit number start with 2 to 9.
        return F.when(value.startswith("+"), _valid(kind, value)).otherwise(_digits(value).rlike("^[2-9][0-9]{2}[2-9][0-9]{6}$"))
    return _valid(kind, plain)


def base_spans(text: Column, kind: str) -> Column:
    return F.filter(_located(text, BASE[kind]), lambda s: _valid(kind, s["value"]))


def _features(text: Column, kind: str, span: Column) -> dict[str, Column]:
    start = F.greatest(span["start"] - CONTEXT, F.lit(0))
    before = F.substring(text, start + 1, span["start"] - start)
    after = F.substring(text, span["end"] + 1, F.lit(1))
    number = {
        "kind": F.lit(KINDS.index(kind)),
        "valid": _valid(kind, _plain(kind, span["value"])),
        "cue": before.rlike(CUES[kind]),
        "digits": F.length(_digits(span["value"])),
        "length": F.length(span["value"]),
        "joined": before.rlike(r"[\p{L}\p{N}]$") | after.rlike(r"[\p{L}\p{N}]"),
        "assigned": before.rlike("[=:/\"]\\s?$"),
    }
    return {name: value.cast("double") for name, value in number.items()}


def _overlaps(span: Column, others: Column) -> Column:
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def _tree(node, features: dict[str, Column]) -> Column:
    """A fitted tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    left = features[FEATURES[split.featureIndex()]] <= float(split.threshold())
    return F.when(left, _tree(node.leftChild(), features)).otherwise(_tree(node.rightChild(), features))


class SpanJudge:
    """Boosted trees and a threshold per kind; a kind without a threshold accepts no proposal."""

    def __init__(self, model=None, thresholds: dict[str, float] | None = None):
        self.model, self.thresholds = model, thresholds or {}

    def score(self, features: dict[str, Column]) -> Column:
        if self.model is None:
            return F.lit(0.0)
        trees = [w * _tree(t._call_java("rootNode"), features) for t, w in zip(self.model.trees, self.model.treeWeights)]
        return reduce(lambda a, b: a + b, trees)

    def accepted(self, text: Column, kind: str, base: Column) -> Column:
        """Proposed spans of a kind that the trees take for personal data, apart from base spans."""
        if kind not in self.thresholds:
            return F.array().cast(f"array<{SPAN}>")
        proposed = F.filter(_located(text, WIDER[kind]), lambda s: ~_overlaps(s, base))
        return F.filter(proposed, lambda s: self.score(_features(text, kind, s)) >= self.thresholds[kind])


def _examples(text: Column, kind: str) -> Column:
    """Features of every span that either format of a kind finds, and whether the checks confirm it."""

    def example(s: Column) -> Column:
        features = [value.alias(name) for name, value in _features(text, kind, s).items()]
        return F.struct(*features, _confirmed(kind, s["value"]).cast("double").alias("label"), F.xxhash64(text, s).alias("draw"))

    return F.transform(F.concat(_located(text, BASE[kind]), _located(text, WIDER[kind])), example)


def fit_judge(docs: DataFrame) -> SpanJudge:
    """Fit the trees on a bounded sample of proposals and the thresholds on those of all documents.

    About ``TRAINING_EXAMPLES`` are drawn from each kind's examples and from
    its counterexamples, so a kind that is rare in the table is learned too.
    """
    found = docs.select(F.inline_outer(F.concat(*(_examples(whole_text(), kind) for kind in KINDS))))
    rows = saved(found.where("kind is not null"))
    counts = rows.groupBy("kind", "label").count().collect()
    if not counts:
        return SpanJudge()
    part = F.pmod("draw", F.lit(1_000_000))
    drawn = [(F.col("kind") == c["kind"]) & (F.col("label") == c["label"]) & (part < 1_000_000 * TRAINING_EXAMPLES / c["count"]) for c in counts]
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows.where(reduce(Column.__or__, drawn)))
    # Where all proposals are of one sort, there is nothing to tell apart.
    judge = SpanJudge(GBTClassifier(maxIter=8, maxDepth=3, seed=7).fit(vectors) if len({c["label"] for c in counts}) == 2 else None)
    scored = rows.select("kind", "label", judge.score({f: F.col(f) for f in FEATURES}).alias("score"))
    levels = scored.groupBy("kind", "score").agg(F.sum("label").alias("right"), F.count(F.lit(1)).alias("n")).orderBy("kind", F.desc("score")).collect()
    for number, kind in enumerate(KINDS):
        right = n = 0
        for level in (x for x in levels if x["kind"] == number):
            right, n = right + level["right"], n + level["n"]
            if right >= (1 - FALSE_ALARMS) * n:
                judge.thresholds[kind] = level["score"] - 1e-9
    return judge


def personal_data(docs: DataFrame, judge: SpanJudge) -> DataFrame:
    """All columns of ``docs`` with an array ``base_<kind>`` and ``more_<kind>`` for each kind.

    A span is start, end and value.  Null and empty texts have none.
    """
    text = whole_text()
    base = docs.withColumns({f"base_{kind}": base_spans(text, kind) for kind in KINDS})
    return base.withColumns({f"more_{kind}": judge.accepted(text, kind, F.col(f"base_{kind}")) for kind in KINDS})


def redact(found: DataFrame) -> DataFrame:
    """Add ``redacted``: the text with every found span replaced by its kind in brackets."""

    def marked(kind: str) -> Column:
        found = F.concat(f"base_{kind}", f"more_{kind}")
        return F.transform(found, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(f"[{kind}]").alias("mark")))

    spans = F.concat(*map(marked, KINDS))
    text = whole_text()

    def step(seen: Column, s: Column) -> Column:
        ahead = F.substring(text, seen["at"] + 1, F.greatest(s["start"] - seen["at"], F.lit(0)))
        mark = F.when(s["start"] >= seen["at"], s["mark"]).otherwise("")
        return F.struct(F.greatest(seen["at"], s["end"]).alias("at"), F.concat(seen["out"], ahead, mark).alias("out"))

    rest = F.aggregate(F.array_sort(spans), F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step, lambda seen: F.concat(seen["out"], F.substring(text, seen["at"] + 1, F.length(text))))
    return found.withColumn("redacted", rest)
