"""Label normalisation: white space of any kind is stripped, known
spellings are restored ignoring case, other values and nulls pass."""

from __future__ import annotations

from tabular_insights.functions.text import SEGMENTS, canonical, strip, trimmed_lower


def test_canonical_and_strip(spark):
    rows = [("\tenterprise \n",), ("  SMB",), ("Mid-market\r",), (" Other value ",), (None,), ("",)]
    df = spark.createDataFrame(rows, "v string")
    got = [
        (r["c"], r["s"], r["l"])
        for r in df.select(canonical("v", SEGMENTS).alias("c"), strip("v").alias("s"), trimmed_lower("v").alias("l")).collect()
    ]
    assert got == [
        ("Enterprise", "enterprise", "enterprise"),
        ("SMB", "SMB", "smb"),
        ("Mid-Market", "Mid-market", "mid-market"),
        ("Other value", "Other value", "other value"),
        (None, None, None),
        ("", "", ""),
    ]
