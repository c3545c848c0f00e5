"""Masking laws: restore inverts export, keys reload unchanged, unknown
ids fail, unseen values are reported and tokenised."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from tabular_insights.operators import masking as mk
from tabular_insights.plans import masked
from tabular_insights.sources import store
from tabular_insights.sources.tables import read_table


def test_restore_inverts_export(spark, small):
    p = read_table(spark, small, "prospects")
    restored = {r["prospect_id"]: r for r in masked.masked_restore(spark, small).collect()}
    orig = {r["prospect_id"]: r for r in p.collect()}
    assert set(restored) == set(orig)
    for pid, o in orig.items():
        r = restored[pid]
        assert r["segment"] == o["segment"] and r["source_type"] == o["source_type"]
        assert r["trial_request"] == (None if o["trial_request"] is None else int(o["trial_request"]))
        for c in masked.PROSPECT_ROLES.numerical:
            v = o[c]
            if v is None or (isinstance(v, float) and math.isnan(v)):
                assert r[c] is None
            else:
                assert r[c] == pytest.approx(float(v), rel=1e-9, abs=1e-6)


def test_export_shape_and_tokens(spark, small):
    out = masked.masked_export(spark, small)
    assert out.columns == ["record_token", *[f"X_{i}" for i in range(8)]]
    assert out.select("record_token").distinct().count() == out.count()
    nulls = read_table(spark, small, "prospects").filter(F.col("segment").isNull()).count()
    assert out.filter(F.col("X_0").isNull()).count() == nulls


def test_keys_roundtrip_and_unknown_id(spark, small):
    scales = {r["column_name"]: (r["mean"], r["stdev"]) for r in masked.keys_roundtrip(spark, small).collect()}
    p = read_table(spark, small, "prospects").toPandas()
    for c in masked.PROSPECT_ROLES.numerical:
        v = p[c].astype(float).dropna()
        assert scales[c][0] == pytest.approx(v.mean())
        assert scales[c][1] == pytest.approx(v.std(ddof=1))
    with pytest.raises(store.UnknownRun):
        masked.load_keys(spark, "no-such-model")


def test_extend_reports_unseen_values(spark):
    # Made-up rows for the test: the newer rows carry one spelling the older lack.
    older = spark.createDataFrame(
        [(1, "SMB", "Web Form", 1, 2, 3, 10, 5.0, True), (2, "Startup", None, 2, 3, 4, 20, 7.0, False)],
        "prospect_id long, segment string, source_type string, nb_sales_activities int, nb_contacts int, "
        "demo_requests int, nb_employees int, annual_revenue double, trial_request boolean",
    )
    newer = spark.createDataFrame(
        [(3, " smb", "Web Form", 1, 1, 1, 5, 1.0, True), (4, " smb", "Partner", 1, 1, 1, 5, float("nan"), True),
         (5, None, "Partner", 1, 1, 1, 5, 1.0, True)],
        older.schema,
    )
    masked_rows, report, keys = masked.extend_masked(spark, older, newer)
    assert sorted(tuple(r) for r in report.collect()) == [("segment", " smb", 1)]
    assert masked_rows.count() == 1
    tokens = {r["value"] for r in keys.categories.collect()}
    assert " smb" in tokens and "Partner" not in tokens


def test_null_has_no_token(spark):
    df = spark.createDataFrame([("a",), (None,)], "c string")
    keys = mk.category_keys(df, ["c"], "secret-for-test")
    assert keys.count() == 1
    enc = mk.encode_categories(df, ["c"], "secret-for-test").collect()
    assert sum(r["c"] is None for r in enc) == 1
