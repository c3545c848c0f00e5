"""Streaming jobs converge to their batch answers across stops, restarts,
replayed files and late rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from reference_rows import same_rows
from tabular_insights.plans import curate
from tabular_insights.sources.tables import SCHEMAS, read_table
from tabular_insights.streaming import change_merge, facts_rollup
from tabular_insights.streaming.sinks import folder_stream


def _drop_slices(spark, df, order_col, folder, parts):
    """Write ``df`` as ``parts`` Parquet files in arrival order, one per slice."""
    # One ordered window over a small test table, to cut it into arrival slices.
    ranked = df.withColumn("_slice", F.ntile(parts).over(Window.orderBy(order_col, df.columns[0])))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_slice") == i).drop("_slice").coalesce(1).write.parquet(os.path.join(folder, f"part{i:02d}"))
    return [os.path.join(folder, f"part{i:02d}") for i in range(1, parts + 1)]


def test_rollup_survives_restart_and_late_rows(spark, odd):
    facts = read_table(spark, odd, "subscriber_facts")
    work = tempfile.mkdtemp(prefix="rollup-test-")
    staged = os.path.join(work, "staged")
    slices = _drop_slices(spark, facts, "recorded_at", staged, 4)
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    target, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")

    def deliver(i):
        src = slices[i]
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(inbox, f"s{i}-{name}"))

    deliver(0)
    deliver(1)
    facts_rollup.start_rollup(spark, folder_stream(spark, inbox, SCHEMAS["subscriber_facts"]), target, ckpt)
    # A stop, then the rest arrives (including late restatements) and the
    # job resumes from its checkpoint; the first slice is also delivered again.
    deliver(2)
    deliver(3)
    for name in os.listdir(slices[0]):
        if name.endswith(".parquet"):
            os.link(os.path.join(slices[0], name), os.path.join(inbox, f"again-{name}"))
    facts_rollup.start_rollup(spark, folder_stream(spark, inbox, SCHEMAS["subscriber_facts"]), target, ckpt)
    ok, why = same_rows(facts_rollup.rollup_result(spark, target), facts_rollup.MONTHLY_TOTALS_SQL, odd)
    assert ok, why


def test_a_batch_changes_only_facts_that_it_makes_newer(spark):
    schema = SCHEMAS["subscriber_facts"]

    def facts(*rows):
        return spark.createDataFrame([(i, dt.date(2025, 1, 1), account, 1, "TV Basic", lines, 0.0, 0.0, 0.0, lines, dt.datetime(2025, 2, day)) for i, account, lines, day in rows], schema)

    first = facts_rollup.fact_deltas(facts((1, 7, 5.0, 1), (2, 8, 6.0, 3)), None)
    # A restatement of account 7, a copy and an older row of account 8, and a new account.
    second = facts_rollup.fact_deltas(facts((3, 7, 9.0, 2), (2, 8, 6.0, 3), (4, 8, 1.0, 2), (5, 9, 2.0, 1)), first)
    assert sorted((r.fact_id, r.sign) for r in first.collect()) == [(1, 1), (2, 1)]
    assert sorted((r.fact_id, r.sign) for r in second.collect()) == [(1, -1), (3, 1), (5, 1)]


def test_change_stream_merge_equals_batch_merge(spark, odd):
    prospects = read_table(spark, odd, "prospects")
    changes = read_table(spark, odd, "prospect_changes")
    work = tempfile.mkdtemp(prefix="merge-test-")
    slices = _drop_slices(spark, changes, "received_at", os.path.join(work, "staged"), 3)
    target, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")
    stream = spark.readStream.schema(SCHEMAS["prospect_changes"]).option("maxFilesPerTrigger", 1).parquet(
        os.path.join(work, "staged", "part*")
    )
    change_merge.start_merge(spark, stream, target, ckpt)
    got = change_merge.current_prospects(spark, prospects, target)
    want, _ = curate.merge_changes(prospects, changes)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    assert len(slices) == 3


def test_stream_scores_equal_batch_scores(spark, small):
    from tabular_insights.plans.propensity_jobs import complete_prospects, latest_model
    from tabular_insights.streaming import scoring

    run = latest_model(spark, small)
    prospects = read_table(spark, small, "prospects")
    work = tempfile.mkdtemp(prefix="score-test-")
    slices = _drop_slices(spark, prospects, "created_at", os.path.join(work, "staged"), 3)
    inbox = os.path.join(work, "inbox")
    os.makedirs(inbox)
    target, ckpt = os.path.join(work, "out"), os.path.join(work, "ckpt")

    def deliver(i, tag):
        for name in os.listdir(slices[i]):
            if name.endswith(".parquet"):
                os.link(os.path.join(slices[i], name), os.path.join(inbox, f"{tag}-{name}"))

    deliver(0, "a")
    scoring.start_scoring(spark, folder_stream(spark, inbox, SCHEMAS["prospects"]), run, target, ckpt)
    deliver(1, "b")
    deliver(2, "c")
    deliver(0, "again")
    scoring.start_scoring(spark, folder_stream(spark, inbox, SCHEMAS["prospects"]), run, target, ckpt)
    got = sorted(map(tuple, scoring.collected_scores(spark, target).collect()))
    want = sorted(map(tuple, run.score(complete_prospects(prospects)).collect()))
    assert got == want
