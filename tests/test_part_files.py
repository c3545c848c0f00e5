"""Tables stored as folders of part files, and values that empty fields must keep."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tabular_insights.operators import clustering as cl
from tabular_insights.operators import trees
from tabular_insights.operators.mix import Transform
from tabular_insights.sources import files
from tabular_insights.streaming.running_profile import running_profile, start_running_profile
from tabular_insights.streaming.sinks import BatchTable, table_stream


def test_running_profile_of_part_files_counts_each_row_once(spark, tmp_path):
    points = spark.range(40).select(F.col("id"), (F.col("id") % 2 * 10.0).alias("x"))
    points.repartition(4).write.parquet(str(tmp_path / "points.parquet"))
    points.where("id < 7").coalesce(1).write.mode("append").parquet(str(tmp_path / "points.parquet"))
    stream = table_stream(spark, str(tmp_path), "points", points.schema)
    start_running_profile(spark, stream, "id", ["x"], [[0.0], [10.0]], str(tmp_path / "out"), str(tmp_path / "state"))
    assert {tuple(r) for r in running_profile(spark, str(tmp_path / "out"), ["x"]).collect()} == {(0, 20, 0.0), (1, 20, 10.0)}


def test_small_part_files_share_a_batch(spark, tmp_path):
    points = spark.range(40).select(F.col("id"), (F.col("id") % 2 * 10.0).alias("x"))
    points.repartition(4).write.parquet(str(tmp_path / "points.parquet"))
    for name, options, batches in (("shared", {}, 1), ("single", {"max_bytes": 1}, 4)):
        stream = table_stream(spark, str(tmp_path), "points", points.schema, **options)
        out = str(tmp_path / name)
        start_running_profile(spark, stream, "id", ["x"], [[0.0], [10.0]], out, f"{out}/state")
        assert len(BatchTable(spark, f"{out}/profile").commits()) == batches
        assert {tuple(r) for r in running_profile(spark, out, ["x"]).collect()} == {(0, 20, 0.0), (1, 20, 10.0)}


def test_a_single_file_streams_too(spark, small, tmp_path):
    schema = spark.read.parquet(f"{small}/markets.parquet").schema
    query = table_stream(spark, small, "markets", schema).writeStream.format("memory").queryName("one_file").trigger(availableNow=True).option("checkpointLocation", str(tmp_path)).start()
    query.awaitTermination()
    assert spark.table("one_file").count() == 60


def test_a_hundred_centres(spark):
    index, distance = cl.nearest_centre(["x"], [[float(i)] for i in range(100)])
    rows = spark.range(100).select((F.col("id") + 0.25).alias("x")).select("x", index.alias("i"), distance.alias("d")).collect()
    assert all(r.i == int(r.x) and r.d == pytest.approx(0.25) for r in rows)


def test_saved_centres_give_the_labels_again(spark):
    points = spark.range(90).select("id", (F.when(F.col("id") < 10, 50.0).when(F.col("id") < 40, 0.0).otherwise(20.0) + F.col("id") % 3 * 0.1).alias("x"))
    labels, model = cl.kmeans(points, ["x"], 3, "id")
    assert sorted(labels.collect()) == sorted(model.assign(points, "id").select("id", "cluster_id").collect())
    assert [round(c[0]) for c in model.centres] == [20, 0, 50]


def test_empty_strings_and_nulls_survive_csv(spark, tmp_path):
    rows = [(1, ""), (2, None), (3, ' "x" ')]
    table = spark.createDataFrame(rows, "id int, s string")
    files.write_csv(table, str(tmp_path / "t"))
    assert sorted(map(tuple, files.read_csv(spark, str(tmp_path / "t"), table.schema).collect())) == rows


def test_refunds_reduce_what_is_carried_over(spark):
    spend = spark.createDataFrame([("g", 1, 10.0), ("g", 2, -4.0), ("g", 3, 0.0)], "geo string, week int, spend double")
    got = spend.select("week", Transform("geometric", 0.5, 1.0).stock(F.col("spend"), "geo", "week").alias("s")).orderBy("week").collect()
    assert [r.s for r in got] == pytest.approx([10.0, 1.0, 0.5])


def test_best_leaf_is_split_first(spark):
    # Gains lie in the right half only, so all four leaves but one belong there.
    rows = [(float(x), 0.01 * (x % 2) if x < 8 else (100.0 if x < 10 else -50.0 if x < 12 else 300.0 if x < 14 else 10.0)) for x in range(16)]
    df = spark.createDataFrame(rows, "x double, y double")
    cuts = [[x + 0.5 for x in range(15)]]
    tree = trees.grow_tree(trees.with_bins(df, ["x"], cuts), ["x"], cuts, -F.col("y"), F.lit(1.0), lam=0.0, max_leaves=4)
    splits = sorted(n[2] for n in tree.nodes.values() if n[0] == "split")
    assert len(splits) == 3 and min(splits) > 7
