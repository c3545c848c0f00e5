"""Saved runs: concurrent writers to the registry and logs lose nothing."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from tabular_insights.sources import store


def test_concurrent_registrations_all_land(spark):
    job = f"concurrency-{store.new_run_id()}"
    ids = [store.new_run_id() for _ in range(8)]
    with ThreadPoolExecutor(max_workers=8) as pool:
        list(pool.map(lambda rid: store.register_run(spark, job, rid, "k", ["t"]), ids))
    got = store.read_rows(spark, store.registry_dir(spark), store._REGISTRY_SCHEMA).filter(F.col("job") == job)
    assert sorted(r["run_id"] for r in got.collect()) == sorted(ids)
    assert store.latest_run(spark, job, "k")["run_id"] in ids
    assert store.find_run(spark, ids[3])["job"] == job


def test_split_tables_read_back_apart(spark):
    df = spark.createDataFrame([(1, None), (2, "bad"), (3, None)], "id long, reason string")
    clean = df.filter("reason is null").select("id")
    quarantine = df.filter("reason is not null")
    empty = df.filter("id > 10")
    job, rid = "split-test", store.new_run_id()
    store.save_split(spark, job, rid, {"clean": clean, "quarantine": quarantine, "none": empty}, "k")
    assert sorted(r["id"] for r in store.load_table(spark, rid, "clean").collect()) == [1, 3]
    q = store.load_table(spark, rid, "quarantine")
    assert q.columns == ["id", "reason"] and [tuple(r) for r in q.collect()] == [(2, "bad")]
    n = store.load_table(spark, rid, "none")
    assert n.columns == ["id", "reason"] and n.count() == 0
    assert set(store.load_run_tables(spark, rid)) == {"clean", "quarantine", "none"}


def test_dataset_key_follows_input_files(spark, small, tmp_path):
    folder = str(tmp_path)
    spark.read.parquet(f"{small}/markets.parquet").write.parquet(f"{folder}/markets.parquet")
    first = store.dataset_key(spark, folder, ["markets"])
    assert store.dataset_key(spark, folder, ["markets"]) == first
    # New files under the same path make a new key, so saved results of
    # the old files are not reused.
    spark.read.parquet(f"{small}/markets.parquet").limit(5).write.mode("append").parquet(f"{folder}/markets.parquet")
    assert store.dataset_key(spark, folder, ["markets"]) != first
    assert store.dataset_key(spark, folder, ["missing_table"]) != first
