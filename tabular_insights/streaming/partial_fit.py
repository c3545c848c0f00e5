"""k-means continued chunk by chunk as prospects arrive.

Each micro-batch loads the centres saved after the previous batch (with
the standardising moments fitted on the first chunk and the growing list
of segment levels), assigns the chunk to its nearest centres and moves
each centre by a count-weighted average.  The new state is saved under
the batch id, so a stop and restart resumes from the last saved centres
and a replayed batch finds its state already written.
"""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabular_insights.functions.text import SEGMENTS, canonical
from tabular_insights.operators import clustering as cl
from tabular_insights.operators import features as feat
from tabular_insights.sources import store
from tabular_insights.sources.tables import SCHEMAS, read_table
from tabular_insights.streaming.sinks import BatchTable, run_available, table_stream

NUMERICAL = ("nb_sales_activities", "nb_contacts", "demo_requests", "nb_employees", "annual_revenue")
ID = "prospect_id"
#: Bytes of files in one chunk of a stored table.
CHUNK_BYTES = 64 << 20


def _rows(df: DataFrame) -> DataFrame:
    return feat.complete_rows(df, ["segment", *NUMERICAL], NUMERICAL).withColumn("segment", canonical("segment", SEGMENTS))


def _design(df: DataFrame, state: dict) -> tuple[DataFrame, list[str]]:
    enc = feat.FeatureEncoder(("segment",), NUMERICAL, (), {"segment": state["levels"]}, {}, state["moments"], True)
    names = enc.names()
    return enc.design(df, keep=[ID]).select(ID, *[F.col(f"f_{i}").alias(f"c{i}") for i in range(len(names))]), [f"c{i}" for i in range(len(names))]


def step(state: dict | None, chunk: DataFrame, k: int) -> dict | None:
    """The state after one chunk (None while no complete row has arrived)."""
    rows = _rows(chunk)
    if state is None:
        if rows.limit(1).count() == 0:
            return None
        enc = feat.fit_encoder(rows, ("segment",), NUMERICAL, (), {})
        state = {"moments": enc.moments, "levels": enc.levels["segment"], "centres": None, "counts": [0.0] * k}
    else:
        new = [r["v"] for r in rows.select(F.col("segment").alias("v")).distinct().collect() if r["v"] not in state["levels"]]
        if new:
            state = dict(state)
            state["levels"] = state["levels"] + sorted(new)
            state["centres"] = [c + [0.0] * len(new) for c in state["centres"]]
    design, cols = _design(rows, state)
    if state["centres"] is None:
        state["centres"] = cl.farthest_first(design, cols, k, ID).tolist()
    centres, counts = cl.minibatch_update(design, cols, np.array(state["centres"]), np.array(state["counts"]))
    return {**state, "centres": centres.tolist(), "counts": counts.tolist()}


def start_partial_fit(spark: SparkSession, stream: DataFrame, target: str, checkpoint: str, k: int = 3):
    table = BatchTable(spark, f"{target}/state")

    def update(batch: DataFrame, batch_id: int) -> DataFrame | None:
        prev = table.latest()
        state = json.loads(prev[1].first()["state"]) if prev else None
        new = step(state, batch, k)
        if new is None:
            return None
        return spark.createDataFrame([(json.dumps(new),)], "state string")

    return run_available(stream.writeStream.foreachBatch(table.sink(update)), checkpoint)


def final_labels(spark: SparkSession, prospects: DataFrame, target: str) -> DataFrame:
    latest = BatchTable(spark, f"{target}/state").latest()
    if latest is None:
        return spark.createDataFrame([], "prospect_id bigint, cluster_id int")
    state = json.loads(latest[1].first()["state"])
    design, cols = _design(_rows(prospects), state)
    idx, _ = cl.nearest_centre(cols, state["centres"])
    return design.select(ID, idx.alias("cluster_id"))


def cluster_partial_fit_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    base = store.run_dir(spark, "cluster_partial_fit_stream", store.new_run_id())
    stream = table_stream(spark, sf_dir, "prospects", SCHEMAS["prospects"], CHUNK_BYTES)
    start_partial_fit(spark, stream, base, f"{base}/checkpoint")
    return final_labels(spark, read_table(spark, sf_dir, "prospects"), base)
