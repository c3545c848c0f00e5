"""Score prospects arriving as a stream with a saved conversion model.

Scoring is a projection of the saved encoder and model, so each
micro-batch is scored independently and written once per batch id.  A
streaming deduplication on prospect_id (Spark's state store) lets each
prospect through once, so a slice delivered again adds no rows and the
collected scores equal one batch scoring of the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabular_insights.plans.propensity_jobs import PropensityRun, complete_prospects, latest_model
from tabular_insights.sources import store
from tabular_insights.sources.tables import SCHEMAS
from tabular_insights.streaming.sinks import BatchTable, run_available, table_stream


def start_scoring(spark: SparkSession, stream: DataFrame, run: PropensityRun, target: str, checkpoint: str):
    table = BatchTable(spark, f"{target}/scores")

    def score_batch(batch: DataFrame, batch_id: int) -> DataFrame:
        return run.score(complete_prospects(batch))

    fresh = stream.dropDuplicates(["prospect_id"])
    return run_available(fresh.writeStream.foreachBatch(table.sink(score_batch)), checkpoint)


def collected_scores(spark: SparkSession, target: str) -> DataFrame:
    """Scores of every committed batch, one row per prospect."""
    t = BatchTable(spark, f"{target}/scores").read()
    if t is None:
        return spark.createDataFrame([], "prospect_id bigint, y_pred double")
    return t.select("prospect_id", "y_pred")


def propensity_score_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    run = latest_model(spark, sf_dir)
    base = store.run_dir(spark, "propensity_score_stream", store.new_run_id())
    stream = table_stream(spark, sf_dir, "prospects", SCHEMAS["prospects"])
    start_scoring(spark, stream, run, base, f"{base}/checkpoint")
    return collected_scores(spark, base)
