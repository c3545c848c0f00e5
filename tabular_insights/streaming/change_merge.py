"""Keep prospects current from the change feed read as a stream.

A streaming aggregation keeps, per prospect, the change summary of
:func:`change_summary` in Spark's state store: maxima over
(changed_at, change_id), so late changes land in their place and
repeated deliveries change nothing.  Each micro-batch's updated summaries
go to an idempotent batch table; the current state is the latest summary
per prospect applied to the starting prospects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabular_insights.plans.curate import apply_summary, change_summary
from tabular_insights.sources import store
from tabular_insights.sources.tables import SCHEMAS, read_table
from tabular_insights.streaming.sinks import BatchTable, run_available, table_stream


def start_merge(spark: SparkSession, changes_stream: DataFrame, target: str, checkpoint: str):
    """Run the merge over the stream's available data (resumes from ``checkpoint``)."""
    # Summaries of unknown prospects are kept too: the final left join from
    # the prospects ignores them, and no join runs per micro-batch.
    summary = change_summary(changes_stream)
    table = BatchTable(spark, f"{target}/summaries")
    writer = summary.writeStream.outputMode("update").foreachBatch(table.sink())
    return run_available(writer, checkpoint)


def current_prospects(spark: SparkSession, prospects: DataFrame, target: str) -> DataFrame:
    """Starting prospects with the latest summary of each applied."""
    table = BatchTable(spark, f"{target}/summaries").read()
    if table is None:
        return apply_summary(prospects, change_summary(spark.createDataFrame([], SCHEMAS["prospect_changes"])))
    w = Window.partitionBy("prospect_id").orderBy(F.col("batch_id").desc())
    latest = table.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "batch_id")
    return apply_summary(prospects, latest)


def prospect_change_stream_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    prospects = read_table(spark, sf_dir, "prospects")
    base = store.run_dir(spark, "prospect_change_stream_merge", store.new_run_id())
    stream = table_stream(spark, sf_dir, "prospect_changes", SCHEMAS["prospect_changes"])
    start_merge(spark, stream, base, f"{base}/checkpoint")
    return current_prospects(spark, prospects, base)
