"""File round trips: tables written as bounded CSV files or JSON lines and
read back with the written schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabular_insights.sources import files, store
from tabular_insights.sources.tables import read_table


def csv_roundtrip(spark: SparkSession, sf_dir: str, max_rows: int = 1000, compression: str | None = None) -> DataFrame:
    """Subscriber facts as CSV files of at most ``max_rows`` rows, read back."""
    facts = read_table(spark, sf_dir, "subscriber_facts")
    path = f"{store.run_dir(spark, 'csv_roundtrip', store.new_run_id())}/csv"
    files.write_csv(facts, path, max_rows=max_rows, compression=compression)
    return files.read_csv(spark, path, facts.schema)


def json_roundtrip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Prospects as JSON lines, read back with the same schema."""
    prospects = read_table(spark, sf_dir, "prospects")
    path = f"{store.run_dir(spark, 'json_roundtrip', store.new_run_id())}/json"
    files.write_json(prospects, path)
    return files.read_json(spark, path, prospects.schema)


# A round trip returns its input table unchanged (as a multiset).
SUBSCRIBER_FACTS_ROUNDTRIP_SQL = "select * from subscriber_facts"
PROSPECTS_ROUNDTRIP_SQL = "select * from prospects"
