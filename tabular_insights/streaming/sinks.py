"""Stream sources over Parquet folders and an idempotent batch sink.

The sink writes every micro-batch into its own attempt folder and then
appends a row to a commit log.  A batch already in the log is skipped
when Spark replays it after a restart; an attempt that failed before its
commit is simply never read.  Nothing is overwritten or deleted, so the
sink is safe on any shared file system.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabular_insights.sources import store

COMMIT_SCHEMA = "batch_id long, path string, rows long, committed_at timestamp_ntz"


#: Bytes of files that a micro-batch over a table takes.  Its fixed cost then
#: comes once per so much data, not once per part file.
BATCH_BYTES = 1 << 30


def table_stream(spark: SparkSession, base_dir: str, name: str, schema: T.StructType, max_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream table ``name`` of ``base_dir``, stored as one Parquet file or a folder of part files."""
    # A pattern that only the table itself matches: a plain path would have to be a folder.
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes).parquet(f"{base_dir}/{name}.parque[t]")


def folder_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int = 1) -> DataFrame:
    """Stream every Parquet file dropped into ``path``, oldest first."""
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).option("latestFirst", "false").parquet(path)


class BatchTable:
    """A table made of committed micro-batch outputs."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @property
    def log(self) -> str:
        return f"{self.path}/_commits"

    def commits(self) -> list:
        if not store.path_exists(self.spark, self.log):
            return []
        rows = store.read_rows(self.spark, self.log, COMMIT_SCHEMA).collect()
        first: dict[int, object] = {}
        for r in sorted(rows, key=lambda r: (r["batch_id"], r["committed_at"])):
            first.setdefault(r["batch_id"], r)
        return [first[b] for b in sorted(first)]

    def committed(self, batch_id: int) -> bool:
        if not store.path_exists(self.spark, self.log):
            return False
        return store.read_rows(self.spark, self.log, COMMIT_SCHEMA).filter(F.col("batch_id") == batch_id).limit(1).count() > 0

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write one batch once; returns False when it was already committed."""
        if self.committed(batch_id):
            return False
        attempt = f"{self.path}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        df.write.mode("errorifexists").parquet(attempt)
        n = self.spark.read.parquet(attempt).count()
        now = _dt.datetime.now(_dt.UTC).replace(tzinfo=None)
        store.append_rows(self.spark.createDataFrame([(batch_id, attempt, n, now)], COMMIT_SCHEMA), self.log)
        return True

    def read(self, schema: T.StructType | str | None = None) -> DataFrame | None:
        """All committed batches with a ``batch_id`` column; None when empty."""
        paths = [c["path"] for c in self.commits() if c["rows"] > 0]
        if not paths:
            return None
        # batch_id and attempt come back as partition columns of the paths.
        return self.spark.read.option("basePath", self.path).parquet(*paths).drop("attempt").withColumn(
            "batch_id", F.col("batch_id").cast("long")
        )

    def latest(self) -> tuple[int, DataFrame] | None:
        c = self.commits()
        if not c:
            return None
        return c[-1]["batch_id"], self.spark.read.parquet(c[-1]["path"])

    def sink(self, transform: Callable[[DataFrame, int], DataFrame | None] | None = None):
        """A ``foreachBatch`` function writing ``transform(batch)`` once per batch id."""

        def run(batch: DataFrame, batch_id: int) -> None:
            if self.committed(batch_id):
                return
            out = transform(batch, batch_id) if transform else batch
            if out is not None:
                self.write(out, batch_id)

        return run


def run_available(query_builder, checkpoint: str):
    """Start a stream over everything available now and wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q
