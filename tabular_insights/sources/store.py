"""Saved runs: result tables, models and keys stored under a run id.

A run is a folder ``<root>/<job>/<run_id>`` holding one Parquet table per
result plus any model folders.  An append-only registry table records
every finished run with the identity of its input, so later jobs can find
the latest model for a dataset without listing folders, and nothing is
ever overwritten in place: a new run is a new folder.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabular_insights.session import work_root
from tabular_insights.sources.tables import table_path

_REGISTRY_SCHEMA = T.StructType(
    [
        T.StructField("job", T.StringType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("data_key", T.StringType()),
        T.StructField("tables", T.StringType()),
        T.StructField("meta", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType()),
    ]
)


#: Raised when what a run saves changes, so that runs saved before are not picked up.
LAYOUT = 2


class UnknownRun(KeyError):
    """No saved run has the requested id."""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


#: Folders that this process wrote and may remove again.
_own_paths: set[str] = set()


def write_own(df: DataFrame, path: str) -> None:
    """Write a new Parquet folder that this process may remove later."""
    df.write.mode("errorifexists").parquet(path)
    _own_paths.add(path)


def remove_own_path(spark: SparkSession, path: str) -> bool:
    """Delete a folder that this process wrote with :func:`write_own`; any other is left alone."""
    if path not in _own_paths:
        return False
    p, fs = _fs_path(spark, path)
    fs.delete(p, True)
    _own_paths.discard(path)
    return True


def append_rows(df: DataFrame, folder: str) -> None:
    """Add rows to an append-only log folder.

    Every call writes its own uniquely named subfolder, so concurrent
    writers never share a staging directory (a plain Parquet append to one
    folder does, and one writer's commit can remove another's files).
    """
    df.coalesce(1).write.mode("errorifexists").parquet(f"{folder.rstrip('/')}/{uuid.uuid4().hex}")


def read_rows(spark: SparkSession, folder: str, schema: T.StructType | str) -> DataFrame:
    """Every row appended to ``folder`` by :func:`append_rows`."""
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def data_key(*parts: object) -> str:
    """Stable identity of a job's input and parameters."""
    text = json.dumps([str(p) for p in parts])
    return hashlib.sha1(text.encode("utf-8")).hexdigest()[:20]


def input_fingerprint(spark: SparkSession, base_dir: str, tables: list[str]) -> str:
    """Identity of the files behind ``tables``: path, length and
    modification time of every file, from a metadata listing (no data
    read).  New, replaced or removed files give a new fingerprint."""
    parts: list[str] = []
    for t in sorted(tables):
        path, fs = _fs_path(spark, table_path(base_dir, t))
        if not fs.exists(path):
            parts.append(f"{t}:missing")
            continue
        files = fs.listFiles(path, True)
        while files.hasNext():
            st = files.next()
            parts.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
    return data_key(*sorted(parts))


def dataset_key(spark: SparkSession, base_dir: str, tables: list[str], *extra: object) -> str:
    """Key under which results derived from ``tables`` of ``base_dir`` are
    saved and looked up again: a saved result is reused only while its
    input files are unchanged."""
    return data_key(LAYOUT, base_dir, input_fingerprint(spark, base_dir, tables), *extra)


def new_run_id() -> str:
    return uuid.uuid4().hex


def run_dir(spark: SparkSession, job: str, run_id: str) -> str:
    return f"{work_root(spark)}/{job}/{run_id}"


def registry_dir(spark: SparkSession) -> str:
    return f"{work_root(spark)}/_registry"


def register_run(
    spark: SparkSession,
    job: str,
    run_id: str,
    key: str,
    tables: list[str],
    meta: dict | None = None,
) -> None:
    """Append one row to the registry once every table of the run is written."""
    row = (
        job,
        run_id,
        key,
        json.dumps(sorted(tables)),
        json.dumps(meta or {}, sort_keys=True, default=str),
        _dt.datetime.now(_dt.UTC).replace(tzinfo=None),
    )
    append_rows(spark.createDataFrame([row], _REGISTRY_SCHEMA), registry_dir(spark))


def save_tables(
    spark: SparkSession,
    job: str,
    run_id: str,
    tables: dict[str, DataFrame],
    key: str,
    meta: dict | None = None,
) -> str:
    """Write every table of a run, then register it; returns the run folder."""
    base = run_dir(spark, job, run_id)
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{base}/{name}")
    register_run(spark, job, run_id, key, list(tables), meta)
    return base


SPLIT_FOLDER = "split"
SPLIT_COLUMN = "result_table"


def save_split(
    spark: SparkSession,
    job: str,
    run_id: str,
    tables: dict[str, DataFrame],
    key: str,
    meta: dict | None = None,
) -> str:
    """Write result tables that are filters of one plan in a single pass.

    ``tables`` maps names to DataFrames with the same lineage (a clean part
    and a quarantine, say); their union is written once, partitioned by
    the table name, so the shared work (scans, shuffles) runs once rather
    than once per table.  Columns missing from a table are null in it and
    dropped again on load.  Returns the run folder.
    """
    base = run_dir(spark, job, run_id)
    parts = [df.withColumn(SPLIT_COLUMN, F.lit(name)) for name, df in tables.items()]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p, allowMissingColumns=True)
    union.write.mode("errorifexists").partitionBy(SPLIT_COLUMN).parquet(f"{base}/{SPLIT_FOLDER}")
    columns = {name: df.columns for name, df in tables.items()}
    register_run(
        spark, job, run_id, key, list(tables), {**(meta or {}), "split_columns": columns, "split_schema": union.schema.json()}
    )
    return base


def _read_saved(spark: SparkSession, info: dict, name: str) -> DataFrame:
    base = run_dir(spark, info["job"], info["run_id"])
    meta = json.loads(info["meta"] or "{}")
    split = meta.get("split_columns")
    if split:
        # Partition pruning reads only this table's folder; a table with no
        # rows has no folder and reads back empty with its columns.
        schema = T.StructType.fromJson(json.loads(meta["split_schema"]))
        whole = spark.read.schema(schema).parquet(f"{base}/{SPLIT_FOLDER}")
        return whole.filter(F.col(SPLIT_COLUMN) == name).select(*split[name])
    return spark.read.parquet(f"{base}/{name}")


def find_run(spark: SparkSession, run_id: str) -> dict:
    """Registry row of ``run_id``; raises :class:`UnknownRun` when absent."""
    if not path_exists(spark, registry_dir(spark)):
        raise UnknownRun(run_id)
    rows = (
        read_rows(spark, registry_dir(spark), _REGISTRY_SCHEMA)
        .filter(F.col("run_id") == run_id)
        .limit(1)
        .collect()
    )
    if not rows:
        raise UnknownRun(run_id)
    return rows[0].asDict()


def latest_run(spark: SparkSession, job: str, key: str) -> dict | None:
    """Most recent registered run of ``job`` on input ``key``, or None."""
    if not path_exists(spark, registry_dir(spark)):
        return None
    rows = (
        read_rows(spark, registry_dir(spark), _REGISTRY_SCHEMA)
        .filter((F.col("job") == job) & (F.col("data_key") == key))
        .orderBy(F.col("created_at").desc(), F.col("run_id").desc())
        .limit(1)
        .collect()
    )
    return rows[0].asDict() if rows else None


def load_table(spark: SparkSession, run_id: str, name: str) -> DataFrame:
    """One saved table of a finished run, exactly as written."""
    info = find_run(spark, run_id)
    if name not in json.loads(info["tables"]):
        raise KeyError(f"run {run_id} saved no table {name!r}")
    return _read_saved(spark, info, name)


def load_run_tables(spark: SparkSession, run_id: str) -> dict[str, DataFrame]:
    info = find_run(spark, run_id)
    return {n: _read_saved(spark, info, n) for n in json.loads(info["tables"])}
