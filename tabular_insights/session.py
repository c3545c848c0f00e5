"""Session helpers: the shared work folder and a local session for tests."""

from __future__ import annotations

import os
import tempfile

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

PACKAGE_FOLDER = "tabular_insights"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Saved models, keys and curated tables live below it, so every
    executor and the driver see the same files.  Only a local session
    (tests, a laptop) without the setting gets a fresh folder of its own;
    on a cluster a missing setting is an error, since a machine-local
    folder would not be seen by the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    made = tempfile.mkdtemp(prefix="tabular-insights-")
    spark.sparkContext.setCheckpointDir(made)
    spark.conf.set("spark.checkpoint.dir", made)
    return made


def work_root(spark: SparkSession) -> str:
    """Root of the library's saved tables inside the checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{PACKAGE_FOLDER}"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured like the cluster one, for tests and timing."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName("tabular-insights")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", os.environ.get("SPARK_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    checkpoint_dir(spark)
    return spark


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint of ``df`` into ``spark.checkpoint.dir``.

    An eager checkpoint runs the plan once to count and once more to write
    the files; persisting first lets the write read the cached blocks, so
    the plan is evaluated once.  The cache is dropped as soon as the files
    exist: the returned DataFrame reads the checkpoint, which survives the
    loss of any executor.
    """
    checkpoint_dir(df.sparkSession)
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = cached.checkpoint(eager=True)
    cached.unpersist()
    return out
