"""Spark session defaults for visitlens jobs.

Clusters bring their own session; these defaults serve local runs and tests.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "visitlens", driver_memory: str = "16g", checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with AQE on, the UI off and a wall-clock UTC time zone.

    Stored models and registries are found again by sessions with the same ``checkpoint_dir``; it is a
    temporary folder if not given.
    """
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
               .config("spark.driver.memory", driver_memory)
               .config("spark.checkpoint.dir", checkpoint_dir or tempfile.mkdtemp(prefix="visitlens-ckpt-")))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name a shared folder and is used as is; a
    missing setting is an error, never a machine-local temporary folder.  Only a
    local-mode session without the setting gets a temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder on shared storage")
        configured = tempfile.mkdtemp(prefix="visitlens-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def store_dir(spark: SparkSession) -> str:
    """The folder for results that later sessions look for: the one that ``spark.checkpoint.dir`` names.

    Spark's own checkpoints lie in a folder below it with a new name in every session.
    """
    current = ensure_checkpoint_dir(spark)
    return spark.sparkContext.getConf().get("spark.checkpoint.dir", None) or current


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and return a DataFrame reading it back.

    The plan is persisted first, so computing it for the checkpoint write and
    for the count that triggers it happens once; the persisted copy is released
    as soon as the checkpoint exists.  Use before a job passes over the same
    derived table many times (model fitting, iterative algorithms): it cuts the
    lineage, so a lost executor recomputes from the checkpoint.
    """
    ensure_checkpoint_dir(df.sparkSession)
    held = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return held.checkpoint(eager=True)
    finally:
        held.unpersist()


def shared_path(spark: SparkSession, label: str) -> str:
    """A new path under the shared checkpoint folder; nothing exists there yet."""
    return f"{ensure_checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to shared storage and return a DataFrame reading it back.

    The written table cuts the lineage: steps that pass over it again, and tasks
    that restart after a lost executor, read files instead of recomputing.  Its columns
    are compressed and read one by one, so wide tables take a small part of the space
    of a :func:`checkpoint_table`, which is for tables whose partitions must stay.
    """
    path = shared_path(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
