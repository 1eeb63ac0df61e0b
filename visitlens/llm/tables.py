"""Reading document tables and staging intermediate tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.session import shared_path, staged

__all__ = ["read", "shared_path", "small_or_shuffled", "staged"]


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` of the folder, a Parquet file or a folder of part files."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def small_or_shuffled(df: DataFrame, rows: int = 2_000_000) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``rows`` rows, else as it is.

    For tables of a few narrow columns.  A larger one is joined by shuffle, with the same result.
    """
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df
