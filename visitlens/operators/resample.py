"""Seeded, partitioning-independent holdout splits and cross-validation folds.

Rows are ordered by a 64-bit hash of (seed, key) with the key as tie-break and
numbered by :func:`visitlens.operators.sweep.dense_position` (per-bucket counts
and offsets, no global single-task sort).  The first floor(n·p) positions are
'train'; training rows take folds round-robin along the same order, so fold
sizes differ by at most one.  Neither depends on file order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.operators.profile import attach_scalars
from visitlens.operators.sweep import dense_position

HASH_BUCKET_BITS = 48


def hash_order(df: DataFrame, key: str, seed: int, name: str = "_pos") -> DataFrame:
    """Add a dense position 1…n in (xxhash64(seed, key), key) order."""
    h = F.xxhash64(F.lit(int(seed)), F.col(key))
    staged = df.withColumn("_h", h)
    return dense_position(staged, F.shiftright(F.col("_h"), HASH_BUCKET_BITS), [F.col("_h"), F.col(key)], name)\
        .drop("_h")


def holdout_split(df: DataFrame, key: str = "visit_id", seed: int = 3, share: float = 0.75) -> DataFrame:
    """Add ``split`` = 'train' for exactly floor(n·share) rows, else 'test'."""
    ranked = hash_order(df, key, seed)
    n = df.agg(F.count(F.lit(1)).alias("_n"))
    out = attach_scalars(ranked, n)
    return out.withColumn("split", F.when(F.col("_pos") <= F.floor(F.col("_n") * F.lit(float(share))), "train")
                          .otherwise("test")).drop("_n")


def kfold_assign(train: DataFrame, key: str = "visit_id", seed: int = 3, folds: int = 5) -> DataFrame:
    """Add ``fold`` 1…v, round-robin along the seeded hash order of the training rows."""
    ranked = hash_order(train.drop("_pos") if "_pos" in train.columns else train, key, seed, "_fpos")
    return ranked.withColumn("fold", ((F.col("_fpos") - 1) % folds + 1).cast("int")).drop("_fpos")
