"""Sum a model-sized vector computed from every partition, with the reduction on executors.

Estimators that Spark's built-ins cannot express (MARS's Gram matrix, the
neural regressors' averaged weights) reduce their rows to one fixed-length
NumPy vector per partition inside ``mapInPandas``.  Each partial vector is cut
into chunks; ``groupBy(chunk)`` sends every chunk to its own reducer, which sums
it; the driver receives only the final vector, whose size is set by the model,
never by the data.  The partition count feeding the partials is capped at the
cluster's parallelism by a ``coalesce`` (no shuffle), so the partial rows stay
bounded as the input grows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

CHUNK = 4096


def cap_partitions(df: DataFrame, max_tasks: int | None = None) -> DataFrame:
    """``df`` in at most ``max_tasks`` partitions, by default the cluster's parallelism."""
    cap = max_tasks or df.sparkSession.sparkContext.defaultParallelism
    return df.coalesce(cap) if df.rdd.getNumPartitions() > cap else df


def sum_partials(df: DataFrame, fold: Callable[[Iterator[pd.DataFrame]], np.ndarray], size: int,
                 chunk: int = CHUNK, max_tasks: int | None = None) -> np.ndarray:
    """Σ over partitions of ``fold(batches)``, a float vector of length ``size``.

    ``fold`` gets the partition's Arrow batches as pandas frames and returns its
    partial vector (zeros for an empty partition).
    """
    n_chunks = max(1, -(-size // chunk))

    def emit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        acc = np.asarray(fold(batches), dtype=np.float64)
        if acc.shape != (size,):
            raise ValueError(f"partial has shape {acc.shape}, expected ({size},)")
        yield pd.DataFrame({"chunk": np.arange(n_chunks, dtype=np.int32),
                            "vec": [acc[i * chunk:(i + 1) * chunk] for i in range(n_chunks)]})

    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"chunk": [int(pdf["chunk"].iloc[0])],
                             "vec": [np.sum(np.stack(pdf["vec"].to_numpy()), axis=0)]})

    partials = cap_partitions(df, max_tasks).mapInPandas(emit, "chunk int, vec array<double>")
    rows = partials.groupBy("chunk").applyInPandas(add, "chunk int, vec array<double>").collect()
    out = np.zeros(size)
    for r in rows:
        part = np.asarray(r["vec"], dtype=np.float64)
        out[r["chunk"] * chunk: r["chunk"] * chunk + len(part)] = part
    return out


def batches_xy(batches: Iterator[pd.DataFrame], features: str, label: str | None):
    """(X, y) NumPy blocks from batches whose ``features`` column holds arrays."""
    for pdf in batches:
        if len(pdf) == 0:
            continue
        X = np.stack(pdf[features].to_numpy()).astype(np.float64)
        y = pdf[label].to_numpy(dtype=np.float64) if label else None
        yield X, y
