"""Vectors on a grid of whole numbers, packed by the thousand into rows that tasks read as arrays."""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def on_grid(vector: str, size: int | None = None, steps: int = 256) -> Column:
    """``floor(steps * x)`` for every component; null for vectors with a null or non-finite one, or of another size."""
    values = F.col(vector).cast("array<double>")
    sound = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & (F.size(values) > 0)
    return F.when(sound if size is None else sound & (F.size(values) == size), F.transform(values, lambda x: F.floor(steps * x)))


def whole(vector: str) -> Column:
    """Whether a vector has components and none of them is null."""
    return (F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull())


def tables(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """A task's batches joined into tables of about ``rows`` rows, none of them empty."""
    held = []
    for batch in filter(lambda b: b.num_rows, batches):
        held.append(batch)
        if sum(b.num_rows for b in held) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists as one row each."""
    return column.combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def saved(**arrays: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def loaded(data: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(data)) as arrays:
        return dict(arrays)
