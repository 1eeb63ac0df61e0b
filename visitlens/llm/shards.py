"""Sorted hash arrays on shared storage, memory-mapped by the tasks that look things up in them.

A table of 64-bit keys is cut into shards by the keys' leading bits.  One task writes each shard as
plain array files; a finished file appears under its name at once, so a task that is run again after
a lost executor does no harm.  Readers map the files: the pages are shared by all tasks of a machine.

Shards are as small as the task that sorts one needs them, so a large table has very many.  Readers
would visit nearly all of them for every batch; neighbouring shards are therefore joined into a bounded
number of files, whose keys still ascend.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import suppress
from functools import lru_cache
from urllib.parse import urlparse

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import SparkSession

from visitlens.llm.bytetext import mix
from visitlens.llm.tables import shared_path

FILES = 6  # leading key bits that name a joined file
PACKED = "shard int, kind string, keys binary, others binary, n binary"  # rows of packed arrays


def mapped_folder(spark: SparkSession, label: str) -> str:
    """A new folder under the shared checkpoint folder, as a path that every machine has mounted."""
    place = urlparse(shared_path(spark, label))
    if place.scheme not in ("", "file"):
        raise ValueError("memory-mapped tables need spark.checkpoint.dir on a file system mounted by all machines")
    return place.path


def shard_bits(rows: int, per_shard: int = 1_000_000) -> int:
    """Leading key bits that split ``rows`` keys into shards of about ``per_shard``."""
    return max(0, int(np.ceil(np.log2(max(rows, 1) / per_shard))))


def shard_of(keys: np.ndarray, bits: int) -> np.ndarray:
    return (keys >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(keys), np.int64)


def prefixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """A code per pair whose leading 24 bits are those of the first key, so both fall in one shard."""
    rest = mix(first * np.uint64(0x9E3779B97F4A7C15) + second) >> np.uint64(24)
    return first >> np.uint64(40) << np.uint64(40) | rest


def led(keys: np.ndarray, codes: np.ndarray, bits: int) -> np.ndarray:
    """The codes with the keys' leading bits put before them, so that each code falls in its key's shard."""
    return codes >> np.uint64(bits) | keys >> np.uint64(64 - bits) << np.uint64(64 - bits) if bits else codes


def packed(values: np.ndarray) -> bytes:
    """All first bytes, then all second ones, and so on: equal leading bytes then compress well in a shuffle."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def by_shard(kind: str, bits: int, keys: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """One row of packed arrays for each shard that the ascending keys fall in."""
    cuts = np.searchsorted(shard_of(keys, bits), np.arange(2**bits + 1))
    for shard in np.flatnonzero(np.diff(cuts)).tolist():
        own = slice(cuts[shard], cuts[shard + 1])
        yield shard, kind, *[packed(c[own]) for c in (keys, *columns)]


def packed_batch(rows: list[tuple]) -> pa.RecordBatch:
    """The rows as an Arrow batch of the schema ``PACKED``."""
    binary = [(name, pa.binary()) for name in ("keys", "others", "n")]
    schema = pa.schema([("shard", pa.int32()), ("kind", pa.string()), *binary])
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows) if rows else [[]] * 5, schema)], schema=schema)


def unpacked(group: pd.DataFrame, column: str, kind: type) -> np.ndarray:
    """The packed arrays of a group's rows, end to end."""
    size = np.dtype(kind).itemsize
    parts = [np.frombuffer(b, np.uint8).reshape(size, len(b) // size).T.ravel() for b in group[column]]
    return np.concatenate([np.zeros(0, np.uint8), *parts]).view(kind)


def save(folder: str, shard: int, arrays: dict[str, np.ndarray]) -> None:
    """Write the arrays of one shard."""
    os.makedirs(folder, exist_ok=True)
    for name, values in arrays.items():
        part = f"{folder}/{uuid.uuid4().hex}.part"
        with open(part, "wb") as out:
            np.save(out, values)
        os.replace(part, f"{folder}/{name}-{shard}.npy")


def complete(folder: str, bits: int, written: set[int], names: list[str]) -> None:
    """Once the tasks have written the shards that got rows, write all others, without any.

    Files of the tasks that this machine does not see mean that the folder is not shared.
    """
    for shard in range(2**bits):
        if shard not in written:
            save(folder, shard, {name: np.zeros(0, np.uint64) for name in names})
        elif not os.path.exists(f"{folder}/{names[0]}-{shard}.npy"):
            raise FileNotFoundError(f"{folder} is not shared by all machines: shard {shard} was written elsewhere")


def joined(folder: str, bits: int) -> tuple[str, int]:
    """Where readers find the table that was saved under ``folder``, and the leading bits that name a file there."""
    return (f"{folder}/joined", FILES) if bits > FILES else (folder, bits)


def join_files(folder: str, bits: int, file: int, names: list[str]) -> None:
    """Join the shards of one file, array by array, and remove them; does no harm if run again."""
    target, _ = joined(folder, bits)
    os.makedirs(target, exist_ok=True)
    some = range(file << bits - FILES, file + 1 << bits - FILES)
    for name in names:
        whole, part = f"{target}/{name}-{file}.npy", f"{target}/{uuid.uuid4().hex}.part"
        if not os.path.exists(whole):
            arrays = [np.load(f"{folder}/{name}-{shard}.npy", mmap_mode="r") for shard in some]
            kind = next((a.dtype for a in arrays if len(a)), np.dtype(np.uint64))
            with open(part, "wb") as out:
                np.lib.format.write_array_header_1_0(out, {"descr": kind.str, "fortran_order": False, "shape": (sum(map(len, arrays)),)})
                for array in filter(len, arrays):
                    out.write(array.data)
            os.replace(part, whole)
        for shard in some:
            with suppress(FileNotFoundError):
                os.remove(f"{folder}/{name}-{shard}.npy")


def join(spark: SparkSession, tables: dict[str, list[str]], bits: int) -> None:
    """Join the shards of complete tables, given as folders and the names of their arrays, where there are many."""
    if bits <= FILES:
        return

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for file in batch["id"].tolist():
                for folder, names in tables.items():
                    join_files(folder, bits, file, names)
            yield batch

    spark.range(0, 2**FILES, 1, 2**FILES).mapInPandas(run, "id long").collect()


@lru_cache(maxsize=8192)
def load(folder: str, shard: int, name: str) -> np.ndarray:
    """One array of a shard, mapped.  A missing file is an error: shards without rows have files too."""
    return np.asarray(np.load(f"{folder}/{name}-{shard}.npy", mmap_mode="r"))


def lookup(folder: str, bits: int, keys: np.ndarray, columns: list[str]) -> tuple[np.ndarray, list[np.ndarray]]:
    """For ascending ``keys``: which are stored under ``key``, and their values of the columns (0 if not)."""
    found, out = np.zeros(len(keys), bool), [np.zeros(len(keys), np.int64) for _ in columns]
    cuts = np.searchsorted(shard_of(keys, bits), np.arange(2**bits + 1))
    for shard in np.flatnonzero(np.diff(cuts)).tolist():
        own, stored = slice(cuts[shard], cuts[shard + 1]), load(folder, shard, "key")
        if not len(stored):
            continue
        at = np.minimum(np.searchsorted(stored, keys[own]), len(stored) - 1)
        found[own] = hit = stored[at] == keys[own]
        for values, name in zip(out, columns):
            values[own] = np.where(hit, load(folder, shard, name)[at], 0)
    return found, out
