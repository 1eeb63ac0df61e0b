"""Centroid clustering through dictionaries of subvectors.

The vectors are packed once: neighbouring components form blocks of two, and each chunk of rows keeps
the distinct pairs of every block with one code per vector.  A round computes the exact distances of
the distinct pairs to all centroids, and a vector's distance is the sum of what its codes point at.
The sums that move the centroids are taken per code as well, so no round unpacks a vector.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.tables import read, staged
from visitlens.llm.vectors import loaded, matrix, on_grid, saved, tables, whole

CHUNK = 32_768  # vectors that share one dictionary
LARGEST = 2**26  # beyond it, squared distances could leave 64 bits


def packed(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """``pairs``, the distinct pairs of all blocks end to end, ``cuts`` between blocks, and ``codes`` per block and vector."""
    if np.abs(vectors).max(initial=0) > LARGEST:
        raise ValueError(f"components beyond {LARGEST} don't allow exact distances")
    if vectors.shape[1] % 2:
        vectors = np.pad(vectors, ((0, 0), (0, 1)))
    found = [np.unique(vectors[:, i] << 32 | vectors[:, i + 1] & 0xFFFFFFFF, return_inverse=True)
             for i in range(0, vectors.shape[1], 2)]
    words = np.concatenate([w for w, _ in found])
    codes = np.stack([c for _, c in found])
    return {"pairs": np.stack([words >> 32, words << 32 >> 32], 1).astype(np.int32), "cuts": np.cumsum([0] + [len(w) for w, _ in found]),
            "codes": codes.astype(np.min_scalar_type(codes.max(initial=0)))}


@dataclass
class Chunk:
    """Packed vectors with their nearest centroids."""

    blocks: list[tuple[np.ndarray, np.ndarray]]
    cluster: np.ndarray
    distance: np.ndarray

    def sums(self, k: int) -> np.ndarray:
        """Per centroid the sums of its vectors' components."""
        totals = []
        for pairs, codes in self.blocks:
            times = np.bincount(codes.astype(np.int64) * k + self.cluster, minlength=len(pairs) * k).reshape(len(pairs), k)
            totals.append(times.T @ pairs)
        return np.concatenate(totals, 1)


def nearest(chunk: dict[str, np.ndarray], centroids: np.ndarray) -> Chunk:
    """Squared distances by code; ties go to the smaller centroid number."""
    centroids = np.pad(centroids, ((0, 0), (0, centroids.shape[1] % 2)))
    total = np.zeros((chunk["codes"].shape[1], len(centroids)), np.int64)
    blocks = []
    for i, codes in enumerate(chunk["codes"]):
        pairs = chunk["pairs"][chunk["cuts"][i]:chunk["cuts"][i + 1]].astype(np.int64)
        total += ((pairs[:, None, :] - centroids[None, :, 2 * i:2 * i + 2]) ** 2).sum(2)[codes]
        blocks.append((pairs, codes))
    cluster = total.argmin(1)
    return Chunk(blocks, cluster, total[np.arange(len(total)), cluster])


def centroid_clusters(vectors: DataFrame, starts: np.ndarray, rounds: int = 5) -> tuple[DataFrame, np.ndarray]:
    """Cluster (``id``, ``vector``) rows of whole numbers: (``id``, ``cluster``, ``distance``) and the final centroids.

    Every round gives each vector to the nearest centroid and replaces every centroid that has vectors
    by the floor of their mean; centroids without vectors stay.  All arithmetic is on whole numbers.
    Vectors that are null, hold a null or have another length than the starts take no part; repeated rows count each.
    An empty table gives no rows, and so does an empty array of starts.
    """
    spark = vectors.sparkSession
    centroids, size = np.asarray(starts, np.int64), starts.shape[1]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in tables(batches, CHUNK):
            data = saved(id=table["id"].to_numpy(), **packed(matrix(table["vector"])))
            yield pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], names=["chunk"])

    fit = vectors.where(whole("vector") & (F.size("vector") == size) & F.lit(len(centroids) > 0)).select(F.col("id").cast("long"), F.col("vector").cast("array<long>"))
    chunks = staged(fit.mapInArrow(pack, "chunk binary"), "vector-chunks")
    chunked = lambda batches: (loaded(data.as_py()) for batch in batches for data in batch.column(0))

    def moved(known: np.ndarray) -> np.ndarray:
        def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total, n = np.zeros((len(known), size), np.int64), np.zeros(len(known), np.int64)
            for chunk in chunked(batches):
                found = nearest(chunk, known)
                total += found.sums(len(known))[:, :size]
                n += np.bincount(found.cluster, minlength=len(known))
            used = np.flatnonzero(n)
            cluster, place = np.repeat(used, size), np.tile(np.arange(size), len(used))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (cluster, place, total[used].ravel(), np.repeat(n[used], size))],
                                             names=["cluster", "place", "total", "n"])

        sums = chunks.mapInArrow(add, "cluster long, place long, total long, n long").groupBy("cluster", "place").agg(F.sum("total"), F.sum("n"))
        known = known.copy()
        for cluster, place, total, n in sums.collect():  # as many numbers as the centroids have
            known[cluster, place] = total // n
        return known

    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(centroids)
    final = centroids

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunked(batches):
            found = nearest(chunk, final)
            yield pa.RecordBatch.from_arrays([pa.array(chunk["id"]), pa.array(found.cluster.astype(np.int32)), pa.array(found.distance)],
                                             names=["id", "cluster", "distance"])

    return chunks.mapInArrow(assign, "id long, cluster int, distance long"), final


def hashed_starts(vectors: DataFrame, k: int, seed: int) -> np.ndarray:
    """The ``k`` vectors whose ids have the smallest hashes under the seed, in that order."""
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = vectors.orderBy(draw, "vector").limit(k).collect()
    return np.array([r["vector"] for r in first], np.int64) if first else np.zeros((0, 0), np.int64)


def embedding_clusters(spark: SparkSession, data_dir: str, k: int = 40, rounds: int = 5, size: int = 64) -> DataFrame:
    """Nearest of ``k`` centroids for every embedding of ``size`` sound components, on a grid of 1/256."""
    rows = read(spark, data_dir, "embeddings")
    grid = rows.select(F.col("vec_id").alias("id"), on_grid("embedding", size).alias("vector")).where("vector is not null")
    assigned, centroids = centroid_clusters(grid, hashed_starts(grid, k, seed=2), rounds)
    assigned = staged(assigned, "clusters")
    inertia = dict(assigned.groupBy("cluster").agg(F.sum("distance")).collect())  # one number for each centroid
    facts = [(i, inertia.get(i, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, c)).encode()).hexdigest())
             for i, c in enumerate(centroids.tolist())]
    facts = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return (assigned.join(F.broadcast(facts), "cluster")
            .select(F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"))
