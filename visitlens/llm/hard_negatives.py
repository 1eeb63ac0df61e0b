"""Hard-negative mining with summaries of vector segments.

Every vector is stored with the mean and the deviation of its segments.  For segments of w components
the inner product of two vectors is w times the product of their means, give or take w times the
product of their deviations.  These bounds are added up over one, four and then sixteen segments, and
only pairs that may still matter after that are scored exactly.  Anchors and rows meet in blocks that
are sized by memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.llm.tables import staged
from visitlens.llm.vectors import loaded, matrix, on_grid, saved, tables, whole

LEVELS = (1, 4, 16)  # segments of a vector
TILE, STRIP = 4096, 128  # rows, and anchors, whose pairs are scored at a time
ASKED, STORED = 16_384, 131_072  # most anchors and rows that one task holds
FEW = 0.02  # share of pairs under which they are scored one by one


def tiles(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """A task's rows in tables of at most ``most`` rows, however long its batches are."""
    for table in tables(batches, most):
        for start in range(0, table.num_rows, most):
            yield table.slice(start, most)


def summaries(vectors: np.ndarray) -> dict[str, np.ndarray]:
    """Means and deviations of the segments of every level, scaled so that their products add up to inner products."""
    out = {}
    for level in LEVELS:
        parts = vectors.reshape(len(vectors), level, -1)
        root = np.sqrt(parts.shape[2])
        out[f"mean{level}"], out[f"deviation{level}"] = parts.mean(2) * root, parts.std(2) * root
    return out


def products(a: np.ndarray, b: np.ndarray, alive: np.ndarray) -> np.ndarray:
    """Inner products, at least those of the pairs still alive."""
    if alive.mean() > FEW:
        return a @ b.T
    out, (i, j) = np.zeros(alive.shape), np.nonzero(alive)
    out[i, j] = np.einsum("ij,ij->i", a[i], b[j])
    return out


def may_score(asked: dict, rows: dict, least: np.ndarray, most: np.ndarray, alive: np.ndarray) -> np.ndarray:
    """Which of the pairs alive can score from ``least`` to ``most`` of their anchor, by ever finer segments."""
    for level in LEVELS:
        if alive.any():
            center = products(asked[f"mean{level}"], rows[f"mean{level}"], alive)
            reach = products(asked[f"deviation{level}"], rows[f"deviation{level}"], alive) + 1e-9 * np.abs(center) + 1e-6
            alive = alive & (center + reach >= least[:, None]) & (center - reach <= most[:, None])
    return alive


class Best:
    """The ``k`` best rows for every window of scores of every anchor; ties go to the smaller id."""

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int) -> None:
        self.low, self.high, self.k = low, high, k
        self.floor = np.where(low <= high, low, np.inf)
        self.slot, self.score, self.id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def add(self, anchor: np.ndarray, score: np.ndarray, row: np.ndarray) -> None:
        slots, width = [self.slot], self.low.shape[1]
        scores, ids = [self.score], [self.id]
        for w in range(width):
            fits = (score >= self.floor[anchor, w]) & (score <= self.high[anchor, w])
            slots.append(anchor[fits] * width + w)
            scores.append(score[fits])
            ids.append(row[fits])
        slot, score, row = map(np.concatenate, (slots, scores, ids))
        order = np.lexsort((row, -score, slot))
        slot = slot[order]
        rank = np.arange(len(slot)) - np.searchsorted(slot, slot)
        keep = order[rank < self.k]
        full = rank == self.k - 1
        self.floor.ravel()[slot[full]] = score[order][full]
        self.slot, self.score, self.id = slot[rank < self.k], score[keep], row[keep]


def ranked(stored: DataFrame, asked: DataFrame, k: int, same_label: bool) -> DataFrame:
    """(``anchor_id``, ``window``, ``id``, ``score``, ``rank``): the ``k`` best rows for each window of scores of an anchor.

    ``stored`` has ``id``, ``label`` and ``vector``; ``asked`` also has ``low`` and ``high``, equally many
    bounds for every anchor.  Rows count if their label equals the anchor's, or differs from it.
    """
    def pack(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
        for table in tiles(batches, most):
            vectors = matrix(table["vector"]).astype(float)
            vectors = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % LEVELS[-1])))
            windows = {c: matrix(table[c]) for c in ("low", "high") if c in table.column_names}
            data = saved(id=table["id"].to_numpy(), label=table["label"].to_numpy(), vector=vectors, **windows, **summaries(vectors))
            yield pa.RecordBatch.from_arrays([pa.array([table["id"][0].as_py()]), pa.array([table.num_rows]), pa.array([data], pa.binary())],
                                             names=["first", "n", "chunk"])

    schema = "first long, n long, chunk binary"
    rows, anchors = (staged(df.mapInArrow(partial(pack, most=most), schema), name)
                     for df, most, name in ((stored, TILE, "packed-rows"), (asked, STRIP, "packed-anchors")))
    spread = stored.sparkSession.sparkContext.defaultParallelism
    count = lambda df, most, least: max(-(-(df.agg(F.sum("n")).first()[0] or 0) // most), least)
    blocks, parts = count(rows, STORED, spread), count(anchors, ASKED, 1)
    place = lambda n: F.pmod(F.xxhash64("first"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = rows.select("chunk", place(blocks).alias("block"), every(parts).alias("part"))
    anchors = anchors.select("chunk", place(parts).alias("part"), every(blocks).alias("block"))

    def search(anchors: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out, strips = [], [*map(loaded, anchors["chunk"])]
        bests = [Best(one["low"], one["high"], k) for one in strips]
        for some in map(loaded, rows["chunk"]):
            for one, best in zip(strips, bests):
                alive = (one["label"][:, None] == some["label"][None, :]) == same_label
                alive &= one["id"][:, None] != some["id"][None, :]
                alive = may_score(one, some, best.floor.min(1), one["high"].max(1), alive)
                scores, (i, j) = products(one["vector"], some["vector"], alive), np.nonzero(alive)
                best.add(i, scores[i, j], some["id"][j])
        for one, best in zip(strips, bests):
            anchor, window = np.divmod(best.slot, one["low"].shape[1])
            out.append(pd.DataFrame({"anchor_id": one["id"][anchor], "window": window, "id": best.id, "score": best.score.astype(np.int64)}))
        return pd.concat(out) if out else pd.DataFrame({"anchor_id": [], "window": [], "id": [], "score": []})

    found = anchors.groupBy("block", "part").cogroup(rows.groupBy("block", "part")).applyInPandas(
        search, "anchor_id long, window int, id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, k: int = 10, least: int = 30, most: int = 90) -> DataFrame:
    """(``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``).

    Both tables have ``id``, ``label`` and ``vector``, whole numbers of one length.  An anchor's positives
    are its best-scoring other rows of the same label; for each, the best ``k`` rows of other labels are
    returned that score from ``least`` to ``most`` hundredths of the positive's score.  Ties go to the smaller id,
    and fewer rows give all of them.  Rows with a null take no part.  Every id stands for one row; a row
    that repeats an id is never a partner of its own id, and counts as another row otherwise.
    """
    sound = lambda df: df.select(F.col("id").cast("long"), F.col("label").cast("long"), F.col("vector").cast("array<long>")).dropna().where(whole("vector"))
    vectors, anchors = sound(vectors), sound(anchors).dropDuplicates(["id"])
    open_end = lambda value: F.array(F.lit(value).cast("double"))
    near = staged(ranked(vectors, anchors.withColumns({"low": open_end("-Infinity"), "high": open_end("Infinity")}), positives, True), "positives")
    pairs = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "id", "score"))).alias("near"))
    # Whole numbers between the two shares of a score; an anchor with fewer positives gets empty windows.
    edge = lambda share, away, up: F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(
        up(F.get("near", i)["score"] * share / 100).cast("double"), F.lit(away).cast("double")))
    asked = anchors.join(pairs, anchors["id"] == pairs["anchor_id"]).select(
        "id", "label", "vector", edge(least, "Infinity", lambda x: F.ceil(x)).alias("low"), edge(most, "-Infinity", lambda x: F.floor(x)).alias("high"))
    far = ranked(vectors, asked, k, False)
    return (far.withColumn("place", F.col("window") + 1).withColumnRenamed("rank", "far")
            .join(near.select("anchor_id", F.col("rank").alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score")),
                  ["anchor_id", "place"])
            .select("anchor_id", "positive_id", F.col("far").alias("rank"), F.col("id").alias("negative_id"), "positive_score",
                    F.col("score").alias("negative_score")))


def labelled_grid(embeddings: DataFrame) -> DataFrame:
    """(``id``, ``label``, ``vector``) of the sound embeddings with a label, on a grid of 1/256."""
    return embeddings.select(F.col("vec_id").alias("id"), "label", on_grid("embedding").alias("vector")).dropna()
