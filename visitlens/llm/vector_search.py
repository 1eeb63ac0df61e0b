"""Exact top-k search by inner product with cover trees over queries and data together.

The data fall into cells around a bounded number of their own vectors, queries likewise.  Every
query's k best scores among those vectors already bound its result from below, so a pair of a query
cell and a data cell is skipped if their centres and radii rule out anything better.  Surviving
pairs are searched in blocks: each task builds a cover tree over its queries and one over its data
and walks both, pruning node pairs by the same bound against the worst k-th score of the query node.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from visitlens.llm.tables import read, staged

BLOCK, CELLS, LEAF = 8192, 256, 64


@dataclass
class Node:
    """A ball around ``center`` that holds the points ``rows``; children halve the radius where they can."""

    center: np.ndarray
    radius: float
    rows: np.ndarray
    children: list[Node] = field(default_factory=list)


def distances(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    return np.sqrt(((points - center) ** 2).sum(1))


def cover_tree(points: np.ndarray, rows: np.ndarray, leaf: int = LEAF, fan: int = 16) -> Node:
    """Centres are added, the farthest point first, until all points lie within half the node's radius."""
    center = points[rows[0]]
    nearest = distances(points[rows], center)
    node, owner, chosen = Node(center, float(nearest.max()), rows), np.zeros(len(rows), int), 1
    if len(rows) <= leaf or not node.radius:
        return node
    while nearest.max() > node.radius / 2 and chosen < fan:
        reach = distances(points[rows], points[rows[nearest.argmax()]])
        owner[reach < nearest] = chosen
        nearest, chosen = np.minimum(nearest, reach), chosen + 1
    node.children = [cover_tree(points, rows[owner == i], leaf, fan) for i in range(chosen) if (owner == i).any()]
    return node


def bound(a: np.ndarray, ra: np.ndarray, b: np.ndarray, rb: np.ndarray) -> np.ndarray:
    """The largest inner product that points of two balls can have, for all pairs of balls."""
    na, nb = np.sqrt((a ** 2).sum(1))[:, None], np.sqrt((b ** 2).sum(1))[None, :]
    top = a @ b.T + na * rb[None, :] + nb * ra[:, None] + ra[:, None] * rb[None, :]
    return top + 1e-9 * np.abs(top) + 1e-6


class Search:
    """The k best rows of ``data`` for every row of ``queries``; ties go to the smaller id."""

    def __init__(self, queries: np.ndarray, own: np.ndarray, floor: np.ndarray, data: np.ndarray, ids: np.ndarray, k: int) -> None:
        self.queries, self.own, self.data, self.ids, self.k = queries, own, data, ids, k
        self.floor = floor
        self.scores = np.full((len(queries), k), -np.inf)
        self.best = np.full((len(queries), k), np.iinfo(np.int64).max)
        if len(queries) and len(data):
            self.walk(cover_tree(queries, np.arange(len(queries))), cover_tree(data, np.arange(len(data))))

    def walk(self, q: Node, x: Node) -> None:
        top = bound(q.center[None], np.array([q.radius]), x.center[None], np.array([x.radius]))[0, 0]
        if top < np.maximum(self.scores[q.rows, -1], self.floor[q.rows]).min():
            return
        if x.children and (x.radius >= q.radius or not q.children):
            for child in sorted(x.children, key=lambda c: -float(q.center @ c.center)):
                self.walk(q, child)
        elif q.children:
            for child in q.children:
                self.walk(child, x)
        else:
            self.compare(q.rows, x.rows)

    def compare(self, q: np.ndarray, x: np.ndarray) -> None:
        for part in np.split(x, range(1024, len(x), 1024)):
            fresh = self.queries[q] @ self.data[part].T
            fresh[self.own[q][:, None] == self.ids[part][None, :]] = -np.inf
            scores = np.concatenate([self.scores[q], fresh], 1)
            ids = np.concatenate([self.best[q], np.broadcast_to(self.ids[part], fresh.shape)], 1)
            order = np.lexsort((ids, -scores), axis=1)[:, :self.k]
            self.scores[q], self.best[q] = np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """(``query_id``, ``rank``, ``vec_id``, ``score``) for (``id``, ``vector``) tables of whole-number vectors.

    A query is not compared with the row of its own id.  Scores are exact inner products; ties go to
    the smaller id, and fewer than ``k`` rows give all of them.  Rows without an id or of another
    length than the most frequent one (the smaller, if two are) take no part, and rows that repeat an id count once.
    """
    spark = vectors.sparkSession
    lengths = vectors.where("vector is not null and id is not null").groupBy(F.size("vector").alias("d")).agg(F.count("*").alias("n"))
    size, n = lengths.orderBy(F.desc("n"), "d").first() or (0, 0)
    fit = (F.size("vector") == size) & F.col("id").isNotNull()
    vectors, queries = vectors.where(fit), queries.where(fit)
    cells = int(np.clip(n // BLOCK, 1, CELLS))
    sample = vectors.orderBy(F.xxhash64("id"), "id").limit(max(cells, 16 * k)).toPandas().drop_duplicates("id")
    if not len(sample):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    known = spark.sparkContext.broadcast((np.stack(sample["vector"]).astype(float), sample["id"].to_numpy()))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sampled, ids = known.value
        centers = sampled[:cells]
        for batch in filter(len, batches):
            points = np.stack(batch["vector"]).astype(float)
            gap = ((centers ** 2).sum(1)[None, :] - 2 * points @ centers.T).argmin(1)
            scores = points @ sampled.T
            scores[batch["id"].to_numpy()[:, None] == ids[None, :]] = -np.inf
            floor = np.sort(scores, 1)[:, -k] if len(ids) >= k else np.full(len(points), -np.inf)
            yield batch.assign(cell=gap, away=np.sqrt(((points - centers[gap]) ** 2).sum(1)), floor=floor)

    schema = "id long, vector array<long>, cell int, away double, floor double"
    data = staged(vectors.select("id", "vector").mapInPandas(assign, schema), "vector-cells")
    asked = staged(queries.select("id", "vector").mapInPandas(assign, schema), "query-cells")
    sizes = lambda df: df.groupBy("cell").agg(F.max("away").alias("radius"), F.min("floor").alias("floor"),
                                              F.count("*").alias("n")).orderBy("cell").toPandas()
    there, wanted = sizes(data), sizes(asked)
    if not len(wanted):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    centers = known.value[0]
    top = bound(centers[wanted["cell"]], wanted["radius"].to_numpy(), centers[there["cell"]], there["radius"].to_numpy())
    ask, find = np.nonzero(top >= wanted["floor"].to_numpy()[:, None])
    blocks = -(-there["n"].to_numpy() // BLOCK)
    groups = -(-int(wanted["n"].sum()) // BLOCK)
    routes = pd.DataFrame({"cell": wanted["cell"].to_numpy()[ask], "to": there["cell"].to_numpy()[find], "blocks": blocks[find]})
    routes = F.broadcast(spark.createDataFrame(routes, "cell int, to int, blocks int"))
    parts = F.broadcast(spark.createDataFrame(pd.DataFrame({"cell": there["cell"], "blocks": blocks}), "cell int, blocks int"))
    stored = (data.join(parts, "cell").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
              .select("id", "vector", "cell", "block", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("part")))
    sent = (asked.join(routes, "cell").select("id", "vector", "floor", F.col("to").alias("cell"), F.explode(
        F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int").alias("part")))

    def search(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(stored):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        stored = stored.drop_duplicates("id")
        own = asked["id"].to_numpy()
        found = Search(np.stack(asked["vector"]).astype(float), own, asked["floor"].to_numpy(),
                       np.stack(stored["vector"]).astype(float), stored["id"].to_numpy(), k)
        hit = np.isfinite(found.scores)
        return pd.DataFrame({"query_id": np.repeat(own, hit.sum(1)), "vec_id": found.best[hit], "score": found.scores[hit].astype(np.int64)})

    keys = ("cell", "block", "part")
    found = (sent.groupBy(*keys).cogroup(stored.groupBy(*keys)).applyInPandas(search, "query_id long, vec_id long, score long")
             .groupBy("query_id", "vec_id").agg(F.max("score").alias("score")))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding among all others, on a grid of 1/256."""
    rows = read(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").cast("array<double>").alias("v"))
    finite = F.forall("v", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    grid = rows.where(finite & (F.size("v") > 0)).select("id", F.transform("v", lambda x: F.floor(256 * x)).alias("vector"))
    return top_k(grid, grid.where("id % 50 = 0"))
