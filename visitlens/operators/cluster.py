"""k-means clustering of numeric points, as a loop of Spark aggregates.

The driver holds only the k centres.  Each Lloyd round is one scan of the
points: the nearest-centre index is a built-in ``when`` chain over k squared
distances (whole-stage code generation, no Python), and the new centres are a
single global aggregate of per-cluster counts and sums: each task sends one
partial row of k·(d+1) numbers, whatever the point count.  The same scan counts the
points whose nearest centre changed since the previous round, which is the
stopping rule.

k-means++ seeding draws each centre with probability proportional to the
squared distance to the nearest chosen centre by an exponential race: every
point gets a key ``-ln(u) / d²`` with ``u`` hashed from (seed, draw, point id),
and the smallest key wins.  One draw is one global ``min`` aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ITER = 100
_TWO_53 = float(2 ** 53)


def clean_points(points: DataFrame, key: str = "point_id", dims: Sequence[str] = ("x", "y")) -> DataFrame:
    """One row per key with every coordinate present (NaN counts as missing)."""
    out = points.dropDuplicates([key])
    for d in dims:
        out = out.filter(F.col(d).isNotNull() & ~F.isnan(d))
    return out.select(key, *[F.col(d).cast("double").alias(d) for d in dims])


def _sq_dist(dims: Sequence[str], centre: Sequence[float]) -> Column:
    terms = [(F.col(d) - F.lit(float(c))) * (F.col(d) - F.lit(float(c))) for d, c in zip(dims, centre)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def nearest(dims: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    """Index of the nearest centre; ties go to the lower index."""
    dists = [_sq_dist(dims, c) for c in centres]
    best = F.least(*dists) if len(dists) > 1 else dists[0]
    expr = F.when(dists[0] == best, F.lit(0))
    for j, d in enumerate(dists[1:], start=1):
        expr = expr.when(d == best, F.lit(j))
    return expr.otherwise(F.lit(len(centres) - 1)).cast("int")


def nearest_sq_dist(dims: Sequence[str], centres: Sequence[Sequence[float]]) -> Column:
    dists = [_sq_dist(dims, c) for c in centres]
    return F.least(*dists) if len(dists) > 1 else dists[0]


def uniform01(seed: int, draw: int, key: str) -> Column:
    """A uniform number in (0, 1) from a 64-bit hash of (seed, draw, key)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(int(draw)), F.col(key))
    return (F.shiftrightunsigned(h, 11).cast("double") + F.lit(0.5)) / F.lit(_TWO_53)


def random_centres(points: DataFrame, k: int, seed: int, key: str = "point_id",
                   dims: Sequence[str] = ("x", "y")) -> list[tuple]:
    """k points at distinct locations, the first k locations in seeded hash order.

    A prefix of the hash order usually holds k distinct locations; the answer is
    then exact from a top-m.  Only when it does not (many points share a
    location) is every location grouped.
    """
    h = F.xxhash64(F.lit(int(seed)), F.col(key))
    ranked = points.select(h.alias("_h"), F.col(key), *dims)
    for m in (4 * k, 16 * k, 64 * k):
        rows = ranked.orderBy("_h", key).limit(m).collect()
        picked = []
        for r in rows:
            loc = tuple(r[d] for d in dims)
            if loc not in picked:
                picked.append(loc)
            if len(picked) == k:
                return picked
        if len(rows) < m:
            raise ValueError(f"only {len(picked)} distinct points for k = {k}")
    by_loc = ranked.groupBy(*dims).agg(F.min(F.struct("_h", key)).alias("_m"))\
        .orderBy(F.col("_m._h"), F.col(f"_m.{key}")).limit(k).collect()
    if len(by_loc) < k:
        raise ValueError(f"only {len(by_loc)} distinct points for k = {k}")
    return [tuple(r[d] for d in dims) for r in by_loc]


def kmeanspp_centres(points: DataFrame, k: int, seed: int, key: str = "point_id",
                     dims: Sequence[str] = ("x", "y")) -> list[tuple]:
    """k-means++ draws: list of (key, *coordinates), in draw order.

    The points are persisted for the k passes and released afterwards.
    """
    points = points.select(key, *dims).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return _draw_centres(points, k, seed, key, dims)
    finally:
        points.unpersist()


def _draw_centres(points: DataFrame, k: int, seed: int, key: str, dims: Sequence[str]) -> list[tuple]:
    first = points.select(F.struct(uniform01(seed, 0, key).alias("u"), F.col(key), *dims).alias("s"))\
        .agg(F.min("s").alias("s")).first()["s"]
    if first is None:
        raise ValueError("no points")
    chosen = [tuple([first[key]] + [first[d] for d in dims])]
    for draw in range(1, k):
        d2 = nearest_sq_dist(dims, [c[1:] for c in chosen])
        race = (-F.log(uniform01(seed, draw, key))) / d2
        best = points.withColumn("_d2", d2).filter(F.col("_d2") > 0)\
            .select(F.struct(race.alias("r"), F.col(key), *dims).alias("s"))\
            .agg(F.min("s").alias("s")).first()["s"]
        if best is None:
            break
        chosen.append(tuple([best[key]] + [best[d] for d in dims]))
    return chosen


@dataclass
class KMeansResult:
    centres: list[tuple]
    iterations: int
    converged: bool


def _dist_sql(dims: Sequence[str], prefix: str, j: int) -> str:
    return " + ".join(f"({d} - {prefix}{d}_{j}) * ({d} - {prefix}{d}_{j})" for d in dims)


def nearest_sql(dims: Sequence[str], k: int, prefix: str = "c") -> str:
    """SQL text: 0-based index of the nearest of k centres held in columns ``{prefix}{dim}_{j}``.

    ``array_position`` returns the first match, so ties go to the lower index.
    """
    dists = ", ".join(_dist_sql(dims, prefix, j) for j in range(k))
    return f"array_position(array({dists}), least({dists})) - 1"


def nearest_dist_sql(dims: Sequence[str], k: int, prefix: str = "c") -> str:
    return f"least({', '.join(_dist_sql(dims, prefix, j) for j in range(k))})" if k > 1 else _dist_sql(dims, prefix, 0)


def with_centres(points: DataFrame, sets: dict[str, Sequence[Sequence[float]]],
                 dims: Sequence[str] = ("x", "y")) -> DataFrame:
    """Attach centre coordinates as columns of one broadcast row.

    Passing centres as data rather than literals keeps the generated code the
    same from round to round, so it is compiled once.  The row holds k·d
    numbers, bounded by the model size, never by the data.
    """
    names, values = [], []
    for prefix, centres in sets.items():
        for j, c in enumerate(centres):
            for d, v in zip(dims, c):
                names.append(f"{prefix}{d}_{j}")
                values.append(float(v))
    row = points.sparkSession.createDataFrame([tuple(values)], ", ".join(f"`{n}` double" for n in names))
    return points.crossJoin(F.broadcast(row))


def lloyd(points: DataFrame, centres: Sequence[Sequence[float]], dims: Sequence[str] = ("x", "y"),
          max_iter: int = MAX_ITER) -> KMeansResult:
    """Lloyd's algorithm from the given centres.

    Round r assigns every point to its nearest centre; it stops when no
    assignment differs from round r−1 (round 1 always counts as a change), else
    moves each centre to the mean of its points.  A centre left without points
    stays where it is.  ``iterations`` counts assignment rounds, the last
    unchanged one included.  Points are persisted for the loop; a lost block is
    recomputed from the scan.
    """
    k = len(centres)
    cached = points.select(*dims).persist(StorageLevel.MEMORY_AND_DISK)
    assign = [f"{nearest_sql(dims, k, 'c')} AS _c", f"{nearest_sql(dims, k, 'c')} <> {nearest_sql(dims, k, 'p')} AS _ch",
              *dims]
    sums = [F.expr("count_if(_ch)").alias("moved")]
    for j in range(k):
        sums.append(F.expr(f"count_if(_c = {j})").alias(f"n_{j}"))
        sums += [F.expr(f"sum(CASE WHEN _c = {j} THEN {d} END)").alias(f"{d}_{j}") for d in dims]
    try:
        current = [tuple(float(v) for v in c) for c in centres]
        previous = None
        for it in range(1, max_iter + 1):
            staged = with_centres(cached, {"c": current, "p": previous or current}, dims).selectExpr(*assign)
            row = staged.agg(*sums).first()
            if previous is not None and row["moved"] == 0:
                return KMeansResult(current, it, True)
            new = [tuple(row[f"{d}_{j}"] / row[f"n_{j}"] for d in dims) if row[f"n_{j}"] else c
                   for j, c in enumerate(current)]
            previous, current = current, new
        return KMeansResult(current, max_iter, False)
    finally:
        cached.unpersist()


def cluster_summary(points: DataFrame, centres: Sequence[Sequence[float]],
                    dims: Sequence[str] = ("x", "y")) -> DataFrame:
    """cluster, centre coordinates, size and within-cluster sum of squares, from the points.

    Every centre gets a row, an empty one with size 0 and wcss 0.
    """
    k = len(centres)
    spark = points.sparkSession
    stats = with_centres(points.select(*dims), {"c": centres}, dims)\
        .selectExpr(f"{nearest_sql(dims, k)} AS cluster", f"{nearest_dist_sql(dims, k)} AS _d2")\
        .groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.sum("_d2").alias("wcss"))
    schema = "cluster int, " + ", ".join(f"{d} double" for d in dims)
    frame = spark.createDataFrame([(j, *[float(v) for v in c]) for j, c in enumerate(centres)], schema)
    return frame.join(F.broadcast(stats), "cluster", "left").select(
        "cluster", *dims, F.coalesce("size", F.lit(0)).cast("long").alias("size"),
        F.coalesce("wcss", F.lit(0.0)).alias("wcss"))


def total_wcss(points: DataFrame, centres: Sequence[Sequence[float]], dims: Sequence[str] = ("x", "y")) -> DataFrame:
    """One row, ``wcss``: squared distance of every point to its nearest centre, summed."""
    return with_centres(points.select(*dims), {"c": centres}, dims)\
        .agg(F.expr(f"sum({nearest_dist_sql(dims, len(centres))})").alias("wcss"))
