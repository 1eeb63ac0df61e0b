"""Clustering queries over the point table: k-means, k-means++ seeds and their comparison."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators import cluster as CL
from visitlens.sources.tables import read_table

K = 11
SEED = 11
DIMS = ("x", "y")


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct points with both coordinates present."""
    return CL.clean_points(read_table(spark, data_dir, "cluster_points"), "point_id", DIMS)


def kmeans(spark: SparkSession, data_dir: str, k: int = K, seed: int = SEED,
           max_iter: int = CL.MAX_ITER) -> DataFrame:
    """k-means from k distinct random points: one row per cluster with centre, size and WCSS."""
    pts = points(spark, data_dir)
    fit = CL.lloyd(pts, CL.random_centres(pts, k, seed, "point_id", DIMS), DIMS, max_iter)
    return CL.cluster_summary(pts, fit.centres, DIMS)


def kmeanspp_seeds(spark: SparkSession, data_dir: str, k: int = K, seed: int = SEED) -> DataFrame:
    """k-means++ initial centres, one row per draw, each an input point."""
    pts = points(spark, data_dir)
    drawn = CL.kmeanspp_centres(pts, k, seed, "point_id", DIMS)
    frame = spark.createDataFrame([(i + 1, int(c[0])) for i, c in enumerate(drawn)], "seed_no int, point_id bigint")
    return frame.join(pts, "point_id").select("seed_no", "point_id", *DIMS)


def kmeans_init_compare(spark: SparkSession, data_dir: str, k: int = K, seed: int = SEED,
                        max_iter: int = CL.MAX_ITER) -> DataFrame:
    """Final WCSS, rounds and convergence of k-means from random and from k-means++ centres."""
    pts = points(spark, data_dir)
    runs = {
        "random": CL.lloyd(pts, CL.random_centres(pts, k, seed, "point_id", DIMS), DIMS, max_iter),
        "kmeanspp": CL.lloyd(pts, [c[1:] for c in CL.kmeanspp_centres(pts, k, seed, "point_id", DIMS)],
                             DIMS, max_iter),
    }
    parts = [CL.total_wcss(pts, fit.centres, DIMS).select(
        F.lit(name).alias("init"), "wcss", F.lit(fit.iterations).alias("iterations"),
        F.lit(fit.converged).alias("converged")) for name, fit in runs.items()]
    return parts[0].unionByName(parts[1])
