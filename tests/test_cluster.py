"""k-means, k-means++ seeding and their comparison, against a NumPy Lloyd and the laws of the method."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from visitlens.operators import cluster as CL
from visitlens.plans import cluster as PC


def _numpy_lloyd(X: np.ndarray, C: np.ndarray, max_iter: int = 100):
    prev = None
    for it in range(1, max_iter + 1):
        d = ((X[:, None, :] - C[None]) ** 2).sum(-1)
        a = d.argmin(1)
        if prev is not None and (a == prev).all():
            return C, it
        C = np.array([X[a == j].mean(0) if (a == j).any() else C[j] for j in range(len(C))])
        prev = a
    return C, max_iter


@pytest.fixture(scope="module")
def point_dir(spark, tmp_path_factory):
    """Planted clusters plus odd rows: repeated ids, null and NaN coordinates, shared locations."""
    rng = np.random.default_rng(5)
    centres = np.array([[0, 0], [10, 0], [0, 10], [10, 10], [5, 5]], dtype=float)
    pts = np.vstack([c + rng.normal(0, 0.7, size=(40, 2)) for c in centres])
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(pts)]
    rows += [rows[3], rows[7]]                      # exact repeats count once
    rows += [(1000, 1.0, None), (1001, float("nan"), 2.0)]  # dropped: a coordinate is missing
    rows += [(1002, rows[10][1], rows[10][2]), (1003, rows[10][1], rows[10][2])]  # same location as id 10
    folder = str(tmp_path_factory.mktemp("points"))
    spark.createDataFrame(rows, "point_id long, x double, y double").coalesce(2)\
        .write.parquet(os.path.join(folder, "cluster_points.parquet"))
    return folder


def _points(spark, folder):
    df = PC.points(spark, folder).toPandas().sort_values("point_id")
    return df


def test_clean_points_drops_missing_and_repeats(spark, point_dir):
    df = _points(spark, point_dir)
    assert len(df) == 202 and df["point_id"].is_unique


def test_lloyd_equals_numpy(spark, point_dir):
    pts = PC.points(spark, point_dir)
    X = _points(spark, point_dir)[["x", "y"]].to_numpy()
    init = CL.random_centres(pts, 5, seed=11)
    fit = CL.lloyd(pts, init)
    C, it = _numpy_lloyd(X, np.array(init))
    assert fit.converged and fit.iterations == it
    assert np.allclose(np.array(fit.centres), C, atol=1e-9)


def test_kmeans_laws(spark, point_dir):
    res = PC.kmeans(spark, point_dir, k=5, seed=3).toPandas().sort_values("cluster")
    X = _points(spark, point_dir)[["x", "y"]].to_numpy()
    C = res[["x", "y"]].to_numpy()
    assert list(res.columns) == ["cluster", "x", "y", "size", "wcss"]
    assert res["size"].sum() == len(X)
    a = ((X[:, None, :] - C[None]) ** 2).sum(-1).argmin(1)
    for j in range(5):
        members = X[a == j]
        assert len(members) == res["size"].iloc[j]
        if len(members):
            assert np.allclose(members.mean(0), C[j], atol=1e-9)
            assert math.isclose(((members - C[j]) ** 2).sum(), res["wcss"].iloc[j], rel_tol=1e-9)


def test_random_centres_are_distinct_locations(spark, point_dir):
    init = CL.random_centres(PC.points(spark, point_dir), 5, seed=2)
    assert len(set(init)) == 5


def test_kmeanspp_laws(spark, point_dir):
    a = PC.kmeanspp_seeds(spark, point_dir, k=6, seed=9).toPandas().sort_values("seed_no")
    b = PC.kmeanspp_seeds(spark, point_dir, k=6, seed=9).toPandas().sort_values("seed_no")
    pts = _points(spark, point_dir).set_index("point_id")
    assert list(a["seed_no"]) == [1, 2, 3, 4, 5, 6]
    assert a.equals(b)
    for _, r in a.iterrows():
        assert pts.loc[r["point_id"], "x"] == r["x"] and pts.loc[r["point_id"], "y"] == r["y"]
    assert len({(r.x, r.y) for r in a.itertuples()}) == 6


def test_kmeanspp_prefers_far_points(spark, tmp_path):
    """Two far-apart groups: the second draw lands in the group the first did not."""
    rows = [(i, float(i % 3) * 0.01, 0.0) for i in range(30)] + [(100 + i, 1000.0 + i * 0.01, 0.0) for i in range(3)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, "point_id long, x double, y double").write.parquet(
        os.path.join(folder, "cluster_points.parquet"))
    for seed in range(5):
        got = PC.kmeanspp_seeds(spark, folder, k=2, seed=seed).toPandas().sort_values("seed_no")
        xs = list(got["x"])
        assert (xs[0] > 500) != (xs[1] > 500)


def test_init_compare_wcss_is_recomputable(spark, point_dir):
    res = PC.kmeans_init_compare(spark, point_dir, k=5, seed=4).toPandas().set_index("init")
    assert set(res.index) == {"random", "kmeanspp"}
    assert (res["iterations"] >= 1).all() and res["converged"].all()
    X = _points(spark, point_dir)[["x", "y"]].to_numpy()
    pts = PC.points(spark, point_dir)
    fit = CL.lloyd(pts, CL.random_centres(pts, 5, 4))
    d = ((X[:, None, :] - np.array(fit.centres)[None]) ** 2).sum(-1).min(1).sum()
    assert math.isclose(d, res.loc["random", "wcss"], rel_tol=1e-9)
