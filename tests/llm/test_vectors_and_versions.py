"""Centroid clusters, hard negatives and version fingerprints against brute force on small rows, odd ones included."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from visitlens.llm import centroids, fingerprints, hard_negatives, vectors

GRID = np.random.default_rng(4).integers(-60, 60, (260, 6))
GRID[:60] = GRID[0]  # one vector holds many rows
ODD = [(None, 1, [1] * 6, "x"), (900, 1, None, "x"), (901, 1, [1, None, 3, 4, 5, 6], "x"), (902, None, [1] * 6, "x")]


@pytest.fixture(scope="module")
def rows(spark):
    sound = [(i, i % 3, v.tolist(), "x") for i, v in enumerate(GRID)]
    return spark.createDataFrame([*sound, *ODD], "id long, label int, vector array<long>, score string")


def plain_clusters(points, centers, rounds):
    for turn in range(rounds + 1):
        gaps = ((points[:, None] - centers[None]) ** 2).sum(2)
        cluster = gaps.argmin(1)
        if turn < rounds:
            centers = np.array([points[cluster == i].sum(0) // (cluster == i).sum() if (cluster == i).any() else c for i, c in enumerate(centers)])
    return cluster, gaps.min(1), centers


@pytest.mark.parametrize("width", [6, 5])
def test_clusters_equal_brute_force(spark, monkeypatch, width):
    monkeypatch.setattr(centroids, "CHUNK", 50)
    points = GRID[:, :width]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(points)] + [(999, None), (998, [1]), (997, [None] * width)], "id long, vector array<long>")
    starts = np.concatenate([points[[0, 1, 70, 80]], [[10_000] * width]])  # two equal centroids, and one that stays empty
    assigned, final = centroids.centroid_clusters(table, starts, 3)
    cluster, distance, centers = plain_clusters(points, starts, 3)
    assert [tuple(r) for r in assigned.orderBy("id").collect()] == list(zip(range(len(points)), cluster, distance))
    assert (final == centers).all()


def test_clusters_of_nothing_and_of_huge_components(spark):
    table = spark.createDataFrame([(1, [2**40, 0])], "id long, vector array<long>")
    assert centroids.centroid_clusters(table.where("false"), np.zeros((2, 2), int))[0].count() == 0
    assert centroids.centroid_clusters(table, np.zeros((0, 0), int))[0].count() == 0
    with pytest.raises(Exception, match="exact distances"):
        centroids.centroid_clusters(table, np.zeros((1, 2), int))


def test_components_fall_on_a_grid(spark):
    values = [[0.5, -0.001], [float("nan"), 1.0], [float("inf"), 1.0], [None, 1.0], [], None, [1.0]]
    table = spark.createDataFrame([(v,) for v in values], "v array<float>")
    assert [r[0] for r in table.select(vectors.on_grid("v", 2)).collect()] == [[128, -1]] + [None] * 6


def test_negatives_equal_brute_force(spark, rows, monkeypatch):
    monkeypatch.setattr(hard_negatives, "TILE", 40)
    monkeypatch.setattr(hard_negatives, "STORED", 100)
    got = hard_negatives.hard_negatives(rows, rows.where("id % 20 = 0"), positives=3, k=4)
    want = set()
    for q in range(0, 260, 20):
        scores = [(-int(GRID[i] @ GRID[q]), i) for i in range(260) if i != q]
        for best, positive in sorted(s for s in scores if s[1] % 3 == q % 3)[:3]:
            near = sorted(s for s in scores if s[1] % 3 != q % 3 and 30 * -best <= 100 * -s[0] <= 90 * -best)[:4]
            want |= {(q, positive, rank, i, -best, -score) for rank, (score, i) in enumerate(near, 1)}
    assert {tuple(r) for r in got.collect()} == want and len(want) > 50
    assert hard_negatives.hard_negatives(rows.where("false"), rows).count() == 0
    assert hard_negatives.hard_negatives(rows, rows.where("false")).count() == 0


def test_pairs_scored_at_once_do_not_grow_with_the_batches():
    batches = [pa.RecordBatch.from_pydict({"id": range(start, start + n)}) for start, n in ((0, 1000), (1000, 3), (1003, 5))]
    cut = [*hard_negatives.tiles(iter(batches), 128)]
    assert max(t.num_rows for t in cut) == 128
    assert [i for t in cut for i in t["id"].to_pylist()] == [*range(1008)]


def test_segment_bounds_hold_every_inner_product():
    some = np.random.default_rng(5).integers(-50, 50, (40, 16)).astype(float)
    facts = hard_negatives.summaries(some)
    for level in hard_negatives.LEVELS:
        center, reach = (facts[f"{name}{level}"] @ facts[f"{name}{level}"].T for name in ("mean", "deviation"))
        assert (np.abs(some @ some.T - center) <= reach + 1e-6).all()


# Made up for the test: versions with few, many and no common paragraphs.
LONG = "\n".join(f"line {i} of a long text" for i in range(700))
VERSIONS = [("a b c\nd e", "a b c\nf g"), ("same", "same"), (None, ""), ("", "x"), (None, None), (" \n\t", "x\nx\nx"), (LONG, LONG.replace("line 5", "row 5")),
            (LONG, LONG[::-1]), ("w " * 5000, "w " * 4999 + "v"), ("a" * 100_000, "a" * 99_999), (LONG + "\nA", "A")]


def paragraphs(text):
    words = fingerprints.WORDS - 1
    return set(re.findall(rf"[^\x20\x09-\x0D]+(?:[\x20\x09\x0B-\x0D]+[^\x20\x09-\x0D]+){{0,{words}}}", text or ""))


def test_changes_equal_set_differences(spark):
    table = spark.createDataFrame([(*v, "x") for v in VERSIONS], "old_text string, new_text string, likeness string")
    for r in fingerprints.compare_versions(table).collect():
        old, new = paragraphs(r["old_text"]), paragraphs(r["new_text"])
        assert (len(r["removed"]), len(r["added"])) == (len(old - new), len(new - old))
        assert r["likeness"] == pytest.approx(2 * len(old & new) / (len(old) + len(new)) if old or new else 1)
    assert fingerprints.compare_versions(table.where("false")).count() == 0


def test_equal_texts_have_equal_fingerprints(spark):
    table = spark.createDataFrame([(t,) for v in VERSIONS for t in v], "text string")
    print_of = {r[0] or "": r[1] for r in table.select("text", fingerprints.fingerprint(fingerprints.paragraph_digests(F.col("text")))).collect()}
    sets = {text: frozenset(paragraphs(text)) for text in print_of}
    assert len(set(print_of.values())) == len(set(sets.values()))
