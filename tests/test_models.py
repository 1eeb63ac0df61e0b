"""Model families: exact gradients, planted signals, save/load, holdout quality and CV laws."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from visitlens.operators import neural as NN
from visitlens.plans import models as MO


@pytest.mark.parametrize("kind,act", [("mlp", "relu"), ("mlp", "tanh"), ("gated", "gelu"), ("encoder", "gelu"),
                                      ("encoder", "relu"), ("min_lstm", "relu"), ("sequence", "relu")])
def test_backward_matches_finite_differences(kind, act):
    rng = np.random.default_rng(0)
    steps = 4 if kind in ("min_lstm", "sequence") else 1
    spec = NN.Spec(kind, 5, [6, 4] if kind == "mlp" else [6], layers=2, activation=act, steps=steps)
    w = spec.init(1) + rng.normal(0, 0.1, spec.size)
    X, y = rng.normal(size=(7, 5 * steps)), rng.normal(size=7)

    def loss(vec):
        pred, _ = NN.forward(spec, spec.unflatten(vec), X)
        return float(((pred - y) ** 2).mean())

    pred, cache = NN.forward(spec, spec.unflatten(w), X)
    grad = spec.flatten(NN.backward(spec, spec.unflatten(w), cache, 2.0 * (pred - y) / len(y)))
    eps = 1e-6
    for i in rng.choice(spec.size, size=min(40, spec.size), replace=False):
        e = np.zeros(spec.size)
        e[i] = eps
        num = (loss(w + e) - loss(w - e)) / (2 * eps)
        assert math.isclose(num, grad[i], rel_tol=1e-4, abs_tol=1e-7), (i, num, grad[i])


class Counted(np.ndarray):
    """An array whose results count how many exponentials and powers were worked out."""

    spent = 0

    def __array_ufunc__(self, ufunc, method, *inputs, out=None, **kwargs):
        plain = lambda arrays: tuple(a.view(np.ndarray) if isinstance(a, Counted) else a for a in arrays)
        result = getattr(ufunc, method)(*plain(inputs), **kwargs, **({"out": plain(out)} if out else {}))
        if ufunc in (np.exp, np.tanh, np.power, np.logaddexp):
            Counted.spent += result.size
        return result.view(Counted) if isinstance(result, np.ndarray) else result


@pytest.mark.parametrize("kind,most", [("sequence", 2), ("min_lstm", 3), ("encoder", 4)])
def test_a_training_step_works_out_each_exponential_once(monkeypatch, kind, most):
    monkeypatch.setattr(Counted, "spent", 0)
    steps = 1 if kind == "encoder" else 10
    spec = NN.Spec(kind, 5, [8], layers=1, activation="gelu", steps=steps)
    p = spec.unflatten(spec.init(1).view(Counted))
    pred, cache = NN.forward(spec, p, np.random.default_rng(0).normal(size=(20, 5 * steps)).view(Counted))
    NN.backward(spec, p, cache, np.asarray(pred))
    assert 0 < Counted.spent <= most * 20 * steps * 8


@pytest.mark.parametrize("kind", ["sequence", "min_lstm"])
def test_gates_that_underflow_still_give_a_state(kind):
    spec = NN.Spec(kind, 1, [2], layers=1, steps=3)
    p = {name: np.full(shape, 900.0 if name == "Wf0" else 800.0) for name, shape in spec.shapes.items()}
    X = np.array([[-1.0, -1.0, -2.0], [1e9, -1e9, 1e9], [0.0, 0.0, 0.0]])
    for name in p:
        if name.startswith("b"):
            p[name][:] = 0
    with np.errstate(over="raise", invalid="raise"):
        pred, cache = NN.forward(spec, p, X)
        grads = NN.backward(spec, p, cache, np.ones(3))
    assert np.isfinite(pred).all() and all(np.isfinite(g).all() for g in grads.values())
    assert np.allclose(pred, NN.predicted(spec, p, X))


def _planted(spark, n=3000, seed=1):
    rng = np.random.default_rng(seed)
    x1, x2, x3 = rng.uniform(0, 1, n), rng.uniform(0, 1, n), rng.integers(0, 2, n)
    y = 5 + 3 * np.maximum(0, x1 - 0.3) - 2 * np.maximum(0, 0.5 - x2) + 0.5 * x3 + rng.normal(0, 0.01, n)
    rows = [(Vectors.dense([float(a), float(b), float(c)]), float(t)) for a, b, c, t in zip(x1, x2, x3, y)]
    return spark.createDataFrame(rows, ["features", "label"]).repartition(4)


def _rsq(df):
    r = df.agg(F.sum((F.col("label") - F.col("prediction")) ** 2).alias("sse"),
               F.var_pop("label").alias("v"), F.count(F.lit(1)).alias("n")).first()
    return 1 - r["sse"] / (r["v"] * r["n"])


@pytest.mark.parametrize("kind", ["mlp", "gated", "encoder"])
def test_neural_learns_planted_signal(spark, kind, tmp_path):
    df = _planted(spark, n=2000)
    est = NN.NeuralRegressor(kind=kind, hidden=[16, 8] if kind == "mlp" else [16], layers=1, epochs=25,
                             learnRate=5e-3, batchSize=64, activation="tanh", seed=2)
    model = est.fit(df)
    assert _rsq(model.transform(df)) > 0.9
    path = str(tmp_path / kind)
    model.write().overwrite().save(path)
    again = NN.NeuralModel.load(path)
    assert np.allclose([r[0] for r in again.transform(df).select("prediction").collect()],
                       [r[0] for r in model.transform(df).select("prediction").collect()])


@pytest.mark.parametrize("family", ["random_forest", "mars", "mlp"])
def test_holdout_quality_beats_mean(spark, mid_dir, family):
    df = MO.labelled_split(spark, mid_dir)
    mean = df.filter("split = 'train'").agg(F.avg("label")).first()[0]
    preds = MO.holdout_predictions(spark, mid_dir, family)
    test = df.filter("split = 'test'").select("visit_id", "label")
    r = preds.join(test, "visit_id").agg(
        F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("label") - F.lit(mean)) ** 2)).alias("base"), F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("prediction").isNull() | F.isnan("prediction")).alias("bad")).first()
    assert r["n"] == test.count() == preds.count() and r["bad"] == 0
    assert r["rmse"] <= 0.97 * r["base"]


def test_occupancy_target_is_the_sweep(spark, small_dir):
    from visitlens.plans import occupancy as OC
    lab = MO.labelled_split(spark, small_dir, target="occupancy").select("visit_id", "label", "split")
    assert lab.filter("label < 0").count() == 0  # a zero-length visit alone counts 0
    swept = OC.occupancy_at_checkin(spark, small_dir)
    assert lab.count() <= swept.count()
    preds = MO.holdout_predictions(spark, small_dir, "random_forest", {"trees": 10, "depth": 5}, target="occupancy")
    assert preds.count() == lab.filter("split = 'test'").count()


def test_occupancy_regression_beats_mean(spark, mid_dir):
    lab = MO.labelled_split(spark, mid_dir, target="occupancy")
    mean = lab.filter("split = 'train'").agg(F.avg("label")).first()[0]
    preds = MO.occupancy_regression(spark, mid_dir)
    r = preds.join(lab.filter("split = 'test'").select("visit_id", "label"), "visit_id").agg(
        F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("label") - F.lit(mean)) ** 2)).alias("base"),
        F.min("predicted_count").alias("lo")).first()
    assert r["rmse"] <= 0.97 * r["base"] and r["lo"] >= 1
