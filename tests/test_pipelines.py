"""Queries without a SQL definition: windows, sequence model, curves, search, tuning, refit and feature build."""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from visitlens.operators.occupancy import occupancy_sweep
from visitlens.operators.visits import keep_recomputable
from visitlens.plans import models as MO
from visitlens.plans.common import checked_in_visits
from visitlens.plans import search as SE


def test_sequence_regression_beats_mean(spark, mid_dir):
    steps, cut, (mean, _sd) = MO.sequence_steps(spark, mid_dir)
    preds = MO.sequence_regression(spark, mid_dir)
    truth = steps.filter("_own AND label IS NOT NULL AND t > {} AND t >= 30".format(cut))\
        .select(F.col("visit_id").alias("end_visit_id"), "label")
    r = preds.join(truth, "end_visit_id").agg(
        F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("label") - F.lit(mean)) ** 2)).alias("base"), F.count(F.lit(1)).alias("n")).first()
    assert r["n"] == truth.count() == preds.count()
    assert r["rmse"] <= 0.97 * r["base"]


@pytest.mark.parametrize("layers", [1, 2])
def test_occupancy_from_preceding_visits(spark, mid_dir, layers):
    got = MO.occupancy_sequence_regression(spark, mid_dir, layers=layers).toPandas().set_index("visit_id")
    kept = keep_recomputable(checked_in_visits(spark, mid_dir))
    truth = occupancy_sweep(kept).select("visit_id", "occupancy").toPandas().set_index("visit_id")["occupancy"]
    order = kept.select("in_date", "in_sec", "visit_id").toPandas().sort_values(["in_date", "in_sec", "visit_id"])["visit_id"]
    cut = int(0.75 * len(order))
    assert sorted(got.index) == sorted(order[cut:])
    assert (got["occupancy"] == truth[got.index]).all() and np.isfinite(got["prediction"]).all()
    error = lambda prediction: ((got["occupancy"] - prediction) ** 2).mean() ** 0.5
    assert error(got["prediction"]) <= 0.8 * error(truth[order[29:cut]].mean())


def test_occupancy_windows_longer_than_the_training_part(spark, small_dir):
    n = keep_recomputable(checked_in_visits(spark, small_dir)).count()
    got = MO.occupancy_sequence_regression(spark, small_dir, length=n - 1).toPandas()
    assert len(got) == 2 and np.isfinite(got["prediction"]).all()
    assert MO.occupancy_sequence_regression(spark, small_dir, length=n + 1).count() == 0


def test_learning_curves_flag_the_best_epoch(spark, small_dir):
    got = SE.learning_curves(spark, small_dir, {"epochs": 4, "hidden": [8]}).toPandas()
    assert list(got["epoch"]) == [1, 2, 3, 4]
    assert got["best"].sum() == 1
    assert got.loc[got["best"], "valid_rmse"].iloc[0] == got["valid_rmse"].min()


def test_pruned_search_laws(spark, small_dir):
    got = SE.pruned_search(spark, small_dir, trials=5, epochs=3, startup=2, top=2).toPandas()
    assert list(got["trial"]) == [1, 2, 3, 4, 5]
    assert set(got["state"]) <= {"complete", "pruned"}
    assert (got.loc[got["state"] == "complete", "epochs_run"] == 3).all()
    assert (got.loc[got["state"] == "pruned", "epochs_run"] <= 3).all()
    assert sorted(got["rank"]) == [1, 2, 3, 4, 5]
    assert got["top"].sum() == min(2, (got["state"] == "complete").sum())
    again = SE.pruned_search(spark, small_dir, trials=5, epochs=3, startup=2, top=2).toPandas()
    assert list(again["params"]) == list(got["params"])
