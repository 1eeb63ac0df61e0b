"""Run registry and prediction files over several inputs, and occupancy reports built on stored runs."""

from __future__ import annotations

import datetime
import os
import subprocess
import sys

import pandas as pd
import pytest
from pyspark.sql import functions as F

from oracle import assert_same, run_sql
from visitlens.plans import occupancy as OC
from visitlens.sources.tables import MODEL_RUNS_SCHEMA


def _input(spark, folder, run_ids):
    """Made-up runs, one a day, with two predictions each."""
    runs = [(i, "Occupancy", "linear", "final", datetime.datetime(2024, 1, i), "{}", 1, 1.0, 0, None, None, "ok") for i in run_ids]
    spark.createDataFrame(runs, MODEL_RUNS_SCHEMA).write.parquet(f"{folder}/model_runs.parquet")
    preds = [(i, v, float(i)) for i in run_ids for v in (1, 2)]
    spark.createDataFrame(preds, "run_id long, visit_id long, prediction double").write.parquet(f"{folder}/run_predictions.parquet")
    return str(folder)


def test_occupancy_diagnostics(spark, mid_dir):
    assert_same(OC.occupancy_diagnostics(spark, mid_dir), run_sql(mid_dir, OC.OCCUPANCY_DIAGNOSTICS_SQL), ["run_id", "predicted"])


def test_busy_hours_cover_all_visits(spark, mid_dir):
    got = OC.forecast_busy_hours(spark, mid_dir).agg(F.sum("observed_visits"), F.sum("scored_visits"), F.count("direct_mean"),
                                                     F.count("imputed_mean")).first()
    scored = OC.imputed_occupancy(spark, mid_dir).count()
    assert got[0] == OC.occupancy_by_weekday_hour(spark, mid_dir).agg(F.sum("visits")).first()[0]
    assert got[1] == scored and got[2] > 0 and got[3] > 0
