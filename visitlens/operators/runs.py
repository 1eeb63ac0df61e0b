"""Run registry, stored predictions and run selection.

Runs are small (one row per training run); predictions grow with the data.
Selections therefore pick run ids on the small ``model_runs`` table and reach
the predictions by a semi-join on run_id, never by collecting ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DURATION = "Duration_In_Min"
OCCUPANCY = "Occupancy"


def distinct_runs(runs: DataFrame) -> DataFrame:
    """One row per run_id (a run logged twice has identical rows)."""
    return runs.dropDuplicates(["run_id"])


def distinct_predictions(preds: DataFrame) -> DataFrame:
    """One row per (run_id, visit_id); NaN predictions become null."""
    return preds.dropDuplicates(["run_id", "visit_id"]).withColumn(
        "prediction", F.when(~F.isnan("prediction"), F.col("prediction")))


def runs_with_predictions(runs: DataFrame, preds: DataFrame) -> DataFrame:
    """Distinct runs that have at least one stored prediction."""
    return distinct_runs(runs).join(preds.select("run_id").distinct(), "run_id", "left_semi")


def default_tuning_duration_run(runs: DataFrame, preds: DataFrame) -> DataFrame:
    """The ok tuning run of target duration with the smallest run_id having predictions."""
    cand = runs_with_predictions(runs, preds).filter(
        (F.col("target") == DURATION) & (F.col("run_kind") == "tuning") & (F.col("status") == "ok"))
    return cand.agg(F.min("run_id").alias("run_id")).filter(F.col("run_id").isNotNull())


def latest_final_run(runs: DataFrame, preds: DataFrame, target: str = DURATION) -> DataFrame:
    """Among ok final runs of the target with predictions, the latest created_at (ties: larger run_id)."""
    cand = runs_with_predictions(runs, preds).filter(
        (F.col("target") == target) & (F.col("run_kind") == "final") & (F.col("status") == "ok"))
    w = Window.orderBy(F.col("created_at").desc(), F.col("run_id").desc())
    return cand.select("run_id", F.row_number().over(w).alias("_r")).filter("_r = 1").select("run_id")


def run_selector(spark, run_id: int | None, default: DataFrame) -> DataFrame:
    """A one-column run_id table: the given run, or the default choice."""
    if run_id is None:
        return default
    return spark.range(1).select(F.lit(int(run_id)).cast("long").alias("run_id"))
