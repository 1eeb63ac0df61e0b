"""Duration models: fit on the training split of labelled visits, predict the holdout.

Every family runs as ``Pipeline([VisitRecipe, estimator])``: the recipe learns
its statistics from training rows only, and the fitted ``PipelineModel`` is one
persistable object.  The labelled, feature-derived visit table is checkpointed
once into the session's checkpoint folder before fitting, because every
estimator passes over it many times; the checkpoint cuts the lineage of
parsing, text classification and the hash split, so a lost executor recomputes
from the checkpoint, not from the raw export.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators import models as MD
from visitlens.operators.occupancy import occupancy_sweep
from visitlens.operators.recipe import VisitRecipe
from visitlens.plans.preprocess import MODEL_CATEGORICAL, MODEL_NUMERIC, split_visits
from visitlens.plans.common import shared_checkpoint
from visitlens.session import checkpoint_table

SEED = 3
TRAIN_SHARE = 0.75

# Default settings per family for a single holdout fit.
DEFAULT_PARAMS = {
    "random_forest": {"trees": 300, "depth": 8, "min_n": 15, "mtry": "onethird"},
    "boosted_trees": {"trees": 40, "depth": 5, "learn_rate": 0.1, "min_n": 10, "mtry": "all"},
    "mars": {"num_terms": 15, "knots": 10},
    "linear": {"penalty": 0.0},
    "mlp": {"hidden": [64, 32], "epochs": 15, "learn_rate": 3e-3, "dropout": 0.1, "decay": 1e-4, "batch": 256},
    "gated": {"hidden": [64], "layers": 2, "epochs": 15, "learn_rate": 3e-3, "decay": 1e-4, "batch": 256},
    "encoder": {"hidden": [32], "layers": 2, "epochs": 15, "learn_rate": 2e-3, "decay": 1e-4, "batch": 256,
                "activation": "gelu"},
}


TARGETS = ("duration", "occupancy")


def labelled_split(spark: SparkSession, data_dir: str, seed: int = SEED, share: float = TRAIN_SHARE,
                   target: str = "duration") -> DataFrame:
    """Labelled visits with predictors, ``label`` and ``split``, checkpointed.

    ``target='duration'``: recomputed minutes.  ``target='occupancy'``: people
    present at the visit's check-in, swept over the labelled visits themselves
    (null for a visit whose check-in does not parse, which is then left out).
    Neither target is a predictor of the other.

    The checkpoint is shared by every model query of the session that asks for
    the same split of the same visit files (same paths, sizes and modification
    times), so the feature derivation runs once per session, not once per model.
    """
    if target not in TARGETS:
        raise ValueError(f"unknown target {target!r}; known: {TARGETS}")

    def build() -> DataFrame:
        df = split_visits(spark, data_dir, seed, share)
        if target == "duration":
            return df.withColumn("label", F.col("duration"))
        checked = df.filter(F.col("in_date").isNotNull() & F.col("in_sec").isNotNull())
        occ = occupancy_sweep(checked).select("visit_id", F.col("occupancy").cast("double").alias("label"))
        return checked.join(occ, "visit_id")

    return shared_checkpoint(spark, data_dir, ("visits",), ("labelled_split", int(seed), float(share), target), build)


def recipe_stage(family: str = "") -> VisitRecipe:
    """Preprocessing for a family: trees split on unscaled numbers and level codes, all others get scaled indicators."""
    trees = family in MD.TREES
    return VisitRecipe(numericCols=MODEL_NUMERIC, categoricalCols=MODEL_CATEGORICAL, scale=not trees,
                       encoding="codes" if trees else "indicators")


def workflow(family: str, params: dict | None = None, seed: int = SEED) -> Pipeline:
    """Recipe followed by the family's estimator."""
    chosen = dict(DEFAULT_PARAMS.get(family, {}), **(params or {}))
    return Pipeline(stages=[recipe_stage(family), MD.build(family, chosen, seed)])


def fit_workflow(family: str, train: DataFrame, params: dict | None = None, seed: int = SEED) -> PipelineModel:
    return workflow(family, params, seed).fit(train)


def holdout_predictions(spark: SparkSession, data_dir: str, family: str, params: dict | None = None,
                        seed: int = SEED, target: str = "duration") -> DataFrame:
    """visit_id, prediction for every holdout visit, from a fit on the training visits."""
    df = labelled_split(spark, data_dir, seed, target=target)
    model = fit_workflow(family, df.filter(F.col("split") == "train"), params, seed)
    out = model.transform(df.filter(F.col("split") == "test"))
    return out.select("visit_id", F.col("prediction").cast("double").alias("prediction"))


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random-forest regression of visit duration, scored on the holdout."""
    return holdout_predictions(spark, data_dir, "random_forest")


def boosted_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted tree regression of visit duration, scored on the holdout."""
    return holdout_predictions(spark, data_dir, "boosted_trees")


def mars_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Additive hinge-function regression of visit duration, scored on the holdout."""
    return holdout_predictions(spark, data_dir, "mars")


def mlp_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed-forward network regression of visit duration, scored on the holdout."""
    return holdout_predictions(spark, data_dir, "mlp")


def gated_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gated-block network regression of visit duration, scored on the holdout."""
    return holdout_predictions(spark, data_dir, "gated")


def encoder_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single-token encoder regression of visit duration, scored on the holdout."""
    return holdout_predictions(spark, data_dir, "encoder")


# ---------------------------------------------------------------- windows in time order

SEQUENCE_FEATURES = ["check_in_hour", "check_in_minute", "course_code_by_thousands", "cumulative_gpa",
                     "term_credit_hours"]
SEQUENCE_PARAMS = {"hidden": [32], "epochs": 12, "learn_rate": 3e-3, "batch": 128, "decay": 1e-5, "clip": 1.0}


def window_steps(series: DataFrame, features: list[str], length: int, share: float = TRAIN_SHARE, as_is: tuple[str, ...] = ()):
    """An ordered series (``t``, ``visit_id``, ``label``, predictors) cut into blocks that hold whole windows.

    ``features`` are imputed and scaled by statistics of the training positions, the first ``share``
    of all; columns ``as_is`` stay.  Returns the blocks, the last training position, and mean and
    standard deviation of the labels of training windows, or None where there is no such window.
    """
    from visitlens.operators import sequence as SQ

    series = checkpoint_table(series)
    cut = int(series.count() * share)
    train_rows = series.filter(F.col("t") <= cut)
    stats = train_rows.agg(*[F.avg(c).alias(f"m_{c}") for c in features],
                           *[F.stddev_samp(c).alias(f"s_{c}") for c in features]).first()
    label = train_rows.filter((F.col("t") >= length) & F.col("label").isNotNull())\
        .agg(F.avg("label").alias("m"), F.stddev_pop("label").alias("s")).first()
    prepared = series.select("t", "visit_id", "label", *as_is, *[
        ((F.coalesce(F.col(c), F.lit(stats[f"m_{c}"] or 0.0)) - F.lit(stats[f"m_{c}"] or 0.0))
         / F.lit(stats[f"s_{c}"] or 1.0)).alias(c) for c in features])
    steps = checkpoint_table(SQ.blocked_steps(prepared, length, block_rows=max(SQ.BLOCK_ROWS, 10 * length)))
    return steps, cut, None if label["m"] is None else (float(label["m"]), float(label["s"] or 1.0))


def window_predictions(steps: DataFrame, cut: int, label_stats: tuple[float, float] | None, spec, settings: dict,
                       features: list[str], seed: int = SEED, derive=None) -> DataFrame:
    """``visit_id``, ``label``, ``prediction`` of every labelled window after ``cut``, from a network fitted on those before.

    Without a window to fit on, every prediction is 0.
    """
    from visitlens.operators import neural as NN
    from visitlens.operators import sequence as SQ

    cfg = NN.TrainConfig(settings["epochs"], settings["learn_rate"], settings["batch"], settings["decay"], seed, settings["clip"])
    weights, (y_mean, y_sd) = spec.init(seed), label_stats or (0.0, 0.0)
    if label_stats:
        reader = SQ.window_reader(features, "label", spec.steps, lambda end_t, y: end_t <= cut, derive=derive)
        weights, y_mean, y_sd, _ = NN.train(spec, cfg, steps, reader=reader, label_stats=label_stats)
    later = SQ.window_reader(features, "label", spec.steps, lambda end_t, y: end_t > cut, key="visit_id", derive=derive)

    def predict(batches):
        p = spec.unflatten(weights)
        for X, y, ids in later(batches):
            yield pd.DataFrame({"visit_id": ids.astype("int64"), "label": y, "prediction": NN.predicted(spec, p, X) * y_sd + y_mean})

    return steps.mapInPandas(predict, "visit_id long, label double, prediction double")


def sequence_steps(spark: SparkSession, data_dir: str, length: int = 30, share: float = TRAIN_SHARE):
    """:func:`window_steps` of visit durations in check-in order."""
    from visitlens.operators.recipe import _num
    from visitlens.operators.series import series_positions
    from visitlens.plans.common import checked_in_visits

    visits = checked_in_visits(spark, data_dir).withColumns({
        "check_in_hour": F.floor(F.col("in_sec") / 3600).cast("double"),
        "check_in_minute": F.floor((F.col("in_sec") % 3600) / 60).cast("double")})
    series = series_positions(visits).select("t", "visit_id", F.col("duration").alias("label"),
                                             *[_num(c).alias(c) for c in SEQUENCE_FEATURES])
    return window_steps(series, SEQUENCE_FEATURES, length, share)


def sequence_regression(spark: SparkSession, data_dir: str, length: int = 30, params: dict | None = None,
                        seed: int = SEED) -> DataFrame:
    """Predict each visit's duration from the window of ``length`` visits ending with it, in check-in order.

    Windows ending in the first 75% of positions train a minimal GRU; every
    later window with a label is predicted.  Returns end_visit_id, prediction.
    """
    from visitlens.operators.neural import Spec

    settings = dict(SEQUENCE_PARAMS, **(params or {}))
    steps, cut, label_stats = sequence_steps(spark, data_dir, length)
    spec = Spec("sequence", len(SEQUENCE_FEATURES), list(settings["hidden"]), steps=length)
    found = window_predictions(steps, cut, label_stats, spec, settings, SEQUENCE_FEATURES, seed)
    return found.select(F.col("visit_id").alias("end_visit_id"), "prediction")


ARRIVAL_FEATURES = ["hour", "weekday", "semester_week"]
ARRIVAL_PARAMS = {"hidden": [24], "epochs": 12, "learn_rate": 5e-3, "batch": 128, "decay": 1e-5, "clip": 1.0}


def arrival_steps(windows: np.ndarray) -> np.ndarray:
    """Replace each step's clock, the first column, by how long before the window's last check-in it was.

    The minutes come twice: as a logarithm, which tells a quiet night from a quiet hour, and as a
    share that fades within hours, as the chance does that the visitor is still there.
    """
    minutes = (windows[:, -1:, :1] - windows[:, :, :1]) / 60
    return np.concatenate([np.log1p(minutes) / 4, np.exp(-minutes / 60), windows[:, :, 1:]], axis=2)


def occupancy_sequence_regression(spark: SparkSession, data_dir: str, length: int = 30, layers: int = 1,
                                  params: dict | None = None, seed: int = SEED) -> DataFrame:
    """People present at a check-in, predicted from the ``length`` check-ins that lead up to it by a minimal LSTM.

    Check-outs serve only to count the true ``occupancy``.  Windows that end in the first 75% of
    visits train ``layers`` stacked layers; every later visit with a full window is predicted.
    """
    from visitlens.operators.neural import Spec
    from visitlens.operators.series import series_positions
    from visitlens.operators.visits import keep_recomputable
    from visitlens.plans.common import checked_in_visits

    settings = dict(ARRIVAL_PARAMS, **(params or {}))
    visits = keep_recomputable(checked_in_visits(spark, data_dir))
    people = occupancy_sweep(visits).select("visit_id", F.col("occupancy").cast("double").alias("label"))
    series = series_positions(visits).select(
        "t", "visit_id", (F.unix_date("in_date").cast("double") * 86400 + F.col("in_sec")).alias("clock"),
        (F.col("in_sec") / 3600).alias("hour"), F.weekday("in_date").cast("double").alias("weekday"),
        F.col("semester_week").cast("double").alias("semester_week")).join(people, "visit_id")
    steps, cut, label_stats = window_steps(series, ARRIVAL_FEATURES, length, as_is=("clock",))
    spec = Spec("min_lstm", len(ARRIVAL_FEATURES) + 2, list(settings["hidden"]), layers, steps=length)
    found = window_predictions(steps, cut, label_stats, spec, settings, ["clock", *ARRIVAL_FEATURES], seed, arrival_steps)
    return found.select("visit_id", F.col("label").cast("long").alias("occupancy"), "prediction")


def occupancy_regression(spark: SparkSession, data_dir: str, family: str = "boosted_trees",
                         params: dict | None = None, seed: int = SEED) -> DataFrame:
    """Occupancy at check-in predicted for every holdout visit, plus the whole-person count.

    ``predicted_count`` rounds half to even and floors at one person, as
    occupancy predictions are reported.
    """
    preds = holdout_predictions(spark, data_dir, family, params, seed, target="occupancy")
    return preds.select("visit_id", "prediction",
                        F.greatest(F.lit(1.0), F.bround("prediction", 0)).cast("long").alias("predicted_count"))
