"""Neural learning curves and a seeded random search that prunes trials against the median.

Both train with :func:`visitlens.operators.neural.train` (one Spark job per
epoch over the training visits, one forward pass over the holdout), after the
recipe is fitted on training rows only.  The driver keeps per-epoch numbers
only.
"""

from __future__ import annotations

import json
import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators import neural as NN
from visitlens.plans.models import SEED, labelled_split, recipe_stage

CURVE_PARAMS = {"kind": "mlp", "hidden": [64, 32], "epochs": 12, "learn_rate": 3e-3, "dropout": 0.1,
                "decay": 1e-4, "batch": 256}


def prepared_xy(spark: SparkSession, data_dir: str, seed: int = SEED) -> tuple[DataFrame, DataFrame, int, tuple[float, float]]:
    """Training and holdout rows, packed, from a recipe fitted on the training rows; number of inputs and label moments."""
    df = labelled_split(spark, data_dir, seed)
    train, test = df.filter(F.col("split") == "train"), df.filter(F.col("split") == "test")
    recipe = recipe_stage().fit(train)
    tr, te = (NN.xy_frame(recipe.transform(part)) for part in (train, test))
    return NN.packed_xy(tr), NN.packed_xy(te), len(tr.first()["x"]), NN.label_moments(tr)


def _spec_cfg(params: dict, inputs: int, seed: int) -> tuple[NN.Spec, NN.TrainConfig]:
    spec = NN.Spec(params.get("kind", "mlp"), inputs, [int(h) for h in params["hidden"]],
                   int(params.get("layers", 2)), params.get("activation", "relu"), float(params.get("dropout", 0.0)))
    cfg = NN.TrainConfig(int(params["epochs"]), float(params["learn_rate"]), int(params.get("batch", 256)),
                         float(params.get("decay", 1e-4)), seed)
    return spec, cfg


def learning_curves(spark: SparkSession, data_dir: str, params: dict | None = None, seed: int = SEED) -> DataFrame:
    """Per epoch: training and validation RMSE of a neural regressor; the epoch with the lowest
    validation RMSE is flagged ``best`` and carries its validation R²."""
    params = dict(CURVE_PARAMS, **(params or {}))
    tr, te, inputs, moments = prepared_xy(spark, data_dir, seed)
    spec, cfg = _spec_cfg(params, inputs, seed)
    _w, _m, _s, history = NN.train(spec, cfg, tr, te, reader=NN.packed_reader, label_stats=moments)
    best = min(history, key=lambda r: (r["valid_rmse"], r["epoch"]))["epoch"]
    rows = [(r["epoch"], float(r["train_rmse"]), float(r["valid_rmse"]), float(r["valid_rsq"]), r["epoch"] == best)
            for r in history]
    return spark.createDataFrame(rows, "epoch int, train_rmse double, valid_rmse double, valid_rsq double, "
                                       "best boolean")


def sample_params(rng: np.random.Generator, epochs: int) -> dict:
    """One draw from the search space: widths, depth, log-uniform learning rate, dropout, decay."""
    layers = int(rng.integers(1, 4))
    widths = [int(rng.choice([16, 32, 64, 128])) for _ in range(layers)]
    return {"kind": "mlp", "hidden": widths, "epochs": epochs,
            "learn_rate": float(math.exp(rng.uniform(math.log(1e-3), math.log(1e-2)))),
            "dropout": float(rng.uniform(0.0, 0.3)), "decay": float(rng.choice([1e-5, 1e-4])), "batch": 256}


def pruned_search(spark: SparkSession, data_dir: str, trials: int = 8, epochs: int = 6, startup: int = 5,
                  top: int = 4, seed: int = SEED) -> DataFrame:
    """Seeded random search with median pruning.

    Trial k trains for up to ``epochs`` epochs.  Once ``startup`` trials have
    completed, a trial stops as ``pruned`` at the first epoch where its best
    validation RMSE so far is worse than the median of the completed trials'
    validation RMSE at that epoch.  One row per trial: state, epochs run, best
    validation RMSE and its epoch, parameters, rank among all trials by best
    RMSE, and whether it is among the ``top`` completed trials.
    """
    rng = np.random.default_rng(seed)
    tr, te, inputs, moments = prepared_xy(spark, data_dir, seed)
    completed: list[list[float]] = []
    results = []
    for trial in range(1, trials + 1):
        params = sample_params(rng, epochs)
        spec, cfg = _spec_cfg(params, inputs, seed + trial)
        curve: list[float] = []
        state = {"pruned": False}

        def on_epoch(epoch, record, curve=curve, state=state):
            curve.append(record["valid_rmse"])
            if len(completed) >= startup:
                at = [c[epoch - 1] for c in completed if len(c) >= epoch]
                if at and min(curve) > float(np.median(at)):
                    state["pruned"] = True
                    return True
            return False

        NN.train(spec, cfg, tr, te, on_epoch=on_epoch, reader=NN.packed_reader, label_stats=moments)
        if not state["pruned"]:
            completed.append(curve)
        best_epoch = int(np.argmin(curve)) + 1
        results.append([trial, "pruned" if state["pruned"] else "complete", len(curve), float(min(curve)),
                        best_epoch, json.dumps(params, sort_keys=True)])
    order = sorted(range(len(results)), key=lambda i: (results[i][3], results[i][0]))
    done = [i for i in order if results[i][1] == "complete"][:top]
    rows = [tuple(r) + (order.index(i) + 1, i in done) for i, r in enumerate(results)]
    return spark.createDataFrame(rows, "trial int, state string, epochs_run int, best_valid_rmse double, "
                                       "best_epoch int, params string, rank int, top boolean")
