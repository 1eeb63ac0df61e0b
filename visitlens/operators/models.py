"""Model families for visit regression: an ``Estimator`` factory each, and quick grids for some.

A family maps a parameter dict to an unfitted estimator reading ``features``
and ``label``.  Boosted trees are MLlib's; forests, MARS and the neural families
are the Spark-trained estimators of :mod:`visitlens.operators.trees`,
:mod:`visitlens.operators.mars` and :mod:`visitlens.operators.neural`.  Grids are lists of parameter dicts.  Only
quick ones of one or two settings per family are supplied, so a run stays
within minutes; :func:`grid` builds larger ones.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable

from pyspark.ml import Estimator
from pyspark.ml.regression import GBTRegressor, LinearRegression

from visitlens.operators.mars import MarsRegressor
from visitlens.operators.neural import NeuralRegressor
from visitlens.operators.trees import TreesRegressor


TREES = ("random_forest", "boosted_trees")
TREE_MEMORY_MB = 1024  # for the statistics of the nodes that are split in one pass


def _subset(mtry) -> str:
    return "all" if mtry is None else str(mtry) if isinstance(mtry, str) else str(int(mtry))


def random_forest(params: dict, seed: int = 3) -> Estimator:
    """Bagged regression trees; ``min_n`` bounds each child node, ``mtry`` the features tried per split."""
    return TreesRegressor(trees=int(params.get("trees", 60)), depth=int(params.get("depth", 10)),
                          minRows=int(params.get("min_n", 15)), subset=_subset(params.get("mtry", "onethird")),
                          sample=float(params.get("sample", 1.0)), seed=seed)


def boosted_trees(params: dict, seed: int = 3) -> Estimator:
    """Squared-error gradient boosting of regression trees."""
    return GBTRegressor(maxIter=int(params.get("trees", 40)), maxDepth=int(params.get("depth", 5)),
                        stepSize=float(params.get("learn_rate", 0.1)),
                        minInstancesPerNode=int(params.get("min_n", 10)),
                        featureSubsetStrategy=_subset(params.get("mtry", "all")),
                        subsamplingRate=float(params.get("sample", 1.0)), maxMemoryInMB=TREE_MEMORY_MB, seed=seed)


def linear(params: dict, seed: int = 3) -> Estimator:
    return LinearRegression(regParam=float(params.get("penalty", 0.0)))


def mars(params: dict, seed: int = 3) -> Estimator:
    return MarsRegressor(maxTerms=int(params.get("num_terms", 15)), knots=int(params.get("knots", 10)))


def _neural(kind: str) -> Callable[[dict, int], Estimator]:
    def make(params: dict, seed: int = 3) -> Estimator:
        return NeuralRegressor(kind=kind, hidden=[int(h) for h in params.get("hidden", [64, 32])],
                               epochs=int(params.get("epochs", 20)), learnRate=float(params.get("learn_rate", 3e-3)),
                               dropout=float(params.get("dropout", 0.0)), decay=float(params.get("decay", 1e-4)),
                               batchSize=int(params.get("batch", 256)), layers=int(params.get("layers", 2)),
                               activation=str(params.get("activation", "relu")), seed=seed)
    return make


FAMILIES: dict[str, Callable[[dict, int], Estimator]] = {
    "random_forest": random_forest,
    "boosted_trees": boosted_trees,
    "linear": linear,
    "mars": mars,
    "mlp": _neural("mlp"),
    "gated": _neural("gated"),
    "encoder": _neural("encoder"),
}


def grid(**axes) -> list[dict]:
    """Every combination of the given parameter levels, in a fixed order."""
    names = sorted(axes)
    return [dict(zip(names, combo)) for combo in itertools.product(*[axes[n] for n in names])]


# Small grids for routine runs.
QUICK_GRIDS = {
    "random_forest": grid(trees=[40], depth=[8, 10], min_n=[15], mtry=["onethird"]),
    "boosted_trees": grid(trees=[30], depth=[4, 5], learn_rate=[0.1], min_n=[10], mtry=["all"]),
    "mars": grid(num_terms=[11, 15]),
    "linear": grid(penalty=[0.0]),
}


def build(family: str, params: dict, seed: int = 3) -> Estimator:
    if family not in FAMILIES:
        raise ValueError(f"unknown model family {family!r}; known: {sorted(FAMILIES)}")
    return FAMILIES[family](params, seed)
