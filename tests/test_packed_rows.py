"""Rows packed for repeated passes of a network fit."""

from __future__ import annotations

import numpy as np

from visitlens.operators import neural as NN


def test_rows_are_prepared_once_for_all_epochs(spark):
    made = spark.sparkContext.accumulator(0)

    def prepare(batches):
        for batch in batches:
            made.add(len(batch))
            yield batch.assign(x=[[float(i), 1.0, 0.0] for i in batch["y"]])

    rows = spark.range(0, 500, 1, 40).selectExpr("cast(id as double) as y").mapInPandas(prepare, "y double, x array<double>")
    packed = NN.packed_xy(rows)
    NN.train(NN.Spec("mlp", 3, [4]), NN.TrainConfig(epochs=3), packed, reader=NN.packed_reader, label_stats=(250.0, 144.0))
    assert made.value == 500
    assert packed.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism  # as training groups them
    blocks = [*NN.packed_reader([packed.toPandas()])]
    X, y = np.concatenate([b[0] for b in blocks]), np.concatenate([b[1] for b in blocks])
    assert sorted(y) == [*range(500)] and (X == np.stack([y, np.ones(500), np.zeros(500)], axis=1)).all()
