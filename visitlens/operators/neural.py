"""Feed-forward, gated and single-token encoder regressors trained data-parallel on Spark.

Training is local SGD with parameter averaging.  Every epoch is one Spark job:
the current weights and Adam moments are broadcast, each partition runs
mini-batch Adam over its own rows in NumPy, and the partitions' weights are
averaged by row count on executors (:func:`visitlens.operators.partials.sum_partials`).
The driver only holds model-sized vectors.  Validation loss per epoch is a
second, forward-only pass summing squared errors.

Networks (x: prepared predictors; the label is standardised inside the model):

* ``mlp``: Linear → activation → dropout, per hidden width, then Linear → 1.
* ``gated``: Linear → activation → ``layers`` gated blocks ``σ(W_z h)·g(W_h h)``
  with ``g(v) = v + 0.5`` for v ≥ 0 and ``σ(v)`` otherwise (a minimal GRU cell
  on a one-step sequence), then Linear → 1.
* ``sequence``: a minimal GRU over ``steps`` time steps,
  ``h_t = (1 − z_t)·h_(t−1) + z_t·g(W_h x_t)`` with ``z_t = σ(W_z x_t)``, inputs
  clamped to ±1e6, predicting from the last state.
* ``min_lstm``: ``layers`` minimal LSTM layers over ``steps`` time steps,
  ``h_t = (f_t·h_(t−1) + i_t·c_t) / (f_t + i_t)`` from ``h_0 = 0``, where the gates
  ``f = σ(W_f x_t)`` and ``i = σ(W_i x_t)`` and the candidate ``c = g(W_c x_t)`` see only
  the layer's input, so all steps of a layer share three matrix products.
* ``encoder``: a single projected token scaled by √d, ``layers`` post-norm
  encoder blocks (self-attention over one token reduces to its value and output
  projections; then a feed-forward layer), each with a residual and layer
  normalisation, then Linear → 1.
"""

from __future__ import annotations

import base64
import io
import json
import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.operators.partials import batches_xy, cap_partitions, sum_partials
from visitlens.session import checkpoint_table

BETA1, BETA2, EPS = 0.9, 0.999, 1e-8
PREDICTED_STEPS = 1024  # of all rows that are predicted together; what they need then stays in the processor's cache


GATES = ("f", "i", "c")  # forget gate, input gate and candidate of a minimal LSTM layer


# ---------------------------------------------------------------- numerics

def _sigmoid(v):
    return 0.5 * (1.0 + np.tanh(0.5 * v))


def _act(name: str, v):
    if name == "relu":
        return np.maximum(v, 0.0)
    if name == "tanh":
        return np.tanh(v)
    if name == "gelu":
        return 0.5 * v * (1.0 + np.tanh(0.7978845608028654 * v * (1.0 + 0.044715 * v * v)))
    raise ValueError(f"unknown activation {name!r}")


def _act_grad(name: str, v):
    if name == "relu":
        return (v > 0).astype(v.dtype)
    if name == "tanh":
        return 1.0 - np.tanh(v) ** 2
    square = 0.044715 * v * v
    t = np.tanh(0.7978845608028654 * v * (1.0 + square))
    return 0.5 * (1 + t) + 0.3989422804014327 * v * (1 - t * t) * (1 + 3 * square)


def _layer_norm(x, g, b):
    xh = x - x.mean(-1, keepdims=True)
    inv = 1.0 / np.sqrt(np.einsum("ij,ij->i", xh, xh)[:, None] / x.shape[-1] + 1e-5)
    xh *= inv
    return xh * g + b, (xh, inv)


def _layer_norm_back(dy, g, cache):
    xh, inv = cache
    n = xh.shape[-1]
    dxh = dy * g
    dx = inv / n * (n * dxh - dxh.sum(-1, keepdims=True) - xh * (dxh * xh).sum(-1, keepdims=True))
    return dx, (dy * xh).sum(0), dy.sum(0)


def _off(v):
    """exp(-v), kept finite: a gate σ(v) is 1 / (1 + exp(-v))."""
    e = np.maximum(v, -700.0)
    return np.exp(np.negative(e, out=e), out=e)


def _candidate(v):
    """v + 0.5 for v ≥ 0 and σ(v) otherwise; and σ(v) alone, up to 0.5, which gives the slope."""
    low = np.minimum(v, 0.0)
    cand = v - low
    np.exp(low, out=low)
    low /= 1 + low
    cand += low
    return cand, low


def _slope(low):
    """The candidate's slope: 1 for v ≥ 0 and σ(v)·(1 − σ(v)) otherwise."""
    return low * (1 - low) + 0.75 * (low >= 0.5)


def _states(keep, cand):
    """The zero state and those after each step, which keep a share of the last one and take the rest from ``cand``."""
    states, new = np.empty((len(keep) + 1, *keep.shape[1:])), (1 - keep) * cand
    states[0] = 0
    for t in range(len(keep)):
        np.multiply(keep[t], states[t], out=states[t + 1])
        states[t + 1] += new[t]
    return states


def _states_back(dout, keep):
    """Turn gradients of the states' uses, in place, into those of the states, which later states add to."""
    for t in reversed(range(len(keep) - 1)):
        dout[t] += dout[t + 1] * keep[t + 1]
    return dout


def _min_gru(x, p: dict):
    """States (steps + 1, rows, width) for inputs (steps, rows, inputs), and what their gradient needs."""
    keep = _off(x @ p["Wz"] + p["bz"])
    keep /= 1 + keep
    cand, low = _candidate(x @ p["Wh"] + p["bh"])
    states = _states(keep, cand)
    return states, (x, keep, cand, low, states)


def _min_gru_back(dh, cache) -> dict:
    """Gradients of the weights, given those of the last state."""
    x, keep, cand, low, states = cache
    dstate = np.zeros_like(keep)
    dstate[-1] = dh
    dstate = _states_back(dstate, keep)
    dstate *= 1 - keep
    g, flat = {}, x.reshape(-1, x.shape[2])
    for name, d in (("z", dstate * (cand - states[:-1]) * keep), ("h", dstate * _slope(low))):
        d = d.reshape(len(flat), -1)
        g[f"W{name}"], g[f"b{name}"] = flat.T @ d, d.sum(0)
    return g


def _min_lstm(x, p: dict, layer: int):
    """States (steps + 1, rows, width) of one layer for inputs (steps, rows, inputs), and what their gradient needs."""
    u, v, c = (x @ p[f"W{g}{layer}"] + p[f"b{g}{layer}"] for g in GATES)
    off_f, off_i = _off(u), _off(v)
    keep = (1 + off_i) / (2 + off_f + off_i)  # f / (f + i)
    if min(u.min(initial=0), v.min(initial=0)) < -700:  # from the gates' logarithms, which tell them apart where both underflow
        keep = _sigmoid(np.logaddexp(0, -v) - np.logaddexp(0, -u))
    cand, low = _candidate(c)
    states = _states(keep, cand)
    return states, (x, off_f, off_i, keep, cand, low, states)


def _min_lstm_back(dout, p: dict, layer: int, cache) -> tuple[np.ndarray, dict]:
    """Gradients of the layer's input and weights, given those of its states."""
    x, off_f, off_i, keep, cand, low, states = cache
    dstate = _states_back(dout, keep)
    dstate *= 1 - keep
    dratio = dstate * (states[:-1] - cand) * keep
    dgates = (dratio * (off_f / (1 + off_f)), -dratio * (off_i / (1 + off_i)), dstate * _slope(low))
    g, dx, flat = {}, 0.0, x.reshape(-1, x.shape[2])
    for name, d in zip(GATES, dgates):
        own = d.reshape(len(flat), -1)
        g[f"W{name}{layer}"], g[f"b{name}{layer}"] = flat.T @ own, own.sum(0)
        if layer:
            dx = dx + d @ p[f"W{name}{layer}"].T
    return dx, g


@dataclass
class Spec:
    kind: str
    inputs: int
    hidden: list[int]
    layers: int = 2
    activation: str = "relu"
    dropout: float = 0.0
    steps: int = 1
    shapes: dict = field(default_factory=dict)

    def __post_init__(self):
        s, d = {}, self.inputs
        if self.kind == "mlp":
            for i, h in enumerate(self.hidden):
                s[f"W{i}"], s[f"b{i}"] = (d, h), (h,)
                d = h
        elif self.kind == "gated":
            w = self.hidden[0]
            s["Win"], s["bin"] = (d, w), (w,)
            for i in range(self.layers):
                s[f"Wz{i}"], s[f"bz{i}"], s[f"Wh{i}"], s[f"bh{i}"] = (w, w), (w,), (w, w), (w,)
            d = w
        elif self.kind == "sequence":
            w = self.hidden[0]
            s["Wz"], s["bz"], s["Wh"], s["bh"] = (d, w), (w,), (d, w), (w,)
            d = w
        elif self.kind == "min_lstm":
            w = self.hidden[0]
            for i in range(self.layers):
                for gate in GATES:
                    s[f"W{gate}{i}"], s[f"b{gate}{i}"] = (d, w), (w,)
                d = w
        elif self.kind == "encoder":
            w = self.hidden[0]
            s["Win"], s["bin"] = (d, w), (w,)
            for i in range(self.layers):
                s[f"Wv{i}"], s[f"bv{i}"], s[f"Wo{i}"], s[f"bo{i}"] = (w, w), (w,), (w, w), (w,)
                s[f"g1{i}"], s[f"n1{i}"] = (w,), (w,)
                s[f"W1{i}"], s[f"b1{i}"], s[f"W2{i}"], s[f"b2{i}"] = (w, 2 * w), (2 * w,), (2 * w, w), (w,)
                s[f"g2{i}"], s[f"n2{i}"] = (w,), (w,)
            d = w
        else:
            raise ValueError(f"unknown network kind {self.kind!r}")
        s["Wout"], s["bout"] = (d, 1), (1,)
        self.shapes = s

    @property
    def size(self) -> int:
        return sum(int(np.prod(v)) for v in self.shapes.values())

    def unflatten(self, vec: np.ndarray) -> dict:
        out, i = {}, 0
        for k, shp in self.shapes.items():
            n = int(np.prod(shp))
            out[k] = vec[i:i + n].reshape(shp)
            i += n
        return out

    def flatten(self, p: dict) -> np.ndarray:
        return np.concatenate([np.asarray(p[k], dtype=np.float64).ravel() for k in self.shapes])

    def init(self, seed: int) -> np.ndarray:
        rng = np.random.default_rng(seed)
        p = {}
        for k, shp in self.shapes.items():
            if k.startswith("g1") or k.startswith("g2"):
                p[k] = np.ones(shp)
            elif k.startswith("n1") or k.startswith("n2") or len(shp) == 1:
                p[k] = np.zeros(shp)
            else:
                bound = 1.0 / math.sqrt(shp[0])
                p[k] = rng.uniform(-bound, bound, size=shp)
        return self.flatten(p)


def _by_step(spec: Spec, X: np.ndarray) -> np.ndarray:
    """Flattened windows as (steps, rows, inputs), clamped: what a step needs then lies together."""
    steps = np.ascontiguousarray(X.reshape(len(X), spec.steps, spec.inputs).swapaxes(0, 1))
    return np.clip(steps, -1e6, 1e6)


def forward(spec: Spec, p: dict, X: np.ndarray, rng=None):
    """Prediction (standardised units) and the cache for :func:`backward`; dropout only with ``rng``."""
    cache = []
    a = spec.activation
    if spec.kind == "mlp":
        h = X
        for i in range(len(spec.hidden)):
            z = h @ p[f"W{i}"] + p[f"b{i}"]
            out = _act(a, z)
            mask = None
            if rng is not None and spec.dropout > 0:
                mask = (rng.random(out.shape) >= spec.dropout) / (1.0 - spec.dropout)
                out = out * mask
            cache.append((h, z, mask))
            h = out
    elif spec.kind == "sequence":
        states, kept = _min_gru(_by_step(spec, X), p)
        cache.append(kept)
        h = states[-1]
    elif spec.kind == "min_lstm":
        xs = _by_step(spec, X)
        for i in range(spec.layers):
            states, kept = _min_lstm(xs, p, i)
            cache.append(kept)
            xs = states[1:]
        h = xs[-1]
    elif spec.kind == "gated":
        z = X @ p["Win"] + p["bin"]
        h = _act(a, z)
        cache.append((X, z))
        for i in range(spec.layers):
            u = h @ p[f"Wz{i}"] + p[f"bz{i}"]
            v = h @ p[f"Wh{i}"] + p[f"bh{i}"]
            gate = _sigmoid(u)
            cand = np.where(v >= 0, v + 0.5, _sigmoid(v))
            cache.append((h, u, v, gate, cand))
            h = gate * cand
    else:
        scale = math.sqrt(spec.hidden[0])
        h = (X @ p["Win"] + p["bin"]) * scale
        cache.append((X, scale))
        for i in range(spec.layers):
            val = h @ p[f"Wv{i}"] + p[f"bv{i}"]
            att = val @ p[f"Wo{i}"] + p[f"bo{i}"]
            h1, c1 = _layer_norm(h + att, p[f"g1{i}"], p[f"n1{i}"])
            z = h1 @ p[f"W1{i}"] + p[f"b1{i}"]
            az = _act(a, z)
            f = az @ p[f"W2{i}"] + p[f"b2{i}"]
            h2, c2 = _layer_norm(h1 + f, p[f"g2{i}"], p[f"n2{i}"])
            cache.append((h, val, c1, h1, z, az, c2))
            h = h2
    out = (h @ p["Wout"] + p["bout"])[:, 0]
    return out, (cache, h)


def predicted(spec: Spec, p: dict, X: np.ndarray) -> np.ndarray:
    """Predictions in standardised units."""
    at_once = max(1, PREDICTED_STEPS // spec.steps)
    return np.concatenate([np.zeros(0), *(forward(spec, p, X[i:i + at_once])[0] for i in range(0, len(X), at_once))])


def backward(spec: Spec, p: dict, cache, dout: np.ndarray) -> dict:
    layers, h = cache
    g = {}
    d = dout[:, None]
    g["Wout"], g["bout"] = h.T @ d, d.sum(0)
    dh = d @ p["Wout"].T
    a = spec.activation
    if spec.kind == "mlp":
        for i in reversed(range(len(spec.hidden))):
            hin, z, mask = layers[i]
            if mask is not None:
                dh = dh * mask
            dz = dh * _act_grad(a, z)
            g[f"W{i}"], g[f"b{i}"] = hin.T @ dz, dz.sum(0)
            dh = dz @ p[f"W{i}"].T
    elif spec.kind == "sequence":
        g.update(_min_gru_back(dh, layers[0]))
    elif spec.kind == "min_lstm":
        dxs = np.zeros((spec.steps, len(dh), spec.hidden[0]))
        dxs[-1] = dh
        for i in reversed(range(spec.layers)):
            dxs, grads = _min_lstm_back(dxs, p, i, layers[i])
            g.update(grads)
    elif spec.kind == "gated":
        for i in reversed(range(spec.layers)):
            hin, u, v, gate, cand = layers[i + 1]
            du = dh * cand * gate * (1 - gate)
            sv = _sigmoid(v)
            dv = dh * gate * np.where(v >= 0, 1.0, sv * (1 - sv))
            g[f"Wz{i}"], g[f"bz{i}"] = hin.T @ du, du.sum(0)
            g[f"Wh{i}"], g[f"bh{i}"] = hin.T @ dv, dv.sum(0)
            dh = du @ p[f"Wz{i}"].T + dv @ p[f"Wh{i}"].T
        X, z = layers[0]
        dz = dh * _act_grad(a, z)
        g["Win"], g["bin"] = X.T @ dz, dz.sum(0)
    else:
        for i in reversed(range(spec.layers)):
            hin, val, c1, h1, z, az, c2 = layers[i + 1]
            dres2, g[f"g2{i}"], g[f"n2{i}"] = _layer_norm_back(dh, p[f"g2{i}"], c2)
            g[f"W2{i}"], g[f"b2{i}"] = az.T @ dres2, dres2.sum(0)
            dz = (dres2 @ p[f"W2{i}"].T) * _act_grad(a, z)
            g[f"W1{i}"], g[f"b1{i}"] = h1.T @ dz, dz.sum(0)
            dh1 = dres2 + dz @ p[f"W1{i}"].T
            dres1, g[f"g1{i}"], g[f"n1{i}"] = _layer_norm_back(dh1, p[f"g1{i}"], c1)
            g[f"Wo{i}"], g[f"bo{i}"] = val.T @ dres1, dres1.sum(0)
            dval = dres1 @ p[f"Wo{i}"].T
            g[f"Wv{i}"], g[f"bv{i}"] = hin.T @ dval, dval.sum(0)
            dh = dres1 + dval @ p[f"Wv{i}"].T
        X, scale = layers[0]
        dz = dh * scale
        g["Win"], g["bin"] = X.T @ dz, dz.sum(0)
    return g


# ---------------------------------------------------------------- Spark training

@dataclass
class TrainConfig:
    epochs: int = 20
    learn_rate: float = 3e-3
    batch: int = 256
    decay: float = 1e-4
    seed: int = 3
    clip: float | None = None


def xy_reader(batches):
    """Default row reader: columns ``x`` (array) and ``y``."""
    return batches_xy(batches, "x", "y")


def packed_xy(df: DataFrame) -> DataFrame:
    """``df`` (columns ``x``, ``y``) checkpointed as compressed blocks of rows, for :func:`packed_reader`.

    A fit reads its rows once per epoch.  Preparing them and turning arrays into matrices costs far
    more than an epoch's arithmetic, so both happen once.  Blocks hold the rows that an epoch over ``df`` itself would see together.
    """
    def pack(batches):
        for X, y in xy_reader(batches):
            yield pd.DataFrame({"width": [X.shape[1]], "x": [pa.compress(np.ascontiguousarray(X), codec="lz4", asbytes=True)], "y": [y.tobytes()]})

    return checkpoint_table(cap_partitions(df.select("x", "y")).mapInPandas(pack, "width int, x binary, y binary"))


def packed_reader(batches):
    """Row reader for :func:`packed_xy`."""
    for pdf in batches:
        for width, x, y in zip(pdf["width"].tolist(), pdf["x"], pdf["y"]):
            yield np.frombuffer(pa.decompress(x, len(y) * width, codec="lz4")).reshape(-1, width), np.frombuffer(y)


def label_moments(df: DataFrame) -> tuple[float, float]:
    """Mean and standard deviation of ``y``."""
    mom = df.agg(F.avg("y").alias("m"), F.stddev_pop("y").alias("s")).first()
    return float(mom["m"]), float(mom["s"] or 1.0)


def _local_epoch(spec: Spec, cfg: TrainConfig, epoch: int, shared, y_mean: float, y_sd: float,
                 reader=xy_reader):
    """Partition function: Adam over the partition's rows from the broadcast state.

    ``shared`` is the broadcast of [weights, Adam m, Adam v, step]; tasks read
    it from the executor's copy, so it travels once per executor, not per task.

    Returns [n·params, n·m, n·v, n·steps, sse (original units), n].
    """
    size = spec.size

    def fold(batches):
        from pyspark import TaskContext
        part = TaskContext.get().partitionId() if TaskContext.get() else 0
        rng = np.random.default_rng([cfg.seed, epoch, part])
        state = shared.value
        w = state[:size].copy()
        m = state[size:2 * size].copy()
        v = state[2 * size:3 * size].copy()
        step = float(state[3 * size])
        sse = n = 0.0
        for X, y in reader(batches):
            ys = (y - y_mean) / y_sd
            order = rng.permutation(len(ys))
            for s in range(0, len(order), cfg.batch):
                idx = order[s:s + cfg.batch]
                p = spec.unflatten(w)
                pred, cache = forward(spec, p, X[idx], rng)
                err = pred - ys[idx]
                sse += float(((err * y_sd) ** 2).sum())
                grads = spec.flatten(backward(spec, p, cache, 2.0 * err / len(idx)))
                grads += cfg.decay * w
                if cfg.clip is not None:
                    norm = float(np.sqrt(grads @ grads))
                    if norm > cfg.clip:
                        grads *= cfg.clip / norm
                step += 1
                m = BETA1 * m + (1 - BETA1) * grads
                v = BETA2 * v + (1 - BETA2) * grads ** 2
                mh = m / (1 - BETA1 ** step)
                vh = v / (1 - BETA2 ** step)
                w = w - cfg.learn_rate * mh / (np.sqrt(vh) + EPS)
            n += len(ys)
        if n == 0:
            return np.zeros(3 * size + 3)
        return np.concatenate([w * n, m * n, v * n, [step * n, sse, n]])

    return fold


def evaluate(spec: Spec, weights: np.ndarray, df: DataFrame, y_mean: float, y_sd: float,
             reader=xy_reader) -> dict:
    """Forward-only pass over ``df`` (columns x, y): rmse and R² in original units."""
    def fold(batches):
        p = spec.unflatten(weights)
        acc = np.zeros(4)
        for X, y in reader(batches):
            pred = predicted(spec, p, X) * y_sd + y_mean
            acc += [((pred - y) ** 2).sum(), y.sum(), (y ** 2).sum(), len(y)]
        return acc

    sse, sy, syy, n = sum_partials(df, fold, 4)
    sst = syy - sy * sy / n if n else 0.0
    return {"rmse": math.sqrt(sse / n) if n else float("nan"), "rsq": 1.0 - sse / sst if sst > 0 else float("nan"),
            "n": int(n)}


def train(spec: Spec, cfg: TrainConfig, train_df: DataFrame, valid_df: DataFrame | None = None,
          on_epoch=None, reader=xy_reader, valid_reader=None,
          label_stats: tuple[float, float] | None = None) -> tuple[np.ndarray, float, float, list[dict]]:
    """Fit on ``train_df`` (x array, y double); returns weights, label mean and sd, and the epoch history.

    ``on_epoch(epoch, record)`` may return True to stop early (used by pruned search).  ``reader``
    turns a partition's batches into (X, y) blocks, for inputs that are not one row per sample;
    ``label_stats`` then gives the label's mean and standard deviation.
    """
    if label_stats is None:
        label_stats = label_moments(train_df)
    y_mean, y_sd = label_stats[0], label_stats[1] or 1.0
    size = spec.size
    state = np.concatenate([spec.init(cfg.seed), np.zeros(2 * size), [0.0]])
    history = []
    sc = train_df.sparkSession.sparkContext
    for epoch in range(1, cfg.epochs + 1):
        shared = sc.broadcast(state)
        try:
            tot = sum_partials(train_df, _local_epoch(spec, cfg, epoch, shared, y_mean, y_sd, reader),
                               3 * size + 3)
        finally:
            shared.destroy()
        n = tot[-1]
        state = np.concatenate([tot[:3 * size] / n, [tot[3 * size] / n]])
        record = {"epoch": epoch, "train_rmse": math.sqrt(tot[-2] / n)}
        if valid_df is not None:
            ev = evaluate(spec, state[:size], valid_df, y_mean, y_sd, valid_reader or reader)
            record.update(valid_rmse=ev["rmse"], valid_rsq=ev["rsq"])
        history.append(record)
        if on_epoch is not None and on_epoch(epoch, record):
            break
    return state[:size], y_mean, y_sd, history


# ---------------------------------------------------------------- ml stages

class _NeuralParams(Params):
    kind = Param(Params._dummy(), "kind", "mlp, gated or encoder", TypeConverters.toString)
    hidden = Param(Params._dummy(), "hidden", "hidden widths", TypeConverters.toListInt)
    layers = Param(Params._dummy(), "layers", "gated or encoder blocks", TypeConverters.toInt)
    activation = Param(Params._dummy(), "activation", "relu, tanh or gelu", TypeConverters.toString)
    dropout = Param(Params._dummy(), "dropout", "dropout rate", TypeConverters.toFloat)
    epochs = Param(Params._dummy(), "epochs", "passes over the rows", TypeConverters.toInt)
    learnRate = Param(Params._dummy(), "learnRate", "Adam step size", TypeConverters.toFloat)
    batchSize = Param(Params._dummy(), "batchSize", "rows per step", TypeConverters.toInt)
    decay = Param(Params._dummy(), "decay", "L2 weight decay", TypeConverters.toFloat)
    seed = Param(Params._dummy(), "seed", "random seed", TypeConverters.toInt)
    featuresCol = Param(Params._dummy(), "featuresCol", "features vector", TypeConverters.toString)
    labelCol = Param(Params._dummy(), "labelCol", "label", TypeConverters.toString)
    predictionCol = Param(Params._dummy(), "predictionCol", "prediction", TypeConverters.toString)

    def __init__(self):
        super().__init__()
        self._setDefault(kind="mlp", hidden=[64, 32], layers=2, activation="relu", dropout=0.0, epochs=20,
                         learnRate=3e-3, batchSize=256, decay=1e-4, seed=3, featuresCol="features",
                         labelCol="label", predictionCol="prediction")

    def spec(self, inputs: int) -> Spec:
        g = self.getOrDefault
        return Spec(g(self.kind), inputs, list(g(self.hidden)), g(self.layers), g(self.activation), g(self.dropout))

    def config(self) -> TrainConfig:
        g = self.getOrDefault
        return TrainConfig(g(self.epochs), g(self.learnRate), g(self.batchSize), g(self.decay), g(self.seed))


def xy_frame(df: DataFrame, features: str = "features", label: str | None = "label") -> DataFrame:
    cols = [vector_to_array(features).alias("x")]
    if label:
        cols.append(F.col(label).cast("double").alias("y"))
    return df.select(*cols)


class NeuralRegressor(Estimator, _NeuralParams, DefaultParamsReadable, DefaultParamsWritable):

    @keyword_only
    def __init__(self, *, kind="mlp", hidden=None, layers=2, activation="relu", dropout=0.0, epochs=20,
                 learnRate=3e-3, batchSize=256, decay=1e-4, seed=3, featuresCol="features", labelCol="label",
                 predictionCol="prediction"):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, df: DataFrame) -> "NeuralModel":
        xy = xy_frame(df, self.getOrDefault(self.featuresCol), self.getOrDefault(self.labelCol))
        inputs = len(xy.first()["x"])
        spec = self.spec(inputs)
        weights, y_mean, y_sd, history = train(spec, self.config(), packed_xy(xy), reader=packed_reader, label_stats=label_moments(xy))
        buf = io.BytesIO()
        np.save(buf, weights.astype(np.float64))
        state = {"inputs": inputs, "y_mean": y_mean, "y_sd": y_sd, "history": history,
                 "weights": base64.b64encode(buf.getvalue()).decode("ascii")}
        return self._copyValues(NeuralModel(state=json.dumps(state)))


class NeuralModel(Model, _NeuralParams, DefaultParamsReadable, DefaultParamsWritable):
    state = Param(Params._dummy(), "state", "weights and label scale (JSON)", TypeConverters.toString)

    @keyword_only
    def __init__(self, *, state=None, kind="mlp", hidden=None, layers=2, activation="relu", dropout=0.0,
                 epochs=20, learnRate=3e-3, batchSize=256, decay=1e-4, seed=3, featuresCol="features",
                 labelCol="label", predictionCol="prediction"):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def learned(self) -> dict:
        st = json.loads(self.getOrDefault(self.state))
        st["weights"] = np.load(io.BytesIO(base64.b64decode(st["weights"])))
        return st

    def _transform(self, df: DataFrame) -> DataFrame:
        st = self.learned()
        spec = self.spec(st["inputs"])
        p = spec.unflatten(st["weights"])
        y_mean, y_sd = st["y_mean"], st["y_sd"]

        @F.pandas_udf("double")
        def predict(x: pd.Series) -> pd.Series:
            if len(x) == 0:
                return pd.Series([], dtype="float64")
            return pd.Series(predicted(spec, p, np.stack(x.to_numpy()).astype(np.float64)) * y_sd + y_mean)

        return df.withColumn(self.getOrDefault(self.predictionCol),
                             predict(vector_to_array(self.getOrDefault(self.featuresCol))))
