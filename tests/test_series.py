"""Serial-dependence queries against NumPy computations over the same ordered series."""

from __future__ import annotations

import math

import numpy as np
import pytest

from oracle import assert_same, run_sql
from visitlens.plans import series as SE


def _series(data_dir):
    df = run_sql(data_dir, f"SELECT x FROM {SE._DUR} ORDER BY t")
    return df["x"].to_numpy(dtype=float)


def _acf(x, m):
    d = x - x.mean()
    c0 = (d * d).sum()
    return [float((d[k:] * d[: len(d) - k]).sum() / c0) for k in range(m + 1)]


def test_series_index_and_windows(spark, mid_dir):
    assert_same(SE.series_index(spark, mid_dir), run_sql(mid_dir, SE.SERIES_INDEX_SQL), ["visit_id"])
    got = SE.sequence_windows(spark, mid_dir).toPandas().sort_values("end_t")
    exp = run_sql(mid_dir, SE.SEQUENCE_WINDOWS_SQL).sort_values("end_t")
    assert len(got) == len(exp)
    assert list(got["end_visit_id"]) == list(exp["end_visit_id"])
    def norm(w):
        vals = [float(v) if v is not None and not np.ma.is_masked(v) else None for v in list(w)]
        return [None if v is None or math.isnan(v) else v for v in vals]
    for a, b in zip(got["window"], exp["window"]):
        assert norm(a) == norm(b)


def test_window_length_errors(spark, small_dir):
    with pytest.raises(ValueError):
        SE.sequence_windows(spark, small_dir, 0)
    with pytest.raises(ValueError):
        SE.sequence_windows(spark, small_dir, 10 ** 9)


def test_durbin_watson_and_adf(spark, mid_dir):
    x = _series(mid_dir)
    t = np.arange(1, len(x) + 1, dtype=float)
    slope, icpt = np.polyfit(t, x, 1)
    e = x - (icpt + slope * t)
    dw = ((e[1:] - e[:-1]) ** 2).sum() / (e * e).sum()
    row = SE.durbin_watson(spark, mid_dir).first()
    assert row["n"] == len(x) and row["dw"] == pytest.approx(dw, rel=1e-8)
    k = int(math.trunc((len(x) - 1) ** (1 / 3)))
    dx = np.diff(x)
    rows = []
    for i in range(k + 1, len(x)):
        rows.append([1.0, i + 1.0, x[i - 1]] + [dx[i - 1 - j] for j in range(1, k + 1)])
    X = np.array(rows)
    y = dx[k:]
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    res = y - X @ beta
    s2 = res @ res / (len(y) - X.shape[1])
    se = math.sqrt(s2 * np.linalg.inv(X.T @ X)[2, 2])
    adf = SE.adf_test(spark, mid_dir).first()
    assert adf["lag_order"] == k
    assert adf["statistic"] == pytest.approx(beta[2] / se, rel=1e-6)


def test_gated_state_matches_recursion(spark, mid_dir):
    assert_same(SE.gated_running_state(spark, mid_dir), run_sql(mid_dir, SE.GATED_RUNNING_STATE_SQL),
                ["visit_id"], rel=1e-9)


def test_occupancy_serial_tests(spark, mid_dir):
    x = SE.occupancy_at_checkin(spark, mid_dir).join(SE.series_index(spark, mid_dir), "visit_id").orderBy("t").toPandas()["occupancy"]
    got = {(r["test"], r["lag"]): r["statistic"] for r in SE.occupancy_serial_tests(spark, mid_dir).collect()}
    r = _acf(x.to_numpy(dtype=float), 50)
    assert len(got) == 105
    assert [got["acf", k] for k in range(1, 51)] == pytest.approx(r[1:])
    assert got["pacf", 1] == pytest.approx(r[1]) and got["adf", int((len(x) - 1) ** (1 / 3))] < 0


def test_stationarity_statistic_of_a_shifted_series(spark):
    """Far from zero and in other units, the statistic stays the same."""
    x = np.random.default_rng(5).normal(size=400).cumsum()
    a, b = [SE.dickey_fuller(spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(s)], "t long, x double")).first()
            for s in (x, x * 1e-3 + 1e5)]
    assert a["statistic"] == pytest.approx(b["statistic"], rel=1e-4)
