"""Ordered-series queries: positions, windows, recurrent state and serial-dependence tests
of visit durations in check-in order."""

from __future__ import annotations

import math

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.functions import stats as ST
from visitlens.operators import series as SR
from visitlens.operators.features import normalise_student
from visitlens.operators.recurrence import blocked_linear_scan
from visitlens.operators.visits import keep_recomputable
from visitlens.plans.occupancy import occupancy_at_checkin
from visitlens.plans.common import PARSED_VISITS_SQL, checked_in_visits, shared_checkpoint
from visitlens.session import checkpoint_table

MAX_LAG = 50


def duration_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """(t, visit_id, x): non-negative durations of checked-in visits in check-in order.

    Checkpointed once per session and shared by the serial-dependence queries.
    """
    def build() -> DataFrame:
        kept = keep_recomputable(checked_in_visits(spark, data_dir))
        return SR.series_positions(kept).select("t", "visit_id", F.col("duration").alias("x"))

    return shared_checkpoint(spark, data_dir, ("visits",), ("duration_series",), build)


def series_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense position 1…n of every checked-in visit in (date, second, visit_id) order."""
    return SR.series_positions(checked_in_visits(spark, data_dir)).select("visit_id", "t")


def sequence_windows(spark: SparkSession, data_dir: str, length: int = 30) -> DataFrame:
    """Windows of ``length`` consecutive durations (nulls kept), labelled by the last one."""
    if length <= 0:
        raise ValueError("window length must be positive")
    df = checked_in_visits(spark, data_dir)
    n = df.count()
    if length > n:
        raise ValueError(f"window length {length} exceeds the {n} visits")
    pos = SR.series_positions(df).select("t", "visit_id", F.col("duration").alias("x"))
    lagged = SR.with_lags(pos, "x", length - 1) if length > 1 else pos
    window = F.array(*[F.col(f"lag_{k}") for k in range(length - 1, 0, -1)], F.col("x"))
    return lagged.filter(F.col("t") >= length).select(
        F.col("t").alias("end_t"), F.col("visit_id").alias("end_visit_id"), window.alias("window"),
        F.col("x").alias("label"))


def gated_running_state(spark: SparkSession, data_dir: str, a: float = 0.9) -> DataFrame:
    """h = a·h_prev + duration along each visitor's visits, clamped to ±1e6."""
    df = normalise_student(checked_in_visits(spark, data_dir)).withColumns(
        {"_a": F.lit(float(a)), "in_minute": F.floor(F.col("in_sec") / 60)})
    return blocked_linear_scan(df, keys=["student_id"], blocks=["in_date", "in_minute"], order=["in_sec", "visit_id"],
                               a="_a", b="duration", row_id="visit_id")


def acf(spark: SparkSession, data_dir: str, max_lag: int = MAX_LAG) -> DataFrame:
    """Autocorrelation r_0…r_50 of durations in check-in order (overall mean)."""
    return SR.autocorrelations(duration_series(spark, data_dir), "x", max_lag)


def pacf(spark: SparkSession, data_dir: str, max_lag: int = MAX_LAG) -> DataFrame:
    """Partial autocorrelations by Durbin–Levinson over the Spark-computed r_k."""
    n, r = SR.acf_values(duration_series(spark, data_dir), "x", max_lag)
    vals = SR.durbin_levinson(r) if r and r[0] is not None else [None] * max(len(r) - 1, 0)
    rows = [(k + 1, None if v is None or math.isnan(v) else float(v)) for k, v in enumerate(vals)]
    return spark.createDataFrame(rows, "lag int, pacf double")


def ljung_box(spark: SparkSession, data_dir: str, lags=(10, 20, 50)) -> DataFrame:
    """Ljung–Box Q at lags 10, 20, 50 with chi-squared p-values."""
    n, r = SR.acf_values(duration_series(spark, data_dir), "x", max(lags))
    rows = [(h, float(q), df, float(ST.chi2_sf(q, df))) for h, q, df in SR.ljung_box(r, n, lags)]
    return spark.createDataFrame(rows, "lag int, statistic double, df int, p_value double")


def durbin_watson(spark: SparkSession, data_dir: str) -> DataFrame:
    """Durbin–Watson statistic of durations detrended on position, one-sided normal p-value."""
    return detrended_watson(duration_series(spark, data_dir))


def detrended_watson(series: DataFrame) -> DataFrame:
    """The statistic for a series (t, x), regressed on its position."""
    spark, s = series.sparkSession, SR.with_lags(series, "x", 1)
    d = F.col("x") - F.col("lag_1")
    row = s.agg(F.count("x").alias("n"), F.var_pop("x").alias("vx"), F.var_pop(F.col("t").cast("double")).alias("vt"),
                F.covar_pop(F.col("t").cast("double"), "x").alias("ctx"), F.sum(d * d).alias("sdd"),
                F.sum(d).alias("sd"), F.count(d).alias("nd")).first()
    n = int(row["n"])
    if n < 3 or not row["vt"]:
        return spark.createDataFrame([(n, None, None)], "n bigint, dw double, p_value double")
    slope = row["ctx"] / row["vt"]
    sse = n * row["vx"] - slope * slope * n * row["vt"]
    num = row["sdd"] - 2 * slope * row["sd"] + row["nd"] * slope * slope
    dw = num / sse if sse > 0 else None
    p = ST.normal_cdf((dw - 2.0) / (2.0 / math.sqrt(n))) if dw is not None else None
    return spark.createDataFrame([(n, dw, p)], "n bigint, dw double, p_value double")


def adf_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Augmented Dickey–Fuller t-statistic with constant and trend; p from the Fuller table."""
    return dickey_fuller(duration_series(spark, data_dir))


def dickey_fuller(series: DataFrame) -> DataFrame:
    """The test for a series (t, x) with positions 1…n.

    Time and values are centred and scaled first.  This leaves the statistic unchanged, and keeps the
    normal equations well conditioned however long the series is.
    """
    spark = series.sparkSession
    n, mean, sd = series.agg(F.count("x"), F.avg("x"), F.stddev_pop("x")).first()
    k = int(math.trunc((n - 1) ** (1.0 / 3.0))) if n > 1 else 0
    if not sd:
        return spark.createDataFrame([(k, None, None)], "lag_order int, statistic double, p_value double")
    scaled = series.select("t", ((F.col("x") - mean) / sd).alias("x"))
    p = k + 3
    if n - k - 1 <= p:
        return spark.createDataFrame([(k, None, None)], "lag_order int, statistic double, p_value double")
    xtx, xty, yy, m = SR.dickey_fuller_equations(scaled, n, k)
    inv = np.linalg.pinv(xtx)
    beta = inv @ xty
    sse = float(yy - 2 * beta @ xty + beta @ xtx @ beta)
    s2 = sse / (m - p)
    se = math.sqrt(s2 * inv[2, 2]) if s2 > 0 and inv[2, 2] > 0 else float("nan")
    stat = float(beta[2] / se) if se and not math.isnan(se) else None
    pval = ST.dickey_fuller_p(stat, n) if stat is not None else None
    return spark.createDataFrame([(k, stat, pval)], "lag_order int, statistic double, p_value double")


def occupancy_serial_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether occupancy at check-in depends on its own past: one row per test and lag.

    Tests are ``acf``, ``pacf``, ``ljung_box``, ``durbin_watson`` and ``adf``.  A statistic that the
    series does not define, for example of constant values, is null.
    """
    present = occupancy_at_checkin(spark, data_dir).select("visit_id", F.col("occupancy").cast("double").alias("x"))
    series = checkpoint_table(series_index(spark, data_dir).join(present, "visit_id"))
    n, r = SR.acf_values(series, "x", MAX_LAG)
    partial = SR.durbin_levinson(r) if r and r[0] is not None else [None] * (len(r) - 1)
    boxes = {lag: (q, float(ST.chi2_sf(q, df))) for lag, q, df in SR.ljung_box(r, n)}
    rows = [("acf", lag, v, None) for lag, v in enumerate(r) if lag]
    rows += [("pacf", lag, v, None) for lag, v in enumerate(partial, start=1)]
    rows += [("ljung_box", lag, *boxes.get(lag, (None, None))) for lag in (10, 20, 50) if lag < n]
    if n > 1:
        rows.append(("durbin_watson", 1, *detrended_watson(series).select("dw", "p_value").first()))
        rows.append(("adf", *dickey_fuller(series).first()))
    rows = [tuple(None if isinstance(v, float) and math.isnan(v) else v for v in row) for row in rows]
    return spark.createDataFrame(rows, "test string, lag int, statistic double, p_value double")


_DUR = f"""(SELECT visit_id, duration AS x, row_number() OVER (ORDER BY in_date, in_sec, visit_id) AS t
   FROM {PARSED_VISITS_SQL} WHERE in_date IS NOT NULL AND in_sec IS NOT NULL
     AND duration IS NOT NULL AND duration >= 0)"""

SERIES_INDEX_SQL = f"""
SELECT visit_id, row_number() OVER (ORDER BY in_date, in_sec, visit_id) AS t
FROM {PARSED_VISITS_SQL} WHERE in_date IS NOT NULL AND in_sec IS NOT NULL
"""

ACF_SQL = f"""
WITH s AS {_DUR}, m AS (SELECT avg(x) AS mu, count(*) AS n FROM s),
lags AS (SELECT CAST(range AS INTEGER) AS lag FROM range(0, 51)),
c AS (SELECT l.lag, sum((a.x - m.mu) * (b.x - m.mu)) AS ck
      FROM lags l CROSS JOIN m JOIN s a ON true JOIN s b ON b.t = a.t - l.lag GROUP BY l.lag),
c0 AS (SELECT ck AS c0 FROM c WHERE lag = 0)
SELECT lag, CASE WHEN c0 > 0 THEN ck / c0 END AS acf FROM c, c0, m WHERE lag <= m.n - 1
"""

GATED_RUNNING_STATE_SQL = f"""
WITH RECURSIVE v AS (
  SELECT visit_id, regexp_replace(student_id, '^\\s+|\\s+$', '', 'g') AS sid,
         coalesce(CASE WHEN isnan(duration) THEN NULL ELSE duration END, 0.0) AS b,
         row_number() OVER (PARTITION BY regexp_replace(student_id, '^\\s+|\\s+$', '', 'g')
                            ORDER BY in_date, in_sec, visit_id) AS k
  FROM {PARSED_VISITS_SQL} WHERE in_date IS NOT NULL AND in_sec IS NOT NULL),
h AS (SELECT sid, k, visit_id, greatest(-1e6, least(1e6, b)) AS state FROM v WHERE k = 1
      UNION ALL
      SELECT v.sid, v.k, v.visit_id, greatest(-1e6, least(1e6, 0.9 * h.state + v.b))
      FROM h JOIN v ON v.sid = h.sid AND v.k = h.k + 1)
SELECT visit_id, state FROM h
"""

SEQUENCE_WINDOWS_SQL = f"""
WITH s AS (SELECT visit_id, duration AS x, row_number() OVER (ORDER BY in_date, in_sec, visit_id) AS t
           FROM {PARSED_VISITS_SQL} WHERE in_date IS NOT NULL AND in_sec IS NOT NULL)
SELECT t AS end_t, visit_id AS end_visit_id,
       list(x) OVER (ORDER BY t ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS window, x AS label
FROM s QUALIFY t >= 30
"""
