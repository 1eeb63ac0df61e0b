"""Hourly forecasts: equal to SQL, better than the weekday's mean, blind to what they forecast."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, run_sql
from visitlens.plans import hourly_forecast as HF
from visitlens.sources.tables import read_table

KEY = ["check_in_date", "hour"]


@pytest.mark.parametrize("folder", ["mid", "odd"])
def test_forecast_equals_sql(spark, mid_dir, odd_dir, folder):
    path = mid_dir if folder == "mid" else odd_dir
    assert_same(HF.forecast_hourly_occupancy(spark, path), run_sql(path, HF.FORECAST_HOURLY_OCCUPANCY_SQL), KEY)


@pytest.mark.parametrize("folder", ["small", "mid"])
def test_forecast_beats_the_usual_number(spark, small_dir, mid_dir, folder):
    got = HF.forecast_hourly_occupancy(spark, small_dir if folder == "small" else mid_dir).toPandas()
    assert got["forecast"].notna().all() and (got["forecast"] >= 0).all()
    assert (got.groupby("check_in_date")["hour"].nunique() == 24).all()
    got = got[got["usual"].notna()]
    error = lambda c: ((got[c] - got["present"]) ** 2).mean() ** 0.5
    assert error("forecast") <= (0.95 if got["present"].mean() >= 0.5 else 1.05) * error("usual")


def visits(spark, rows):
    return spark.createDataFrame(rows, "in_date date, in_sec long, out_sec long")


def test_presence_counts_full_hours(spark):
    day, next_day = dt.date(2020, 1, 6), dt.date(2020, 1, 7)
    got = HF.hourly_presence(visits(spark, [
        (day, 9 * 3600, 10 * 3600), (day, 8 * 3600 + 1, 9 * 3600 + 1), (day, 23 * 3600 - 1, 24 * 3600 - 1),
        (next_day, 60, 120)])).toPandas()
    assert len(got) == 48
    assert got.groupby("in_date")["present"].sum().to_dict() == {day: 3, next_day: 0}
    assert got[got["present"] > 0][["hour", "present"]].sort_values("hour").values.tolist() == [[9, 2], [23, 1]]


def test_forecast_ignores_what_happens_on_its_dates(spark, small_dir):
    start = dt.date(2020, 1, 6)
    rows = [(start + dt.timedelta(days=d), h * 3600, (h + 1 + d % 3) * 3600) for d in range(40) for h in (9, 10, 14)]
    weather = read_table(spark, small_dir, "weather_hourly")
    first_forecast = start + dt.timedelta(days=30)
    run = lambda r: HF.forecast_presence(HF.hourly_presence(visits(spark, r)), weather)
    changed = [(d, s, e) if d < first_forecast else (d, 5 * 3600, 20 * 3600) for d, s, e in rows]
    assert_same(run(changed).drop("present"), run(rows).drop("present").toPandas(), KEY)


def test_forecast_without_past_or_visits(spark, small_dir):
    weather = read_table(spark, small_dir, "weather_hourly")
    none = HF.forecast_presence(HF.hourly_presence(visits(spark, [])), weather)
    assert none.count() == 0
    one = HF.forecast_presence(HF.hourly_presence(visits(spark, [(dt.date(2020, 1, 6), 3600, 7200)])), weather)
    assert one.select(F.count("*"), F.count("usual"), F.sum("present"), F.max("forecast")).first() == (24, 0, 1, 0.0)
