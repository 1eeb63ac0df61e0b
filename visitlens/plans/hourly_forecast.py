"""How many people to expect at each hour of coming days.

The forecast is a product: the usual number at that weekday and hour, times how busy the season
is, times how much the weather changes.  Each factor compares what past days had with what the
factors before it expected, and leans towards one where little was seen.  Visits are counted by
date and hour once; everything after that works on a table bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators.enrich import hourly_enrich
from visitlens.operators.profile import attach_scalars
from visitlens.operators.sweep import dense_position
from visitlens.operators.visits import keep_recomputable
from visitlens.plans.common import PARSED_VISITS_SQL, checked_in_visits
from visitlens.session import checkpoint_table
from visitlens.sources.tables import read_table

PAST_SHARE = 0.75
SEASON_DAYS = 7  # days on either side of a day of the year that share its season
PRIOR_DAYS = 3  # typical days without any effect that every factor starts from
DEGREES = 10  # width of a temperature band
WEATHER = ["hourly_temperature_2m", "hourly_precipitation"]


def hourly_presence(visits: DataFrame) -> DataFrame:
    """``present`` people at every full hour 0-23 of every date with a check-in, 0 where nobody was."""
    inside = F.sequence(F.ceil(F.col("in_sec") / 3600), F.least(F.lit(23), F.ceil(F.col("out_sec") / 3600) - 1))
    any_hour = F.ceil(F.col("in_sec") / 3600) <= F.least(F.lit(23), F.ceil(F.col("out_sec") / 3600) - 1)
    # A visit between two full hours still marks its date as one with check-ins.
    hours = visits.select("in_date", F.explode(F.when(any_hour, inside).otherwise(F.array(F.lit(-1).cast("long")))).alias("hour"))
    counts = hours.groupBy("in_date", F.col("hour").cast("int").alias("hour")).agg(F.count("*").alias("present"))
    by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "present")))
    return counts.groupBy("in_date").agg(by_hour.alias("seen")).select(
        "in_date", "seen", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")).select(
        "in_date", "hour", F.coalesce(F.try_element_at("seen", F.col("hour")), F.lit(0)).cast("long").alias("present"))


def _factor(past: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Per key: people present over people ``expected``, both raised by ``PRIOR_DAYS`` typical days."""
    prior = F.col("typical") * PRIOR_DAYS
    sums = past.groupBy(*keys, "typical").agg(F.sum("present").alias("_n"), F.sum("expected").alias("_e"))
    return sums.select(*keys, F.try_divide(F.col("_n") + prior, F.col("_e") + prior).alias(name))


def _season(day: Column, shift: Column | int = 0) -> Column:
    return F.pmod(F.dayofyear(day) - 1 + shift, F.lit(366))


def forecast_presence(presence: DataFrame, weather: DataFrame, past_share: float = PAST_SHARE) -> DataFrame:
    """Dates after the first ``past_share`` of all, by hour: ``present``, ``usual`` and ``forecast``.

    ``usual`` is the mean of past dates of the same weekday, null without any; the forecast then starts
    from the mean of all past dates at that hour, or 0.  Hours without weather keep the forecast of
    the season.  What happened on the forecast dates themselves has no influence.
    """
    days = presence.select("in_date").distinct()
    days = dense_position(days, F.year("in_date"), [F.col("in_date")], "day")
    days = attach_scalars(days, days.agg(F.floor(F.count("*") * F.lit(past_share)).alias("n_past")))
    hours = presence.join(days.select("in_date", (F.col("day") <= F.col("n_past")).alias("past")), "in_date")\
        .withColumn("weekday", F.dayofweek("in_date"))
    past = hours.where("past")
    usual = past.groupBy("weekday", "hour").agg(F.avg("present").alias("usual"))
    at_hour = past.groupBy("hour").agg(F.avg("present").alias("at_hour"))
    typical = past.agg((F.avg("present") * 24).alias("typical"))
    rows = attach_scalars(hours.join(usual, ["weekday", "hour"], "left").join(at_hour, "hour", "left"), typical)\
        .withColumn("expected", F.coalesce("usual", "at_hour", F.lit(0.0)))

    near = F.explode(F.sequence(F.lit(-SEASON_DAYS), F.lit(SEASON_DAYS)))
    by_day = rows.where("past").groupBy("in_date", "typical").agg(F.sum("present").alias("present"), F.sum("expected").alias("expected"))
    seasons = _factor(by_day.withColumn("shift", near).withColumn("season", _season(F.col("in_date"), F.col("shift"))), ["season"], "busy")
    rows = rows.withColumn("season", _season(F.col("in_date"))).join(seasons, "season", "left")\
        .withColumn("expected", F.col("expected") * F.coalesce("busy", F.lit(1.0)))

    rows = hourly_enrich(rows.withColumn("in_sec", F.col("hour") * 3600), weather, WEATHER).withColumns({
        "warmth": F.floor(F.col("weather_hourly_temperature_2m") / DEGREES), "wet": F.col("weather_hourly_precipitation") > 0})
    effects = _factor(rows.where("past and warmth is not null and wet is not null"), ["warmth", "wet"], "effect")
    return rows.where("not past").join(effects, ["warmth", "wet"], "left").select(
        F.col("in_date").alias("check_in_date"), "hour", "present", "usual",
        (F.col("expected") * F.coalesce("effect", F.lit(1.0))).alias("forecast"))


def forecast_hourly_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """People expected at each hour of the last quarter of all dates, beside the usual and the actual number."""
    presence = checkpoint_table(hourly_presence(keep_recomputable(checked_in_visits(spark, data_dir))))
    return forecast_presence(presence, read_table(spark, data_dir, "weather_hourly"))


FORECAST_HOURLY_OCCUPANCY_SQL = f"""
WITH v AS (SELECT in_date, in_sec, out_sec FROM {PARSED_VISITS_SQL} WHERE in_date IS NOT NULL AND duration >= 0),
days AS (SELECT in_date, row_number() OVER (ORDER BY in_date) <= floor({PAST_SHARE} * count(*) OVER ()) AS past
         FROM (SELECT DISTINCT in_date FROM v)),
h AS (SELECT d.in_date, d.past, dayofweek(d.in_date) AS weekday, CAST(hour AS INTEGER) AS hour,
             (SELECT count(*) FROM v WHERE v.in_date = d.in_date AND in_sec <= hour * 3600 AND out_sec > hour * 3600) AS present
      FROM days d, range(24) r(hour)),
prior AS (SELECT {PRIOR_DAYS} * 24 * avg(present) AS p FROM h WHERE past),
base AS (SELECT h.*, usual, coalesce(usual, at_hour, 0) AS expected
         FROM h LEFT JOIN (SELECT weekday, hour, avg(present) AS usual FROM h WHERE past GROUP BY ALL) USING (weekday, hour)
         LEFT JOIN (SELECT hour, avg(present) AS at_hour FROM h WHERE past GROUP BY ALL) USING (hour)),
seasons AS (SELECT (dayofyear(in_date) - 1 + shift + 366) % 366 AS season,
                   (sum(present) + any_value(p)) / nullif(sum(expected) + any_value(p), 0) AS busy
            FROM base, prior, range(-{SEASON_DAYS}, {SEASON_DAYS + 1}) r(shift) WHERE past GROUP BY ALL),
seasonal AS (SELECT base.* REPLACE (expected * coalesce(busy, 1) AS expected),
                    floor(hourly_temperature_2m / {DEGREES}) AS warmth, hourly_precipitation > 0 AS wet
             FROM base LEFT JOIN seasons ON season = dayofyear(in_date) - 1
             LEFT JOIN weather_hourly ON datetime = in_date + to_hours(hour)),
effects AS (SELECT warmth, wet, (sum(present) + any_value(p)) / nullif(sum(expected) + any_value(p), 0) AS effect
            FROM seasonal, prior WHERE past AND warmth IS NOT NULL AND wet IS NOT NULL GROUP BY ALL)
SELECT in_date AS check_in_date, hour, present, usual, expected * coalesce(effect, 1) AS forecast
FROM seasonal LEFT JOIN effects USING (warmth, wet) WHERE NOT past
"""
