"""Occupancy queries: people present at check-in, by weekday and hour, per minute,
and for scoring visits whose check-out is imputed from predicted durations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.functions.calendar import weekday_abbrev
from visitlens.operators.occupancy import occupancy_sweep, occupancy_timeline as timeline
from visitlens.operators.runs import OCCUPANCY, distinct_predictions, distinct_runs, latest_final_run
from visitlens.operators.visits import keep_recomputable, with_check_in
from visitlens.plans.common import PARSED_VISITS_SQL, checked_in_visits, date_sql, scoring_visits, seconds_sql, visits
from visitlens.sources.tables import read_table

CHECKED_IN_SQL = f"(SELECT * FROM {PARSED_VISITS_SQL} WHERE in_date IS NOT NULL AND in_sec IS NOT NULL)"


def occupancy_at_checkin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visit: people present at its check-in (null check-out never leaves;
    a check-out before check-in leaves at check-in)."""
    occ = occupancy_sweep(checked_in_visits(spark, data_dir))
    return occ.select("visit_id", F.col("in_date").alias("check_in_date"), "occupancy")


def occupancy_by_weekday_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and peak occupancy at check-in by weekday and hour, over visits with a
    recomputable non-negative duration."""
    kept = keep_recomputable(checked_in_visits(spark, data_dir))
    occ = occupancy_sweep(kept).join(kept.select("visit_id", "in_sec"), "visit_id")
    return occ.groupBy(weekday_abbrev("in_date").alias("weekday"),
                       F.floor(F.col("in_sec") / 3600).cast("int").alias("hour"))\
        .agg(F.count(F.lit(1)).alias("visits"), F.avg("occupancy").alias("mean_occupancy"),
             F.max("occupancy").alias("peak_occupancy"))


def occupancy_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """People present in each whole minute of each day (empty minutes omitted)."""
    kept = keep_recomputable(visits(spark, data_dir)).filter(F.col("in_date").isNotNull())
    return timeline(kept).select(F.col("in_date").alias("check_in_date"), "minute", "present")


def imputed_occupancy(spark: SparkSession, data_dir: str, run_id: int | None = None) -> DataFrame:
    """Occupancy of scoring visits with check-out = check-in + round(predicted minutes)·60 s."""
    runs = read_table(spark, data_dir, "model_runs")
    preds = read_table(spark, data_dir, "run_predictions")
    chosen = latest_final_run(runs, preds) if run_id is None else \
        spark.range(1).select(F.lit(run_id).cast("long").alias("run_id"))
    pred = preds.join(chosen, "run_id", "left_semi").dropDuplicates(["run_id", "visit_id"])\
        .select("visit_id", F.when(~F.isnan("prediction"), F.col("prediction")).alias("p"))
    score = with_check_in(scoring_visits(spark, data_dir)).select("visit_id", "in_date", "in_sec")
    withp = score.join(pred, "visit_id", "left").withColumn(
        "out_sec", (F.col("in_sec") + F.bround(F.col("p"), 0) * 60).cast("long"))
    occ = occupancy_sweep(withp)
    return occ.select("visit_id", "occupancy", "arrivals", "departures")


def whole_people(prediction: str) -> Column:
    """A predicted occupancy as a whole count of at least one person, rounded half to even."""
    return F.when(F.col(prediction).isNotNull(), F.greatest(F.lit(1.0), F.bround(prediction, 0))).cast("long")


def occupancy_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residuals of stored occupancy predictions by run and predicted number of people.

    Shows where a model over- or undercounts.  Predictions that are null or NaN take no part.
    """
    runs = distinct_runs(read_table(spark, data_dir, "model_runs")).filter(F.col("target") == OCCUPANCY)
    preds = distinct_predictions(read_table(spark, data_dir, "run_predictions"))\
        .join(runs.select("run_id"), "run_id", "left_semi").filter(F.col("prediction").isNotNull())
    pairs = preds.join(occupancy_at_checkin(spark, data_dir), "visit_id").select(
        "run_id", whole_people("prediction").alias("predicted"), "occupancy")
    pairs = pairs.withColumn("residual", F.col("occupancy") - F.col("predicted"))
    return pairs.groupBy("run_id", "predicted").agg(
        F.count("*").alias("visits"), F.avg("occupancy").alias("mean_truth"), F.avg("residual").alias("mean_residual"),
        F.stddev_samp("residual").alias("sd_residual"), F.min("residual").cast("long").alias("min_residual"),
        F.max("residual").cast("long").alias("max_residual"),
        F.avg((F.col("residual") == 0).cast("double")).alias("exact_share"))


def forecast_busy_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected occupancy of scoring visits by weekday and hour, beside the occupancy observed so far.

    ``direct_mean`` averages the newest final occupancy run's whole-person counts.  ``imputed_mean``
    sweeps the visits with check-outs from the newest final duration run.  Without such a run the
    mean is null everywhere.
    """
    runs, preds = read_table(spark, data_dir, "model_runs"), read_table(spark, data_dir, "run_predictions")
    direct = distinct_predictions(preds).join(latest_final_run(runs, preds, OCCUPANCY), "run_id", "left_semi")\
        .select("visit_id", whole_people("prediction").alias("direct"))
    imputed = imputed_occupancy(spark, data_dir).select("visit_id", F.col("occupancy").alias("imputed"))
    if latest_final_run(runs, preds).isEmpty():
        imputed = imputed.filter(F.lit(False))
    hour = F.floor(F.col("in_sec") / 3600).cast("int").alias("hour")
    scored = with_check_in(scoring_visits(spark, data_dir)).select("visit_id", weekday_abbrev("in_date").alias("weekday"), hour)\
        .join(direct, "visit_id", "left").join(imputed, "visit_id", "left").groupBy("weekday", "hour").agg(
            F.count("*").alias("scored"), F.avg("direct").alias("direct_mean"), F.avg("imputed").alias("imputed_mean"))
    return occupancy_by_weekday_hour(spark, data_dir).join(scored, ["weekday", "hour"], "full").select(
        "weekday", "hour", F.coalesce("visits", F.lit(0)).cast("long").alias("observed_visits"),
        F.coalesce("scored", F.lit(0)).cast("long").alias("scored_visits"), F.col("mean_occupancy").alias("observed_mean"),
        "direct_mean", "imputed_mean")


# Definition-level check of occupancy_at_checkin: a self-join counting, per visit,
# earlier-or-equal arrivals of the same day minus those already gone.
OCCUPANCY_AT_CHECKIN_SQL = f"""
WITH v AS (SELECT visit_id, in_date, in_sec,
                  CASE WHEN out_sec < in_sec THEN in_sec ELSE out_sec END AS eff_out
           FROM {CHECKED_IN_SQL})
SELECT a.visit_id, a.in_date AS check_in_date,
       CAST(COUNT(*) - COUNT(*) FILTER (WHERE b.eff_out IS NOT NULL AND b.eff_out <= a.in_sec) AS BIGINT) AS occupancy
FROM v a JOIN v b ON a.in_date = b.in_date
 AND (b.in_sec < a.in_sec OR (b.in_sec = a.in_sec AND b.visit_id <= a.visit_id))
GROUP BY a.visit_id, a.in_date
"""

OCCUPANCY_BY_WEEKDAY_HOUR_SQL = f"""
WITH v AS (SELECT visit_id, in_date, in_sec, out_sec FROM {CHECKED_IN_SQL}
           WHERE duration IS NOT NULL AND duration >= 0),
occ AS (
SELECT a.visit_id, a.in_date, a.in_sec,
       COUNT(*) - COUNT(*) FILTER (WHERE b.out_sec <= a.in_sec) AS occupancy
FROM v a JOIN v b ON a.in_date = b.in_date
 AND (b.in_sec < a.in_sec OR (b.in_sec = a.in_sec AND b.visit_id <= a.visit_id))
GROUP BY a.visit_id, a.in_date, a.in_sec)
SELECT strftime(in_date, '%a') AS weekday, CAST(floor(in_sec / 3600) AS INTEGER) AS hour,
       CAST(COUNT(*) AS BIGINT) AS visits, AVG(occupancy) AS mean_occupancy,
       CAST(MAX(occupancy) AS BIGINT) AS peak_occupancy
FROM occ GROUP BY 1, 2
"""

IMPUTED_OCCUPANCY_SQL = f"""
WITH chosen AS (SELECT run_id FROM (SELECT DISTINCT ON (run_id) * FROM model_runs)
                WHERE target = 'Duration_In_Min' AND run_kind = 'final' AND status = 'ok'
                  AND run_id IN (SELECT run_id FROM run_predictions)
                ORDER BY created_at DESC, run_id DESC LIMIT 1),
p AS (SELECT DISTINCT ON (visit_id) visit_id, CASE WHEN isnan(prediction) THEN NULL ELSE prediction END AS p
      FROM run_predictions WHERE run_id = (SELECT run_id FROM chosen)),
s AS (SELECT DISTINCT ON (visit_id) visit_id, check_in_date, check_in_time FROM visits_to_score),
v0 AS (SELECT s.visit_id, {date_sql('check_in_date')} AS in_date, {seconds_sql('check_in_time')} AS in_sec,
              p.p FROM s LEFT JOIN p USING (visit_id)),
v AS (SELECT visit_id, in_date, in_sec,
             CASE WHEN p IS NULL THEN NULL ELSE in_sec + round_even(p, 0) * 60 END AS out_sec
      FROM v0 WHERE in_date IS NOT NULL AND in_sec IS NOT NULL),
e AS (SELECT visit_id, in_date, in_sec, CASE WHEN out_sec < in_sec THEN in_sec ELSE out_sec END AS eff_out FROM v)
SELECT a.visit_id, CAST(COUNT(*) - COUNT(*) FILTER (WHERE b.eff_out IS NOT NULL AND b.eff_out <= a.in_sec) AS BIGINT)
         AS occupancy,
       CAST(COUNT(*) AS BIGINT) AS arrivals,
       CAST(COUNT(*) FILTER (WHERE b.eff_out IS NOT NULL AND b.eff_out <= a.in_sec) AS BIGINT) AS departures
FROM e a JOIN e b ON a.in_date = b.in_date
 AND (b.in_sec < a.in_sec OR (b.in_sec = a.in_sec AND b.visit_id <= a.visit_id))
GROUP BY a.visit_id
"""

OCCUPANCY_TIMELINE_SQL = f"""
WITH v AS (SELECT visit_id, in_date, in_sec, out_sec FROM {PARSED_VISITS_SQL}
           WHERE in_date IS NOT NULL AND duration IS NOT NULL AND duration >= 0),
m AS (SELECT in_date, unnest(range(CAST(ceil(in_sec / 60.0) AS BIGINT), CAST(ceil(out_sec / 60.0) AS BIGINT))) AS minute
      FROM v)
SELECT in_date AS check_in_date, CAST(minute AS INTEGER) AS minute, CAST(COUNT(*) AS BIGINT) AS present
FROM m WHERE minute >= 0 AND minute < 1440 GROUP BY 1, 2
"""

OCCUPANCY_DIAGNOSTICS_SQL = f"""
WITH p AS (SELECT DISTINCT ON (run_id, visit_id) run_id, visit_id, prediction FROM run_predictions
           WHERE run_id IN (SELECT run_id FROM model_runs WHERE target = 'Occupancy')),
d AS (SELECT run_id, CAST(greatest(1, round_even(prediction, 0)) AS BIGINT) AS predicted, occupancy
      FROM p JOIN ({OCCUPANCY_AT_CHECKIN_SQL}) o USING (visit_id) WHERE prediction IS NOT NULL AND NOT isnan(prediction))
SELECT run_id, predicted, count(*) AS visits, avg(occupancy) AS mean_truth, avg(occupancy - predicted) AS mean_residual,
       stddev_samp(occupancy - predicted) AS sd_residual, min(occupancy - predicted) AS min_residual,
       max(occupancy - predicted) AS max_residual, avg(CAST(occupancy = predicted AS DOUBLE)) AS exact_share
FROM d GROUP BY run_id, predicted
"""
