"""Fitted preprocessing queries: statistics learned on labelled visits, applied to scoring visits."""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators import recipe as RC
from visitlens.operators import resample as RS
from visitlens.operators.features import (add_calendar, add_course_name_category, add_major_features,
                                          add_time_category)
from visitlens.operators.profile import attach_scalars
from visitlens.operators.visits import distinct_visits
from visitlens.plans.common import PARSED_VISITS_SQL, duration_visits, scoring_visits, visits
from visitlens.sources.tables import read_table

NUMERIC_PREDICTORS = ["semester_week", "term_credit_hours", "total_credit_hours_earned", "term_gpa",
                      "cumulative_gpa", "change_in_gpa"]
CATEGORY_PREDICTORS = ["degree_type", "gender", "class_standing", "course_type"]
VARIANCE_COLUMNS = NUMERIC_PREDICTORS + ["course_code_by_thousands"]

# Predictors the models use: raw numeric columns, check-in time and calendar
# parts, and categorical columns (raw codes plus classified text).
MODEL_NUMERIC = ["course_code_by_thousands", "semester_week", "term_credit_hours", "total_credit_hours_earned",
                 "term_gpa", "cumulative_gpa", "change_in_gpa", "check_in_time_minutes", "check_in_hour",
                 "check_in_week", "check_in_dow", "check_in_month_no"]
MODEL_CATEGORICAL = ["semester", "degree_type", "gender", "class_standing", "course_type", "course_name_category",
                     "major_category", "time_category", "expected_graduation"]
# Columns that are never predictors: keys, raw text, the check-out and the targets.
NON_PREDICTORS = ["visit_id", "student_id", "check_out_time", "duration_in_min", "occupancy", "course_name",
                  "major", "course_number", "check_in_date", "check_in_time", "in_date", "in_sec", "out_sec",
                  "duration", "session_length_category"]


def model_frame(df: DataFrame) -> DataFrame:
    """Parsed visits with the derived predictor columns the models use."""
    out = add_time_category(add_calendar(df))
    out = add_major_features(add_course_name_category(out))
    return out.withColumns({
        "check_in_time_minutes": F.floor(F.col("in_sec") / 60).cast("double"),
        "check_in_dow": F.dayofweek("in_date").cast("double"),
        "check_in_month_no": F.month("in_date").cast("double"),
    })


def split_visits(spark: SparkSession, data_dir: str, seed: int = 3, share: float = 0.75) -> DataFrame:
    """Labelled visits with ``split`` (train/test) and the derived predictor columns."""
    return RS.holdout_split(model_frame(duration_visits(spark, data_dir)), "visit_id", seed, share)


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 3, share: float = 0.75) -> DataFrame:
    """Seeded split of labelled visits: exactly floor(n·share) rows are 'train'."""
    return RS.holdout_split(duration_visits(spark, data_dir).select("visit_id"), "visit_id", seed, share)\
        .select("visit_id", "split")


def kfold_assign(spark: SparkSession, data_dir: str, folds: int = 5, seed: int = 3) -> DataFrame:
    """Folds 1…v of near-equal size over the training visits of the holdout split."""
    train = holdout_split(spark, data_dir, seed).filter(F.col("split") == "train")
    return RS.kfold_assign(train, "visit_id", seed, folds).select("visit_id", "fold")


def _fit_on_visits(spark, data_dir, numeric, categorical, scale=True):
    train = distinct_visits(read_table(spark, data_dir, "visits"))
    return RC.VisitRecipe(numericCols=numeric, categoricalCols=categorical, scale=scale).fit(train)


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring visits with null or NaN numeric predictors replaced by training means."""
    means = _fit_on_visits(spark, data_dir, NUMERIC_PREDICTORS, []).learned()["means"]
    score = distinct_visits(read_table(spark, data_dir, "visits_to_score"))
    return score.select("visit_id", *[RC.impute_expr(c, means[c]).alias(c) for c in NUMERIC_PREDICTORS])


def novel_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring categories never seen in training become 'new' (null stays null)."""
    train = read_table(spark, data_dir, "visits")
    score = distinct_visits(read_table(spark, data_dir, "visits_to_score")).select("visit_id", *CATEGORY_PREDICTORS)
    for c in CATEGORY_PREDICTORS:
        known = train.select(F.col(c)).filter(F.col(c).isNotNull()).distinct().withColumn("_known", F.lit(True))
        marked = F.when(F.col(c).isNotNull() & F.col("_known").isNull(), F.lit(RC.NEW_LEVEL)).otherwise(F.col(c))
        score = score.join(known, c, "left").withColumn(c, marked).drop("_known")
    return score.select("visit_id", *CATEGORY_PREDICTORS)


def dummy_encode(spark: SparkSession, data_dir: str, column: str = "class_standing") -> DataFrame:
    """Long indicator table: one row per scoring visit and training level (first level dropped)."""
    score = distinct_visits(read_table(spark, data_dir, "visits_to_score")).select("visit_id", F.col(column).alias("_value"))
    levels = read_table(spark, data_dir, "visits").agg(F.sort_array(F.collect_set(column)).alias("_levels"))
    later = F.slice("_levels", F.lit(2), F.greatest(F.size("_levels") - 1, F.lit(0)))
    paired = attach_scalars(score, levels).select("visit_id", "_value", F.explode(later).alias("level"))
    return paired.select("visit_id", "level", F.coalesce((F.col("_value") == F.col("level")).cast("double"), F.lit(0.0))
                         .alias("indicator"))


def drop_zero_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct non-null values per numeric predictor on training rows; kept when more than one."""
    v = distinct_visits(read_table(spark, data_dir, "visits"))
    wide = v.agg(*[F.count_distinct(RC._num(c)).alias(c) for c in VARIANCE_COLUMNS])
    return wide.unpivot([], VARIANCE_COLUMNS, "column_name", "distinct_values")\
        .select("column_name", F.col("distinct_values").cast("long"), (F.col("distinct_values") > 1).alias("kept"))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring predictors centred and scaled by training mean and sample standard deviation."""
    v = distinct_visits(read_table(spark, data_dir, "visits"))
    stats = v.agg(*[F.avg(RC._num(c)).alias(f"m_{c}") for c in NUMERIC_PREDICTORS],
                  *[F.stddev_samp(RC._num(c)).alias(f"s_{c}") for c in NUMERIC_PREDICTORS])
    score = attach_scalars(distinct_visits(read_table(spark, data_dir, "visits_to_score")), stats)
    return score.select("visit_id", *[
        F.when(F.col(f"s_{c}") > 0, (RC._num(c) - F.col(f"m_{c}")) / F.col(f"s_{c}")).alias(c)
        for c in NUMERIC_PREDICTORS])


def select_predictors(df: DataFrame, target: str = "duration_in_min", other_target: str = "occupancy",
                      drop: tuple[str, ...] = tuple(NON_PREDICTORS)) -> list[str]:
    """Predictor names by type: numeric, boolean and text columns that are not keys,
    raw text, the check-out time, either target or dates."""
    keep = []
    for f in df.schema.fields:
        if f.name in drop or f.name in (target, other_target):
            continue
        if f.dataType.typeName() in ("date", "timestamp", "timestamp_ntz"):
            continue
        keep.append(f.name)
    return keep


def select_predictors_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labelled feature table reduced to predictors and the duration target."""
    df = model_frame(duration_visits(spark, data_dir)).withColumn("duration_in_min", F.col("duration"))
    return df.select("visit_id", *select_predictors(df), "duration_in_min")


def align_to(df: DataFrame, columns: list[str], keep: tuple[str, ...] = ("visit_id",)) -> DataFrame:
    """Exactly ``columns`` in order: present ones (booleans as 0/1, nulls as 0), missing ones as 0."""
    have = set(df.columns)
    out = [F.col(k) for k in keep]
    for c in columns:
        out.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) if c in have else F.lit(0.0).alias(c))
    return df.select(*out)


def align_features(spark: SparkSession, data_dir: str, column: str = "course_type") -> DataFrame:
    """Scoring indicators (one per scoring level) aligned to the training indicator columns.

    Training levels name the columns; a scoring level absent from training is
    an extra column that the alignment drops, and a training level absent from
    the scoring rows becomes a column of zeros.
    """
    train_levels = [r[0] for r in distinct_visits(read_table(spark, data_dir, "visits"))
                    .select(column).filter(F.col(column).isNotNull()).distinct().collect()]
    names = RC.indicator_names(column, train_levels)
    cols = [names[lv] for lv in sorted(train_levels)]
    score = distinct_visits(read_table(spark, data_dir, "visits_to_score"))
    score_levels = sorted(r[0] for r in score.select(column).filter(F.col(column).isNotNull()).distinct().collect())
    wide = score.select("visit_id", *[(F.col(column) == F.lit(lv)).cast("double").alias(
        names.get(lv, f"unseen_{i}")) for i, lv in enumerate(score_levels)])
    return align_to(wide, cols)


def recipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipe fitted on the training split, applied to the holdout: visit_id, features, label."""
    from visitlens.plans.models import labelled_split

    df = labelled_split(spark, data_dir)
    model = RC.VisitRecipe(numericCols=MODEL_NUMERIC, categoricalCols=MODEL_CATEGORICAL)\
        .fit(df.filter(F.col("split") == "train"))
    out = model.transform(df.filter(F.col("split") == "test"))
    return out.select("visit_id", vector_to_array("features").alias("features"), "label")


_V = PARSED_VISITS_SQL
_TRAIN = "(SELECT DISTINCT ON (visit_id) * FROM visits)"
_SCORE = "(SELECT DISTINCT ON (visit_id) * FROM visits_to_score)"


def _n(c):
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


IMPUTE_MEAN_SQL = "SELECT s.visit_id, " + ", ".join(
    f"coalesce(CAST({_n('s.' + c)} AS DOUBLE), (SELECT avg({_n(c)}) FROM {_TRAIN})) AS {c}"
    for c in NUMERIC_PREDICTORS) + f" FROM {_SCORE} s"

NOVEL_LEVELS_SQL = "SELECT s.visit_id, " + ", ".join(
    f"CASE WHEN s.{c} IS NULL THEN NULL WHEN s.{c} IN (SELECT {c} FROM {_TRAIN} WHERE {c} IS NOT NULL) "
    f"THEN s.{c} ELSE 'new' END AS {c}" for c in CATEGORY_PREDICTORS) + f" FROM {_SCORE} s"

DUMMY_ENCODE_SQL = f"""
WITH lv AS (SELECT DISTINCT class_standing AS level FROM {_TRAIN} WHERE class_standing IS NOT NULL),
keep AS (SELECT level FROM lv WHERE level <> (SELECT min(level COLLATE "C") FROM lv))
SELECT s.visit_id, k.level, CASE WHEN s.class_standing = k.level THEN 1.0 ELSE 0.0 END AS indicator
FROM {_SCORE} s CROSS JOIN keep k
"""

DROP_ZERO_VARIANCE_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(DISTINCT {_n(c) if c != 'course_code_by_thousands' else c}) AS BIGINT) "
    f"AS distinct_values, count(DISTINCT {_n(c) if c != 'course_code_by_thousands' else c}) > 1 AS kept FROM {_TRAIN}"
    for c in VARIANCE_COLUMNS) + ")"

STANDARDIZE_SQL = "SELECT s.visit_id, " + ", ".join(
    f"CASE WHEN (SELECT stddev_samp({_n(c)}) FROM {_TRAIN}) > 0 THEN (CAST({_n('s.' + c)} AS DOUBLE) - "
    f"(SELECT avg({_n(c)}) FROM {_TRAIN})) / (SELECT stddev_samp({_n(c)}) FROM {_TRAIN}) END AS {c}"
    for c in NUMERIC_PREDICTORS) + f" FROM {_SCORE} s"
