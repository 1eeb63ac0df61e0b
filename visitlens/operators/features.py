"""Per-visit feature transforms: each takes a parsed visit DataFrame and adds columns.

They are plain ``DataFrame → DataFrame`` functions, so they chain with
``DataFrame.transform`` into one lazy plan (see :mod:`visitlens.operators.pipeline`).
Inputs are the columns added by :func:`visitlens.operators.visits.parse_visits`
(``in_date``, ``in_sec``, ``out_sec``, ``duration``) plus raw export columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions import calendar as cal
from visitlens.functions import rules as R
from visitlens.functions.parse import nan_to_null, trimmed


def add_calendar(df: DataFrame, date: str = "in_date", seconds: str = "in_sec") -> DataFrame:
    """check_in_day, is_weekend, check_in_week (of month), check_in_month, check_in_hour."""
    return df.withColumns({
        "check_in_day": cal.weekday_abbrev(date),
        "is_weekend": cal.is_weekend(date),
        "check_in_week": cal.week_of_month(date),
        "check_in_month": cal.month_abbrev(date),
        "check_in_hour": cal.hour_of(seconds),
    })


def add_term_dates(df: DataFrame, semester: str = "semester", graduation: str = "expected_graduation") -> DataFrame:
    """semester_date and expected_graduation_date: first day of the term's start month."""
    return df.withColumns({"semester_date": cal.term_start(semester),
                           "expected_graduation_date": cal.term_start(graduation)})


def add_months_until_graduation(df: DataFrame) -> DataFrame:
    """months_until_graduation = days between the two term dates / 30.44."""
    return df.withColumn("months_until_graduation",
                         cal.months_between_terms("semester_date", "expected_graduation_date"))


def add_time_category(df: DataFrame, hour: str = "check_in_hour") -> DataFrame:
    return df.withColumn("time_category", R.first_match(hour, R.TIME_OF_DAY, R.TIME_OF_DAY_DEFAULT))


def add_course_level(df: DataFrame, code: str = "course_code_by_thousands") -> DataFrame:
    return df.withColumn("course_level", R.first_match(code, R.COURSE_LEVEL, R.COURSE_LEVEL_DEFAULT))


def add_course_name_category(df: DataFrame, name: str = "course_name") -> DataFrame:
    return df.withColumn("course_name_category", R.first_match(name, R.COURSE_NAME, R.COURSE_NAME_DEFAULT))


def add_course_type_category(df: DataFrame, code: str = "course_type") -> DataFrame:
    return df.withColumn("course_type_category", R.first_match(code, R.COURSE_TYPE, R.COURSE_TYPE_DEFAULT))


def add_major_features(df: DataFrame, major: str = "major") -> DataFrame:
    """major_category, has_multiple_majors, has_minor from the uncleaned major text."""
    return df.withColumns({
        "major_category": R.first_match(major, R.MAJOR, R.MAJOR_DEFAULT),
        "has_multiple_majors": R.has_multiple_majors(major),
        "has_minor": R.has_minor(major),
    })


def add_gpa_category(df: DataFrame, gpa: str = "cumulative_gpa") -> DataFrame:
    return df.withColumn("gpa_category", R.first_match(nan_to_null(gpa), R.GPA, R.GPA_DEFAULT))


def add_credit_load_category(df: DataFrame, hours: str = "term_credit_hours") -> DataFrame:
    return df.withColumn("credit_load_category",
                         R.first_match(nan_to_null(hours), R.CREDIT_LOAD, R.CREDIT_LOAD_DEFAULT))


def add_standing_recode(df: DataFrame, standing: str = "class_standing") -> DataFrame:
    return df.withColumn("class_standing_self_reported", R.recode(standing, R.STANDING_YEAR_NAMES))


def add_standing_by_credits(df: DataFrame, credits: str = "total_credit_hours_earned") -> DataFrame:
    return df.withColumn("class_standing_by_credits",
                         R.first_match(nan_to_null(credits), R.STANDING_BY_CREDITS, R.STANDING_BY_CREDITS_DEFAULT))


def add_visit_duration(df: DataFrame) -> DataFrame:
    """duration_in_min recomputed from the parsed times, replacing the exported value;
    visits with a null or negative length are dropped, zero kept."""
    return df.withColumn("duration_in_min", F.col("duration"))\
        .filter(F.col("duration").isNotNull() & (F.col("duration") >= 0))


def add_session_length_category(df: DataFrame, minutes: str = "duration_in_min") -> DataFrame:
    """Short/Medium/Long/Extended; null length stays null."""
    return df.withColumn("session_length_category", R.first_match(minutes, R.SESSION_LENGTH, None))


def add_week_volume(df: DataFrame, week: str = "semester_week") -> DataFrame:
    return df.withColumn("week_volume", R.first_match(week, R.WEEK_VOLUME, R.WEEK_VOLUME_DEFAULT))


def add_gpa_trend(df: DataFrame, change: str = "change_in_gpa") -> DataFrame:
    return df.withColumn("gpa_trend", F.signum(nan_to_null(change)).cast("int"))


def add_minutes_since_midnight(df: DataFrame, seconds: str = "in_sec", keep_seconds: bool = False) -> DataFrame:
    return df.withColumn("check_in_time_minutes", cal.minutes_since_midnight(seconds, keep_seconds))


def add_lunar_phase(df: DataFrame, date: str = "in_date") -> DataFrame:
    return df.withColumn("moon_phase_radians", cal.moon_phase_radians(date))\
        .withColumn("cosine_phase", F.cos("moon_phase_radians"))


def add_group_checkins(df: DataFrame, date: str = "in_date", seconds: str = "in_sec",
                       extra_keys: tuple[str, ...] = ()) -> DataFrame:
    """group_size = visits sharing the check-in instant; group_check_in; group_size_category.

    Sizes are counted by one aggregate on (date, second) and joined back, so the
    count is partial-aggregated before the shuffle.
    """
    keys = [date, seconds, *extra_keys]
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("group_size"))
    out = df.join(sizes, on=keys, how="left")
    return out.withColumns({
        "group_check_in": F.col("group_size") > 1,
        "group_size_category": R.first_match("group_size", R.GROUP_SIZE, R.GROUP_SIZE_DEFAULT),
    })


def normalise_student(df: DataFrame, student: str = "student_id") -> DataFrame:
    """student_id with surrounding white space removed (case kept)."""
    return df.withColumn(student, trimmed(student))


def visitor_stats(df: DataFrame, student: str = "student_id", date: str = "in_date",
                  week: str = "semester_week") -> DataFrame:
    """Per visitor: total_visits, semester_visits (distinct dates, null one value),
    avg_weekly_visits (= semester_visits / max week; null if any week is null).

    One grouped aggregate; a visitor holding a large share of rows is handled by
    the map-side partial aggregation of ``count``, ``max`` and distinct counting.
    """
    return df.groupBy(student).agg(
        F.count(F.lit(1)).alias("total_visits"),
        (F.count_distinct(date) + F.max(F.col(date).isNull().cast("int"))).alias("semester_visits"),
        F.max(week).alias("_max_week"),
        F.max(F.col(week).isNull().cast("int")).alias("_null_week"),
    ).select(student, "total_visits", F.col("semester_visits").cast("long").alias("semester_visits"),
             F.when(F.col("_null_week") == 0,
                    F.try_divide(F.col("semester_visits").cast("double"), F.col("_max_week"))).alias("avg_weekly_visits"))


def course_load_stats(df: DataFrame, student: str = "student_id", term: str = "semester",
                      course: str = "course_number", code: str = "course_code_by_thousands") -> DataFrame:
    """Per (visitor, term): unique_courses, course_level_mix (null one value each) and
    advanced_course_ratio (share of visits with 3000 < code ≤ 4000).

    Visits to the same course are counted first: each distinct count needs a copy of the rows it looks at.
    """
    def distinct_with_null(c):
        return F.count_distinct(c) + F.max(F.col(c).isNull().cast("int"))
    courses = df.groupBy(student, term, course, code).agg(F.count(F.lit(1)).alias("_visits"))
    advanced = F.when((F.col(code) > 3000) & (F.col(code) <= 4000), F.col("_visits")).otherwise(0)
    return courses.groupBy(student, term).agg(
        distinct_with_null(course).cast("long").alias("unique_courses"),
        distinct_with_null(code).cast("long").alias("course_level_mix"),
        (F.sum(advanced) / F.sum("_visits")).alias("advanced_course_ratio"))


def attach_group_stats(df: DataFrame, stats: DataFrame, keys: list[str]) -> DataFrame:
    """Join per-group statistics back to every row (null-safe on the keys)."""
    cond = [df[k].eqNullSafe(stats[k]) for k in keys]
    return df.join(stats, on=cond, how="left").drop(*[stats[k] for k in keys])

