"""Per-visit feature queries: one row per distinct visit with the derived columns.

Each query reads the visit table, removes repeated rows, parses dates and
times, and applies one feature transform.  The ``*_SQL`` constants state the
same results in DuckDB SQL from the definitions, for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.operators import features as FT
from visitlens.plans.common import LABELLED_VISITS_SQL, PARSED_VISITS_SQL, duration_visits, visits


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday, weekend flag, week of month, month and hour of each check-in."""
    return FT.add_calendar(visits(spark, data_dir)).select(
        "visit_id", "check_in_day", "is_weekend", "check_in_week", "check_in_month", "check_in_hour")


def term_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """First day of the start month of the current and the graduation term."""
    return FT.add_term_dates(visits(spark, data_dir)).select(
        "visit_id", "semester_date", "expected_graduation_date")


def months_until(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months (30.44 days) from the current term's start to the graduation term's start."""
    df = FT.add_months_until_graduation(FT.add_term_dates(visits(spark, data_dir)))
    return df.select("visit_id", "months_until_graduation")


def trend_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign of the change in grade point average (−1, 0, 1; null stays null)."""
    return FT.add_gpa_trend(visits(spark, data_dir)).select("visit_id", "gpa_trend")


def course_name_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject, format or level of the free-text course name by 17 ordered patterns."""
    return FT.add_course_name_category(visits(spark, data_dir)).select(
        "visit_id", "course_name", "course_name_category")


def major_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field group of the raw major text by 14 ordered patterns, Unknown/Non-Degree or Other."""
    return FT.add_major_features(visits(spark, data_dir)).select("visit_id", "major", "major_category")


def major_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether a visitor has more than one major, and whether a minor."""
    return FT.add_major_features(visits(spark, data_dir)).select(
        "visit_id", "has_multiple_majors", "has_minor")


def minutes_since_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check-in time as whole minutes since midnight."""
    return FT.add_minutes_since_midnight(visits(spark, data_dir)).select("visit_id", "check_in_time_minutes")


def lunar_phase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moon phase angle (radians) and its cosine on the check-in date."""
    return FT.add_lunar_phase(visits(spark, data_dir)).select("visit_id", "moon_phase_radians", "cosine_phase")


def time_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time of day of the check-in (null time: Late Night)."""
    df = FT.add_time_category(FT.add_calendar(visits(spark, data_dir)))
    return df.select("visit_id", "time_category")


def course_level(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.add_course_level(visits(spark, data_dir)).select("visit_id", "course_level")


def gpa_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.add_gpa_category(visits(spark, data_dir)).select("visit_id", "gpa_category")


def credit_load_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.add_credit_load_category(visits(spark, data_dir)).select("visit_id", "credit_load_category")


def standing_by_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.add_standing_by_credits(visits(spark, data_dir)).select("visit_id", "class_standing_by_credits")


def standing_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.add_standing_recode(visits(spark, data_dir)).select("visit_id", "class_standing_self_reported")


def week_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return FT.add_week_volume(visits(spark, data_dir)).select("visit_id", "week_volume")


def course_type_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject group of the exact subject code; null or No Response → No Response; else Other."""
    return FT.add_course_type_category(visits(spark, data_dir)).select(
        "visit_id", "course_type", "course_type_category")


def visit_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed length in minutes; visits with a missing or negative length are dropped."""
    return FT.add_visit_duration(visits(spark, data_dir)).select("visit_id", "duration_in_min")


def session_length_category(spark: SparkSession, data_dir: str) -> DataFrame:
    df = FT.add_session_length_category(FT.add_visit_duration(visits(spark, data_dir)))
    return df.select("visit_id", "session_length_category")


def group_checkins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors arriving at the same instant (date and second) and the group's size."""
    df = visits(spark, data_dir).filter(F.col("in_date").isNotNull() & F.col("in_sec").isNotNull())
    return FT.add_group_checkins(df).select("visit_id", "group_size", "group_check_in", "group_size_category")


def visitor_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor: total visits, distinct visit days and visits per term week."""
    return FT.visitor_stats(FT.normalise_student(visits(spark, data_dir)))


def course_load_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per visitor and term: distinct courses, distinct levels, share of upper-level visits."""
    return FT.course_load_stats(FT.normalise_student(visits(spark, data_dir)))


_V = PARSED_VISITS_SQL

CALENDAR_FEATURES_SQL = f"""
SELECT visit_id, strftime(in_date, '%a') AS check_in_day, dayofweek(in_date) IN (0, 6) AS is_weekend,
       CAST(ceil(day(in_date) / 7.0) AS INTEGER) AS check_in_week, strftime(in_date, '%b') AS check_in_month,
       CAST(in_sec // 3600 AS INTEGER) AS check_in_hour
FROM {_V}
"""

_TERM = """CASE WHEN split_part({c}, ' ', 1) IN ('Spring', 'Summer', 'Fall', 'Winter')
     AND regexp_full_match(string_split({c}, ' ')[-1], '[0-9]{{4}}') AND len(string_split({c}, ' ')) >= 2
     THEN make_date(CAST(string_split({c}, ' ')[-1] AS INTEGER),
          CASE split_part({c}, ' ', 1) WHEN 'Spring' THEN 1 WHEN 'Summer' THEN 6 WHEN 'Fall' THEN 8 ELSE 12 END, 1)
     END"""

TERM_DATES_SQL = f"""
SELECT visit_id, {_TERM.format(c='semester')} AS semester_date,
       {_TERM.format(c='expected_graduation')} AS expected_graduation_date
FROM {_V}
"""

MONTHS_UNTIL_SQL = f"""
SELECT visit_id, CAST(date_diff('day', {_TERM.format(c='semester')}, {_TERM.format(c='expected_graduation')})
       AS DOUBLE) / 30.44 AS months_until_graduation
FROM {_V}
"""

TREND_SIGN_SQL = f"""
SELECT visit_id, CAST(CASE WHEN isnan(change_in_gpa) THEN NULL ELSE sign(change_in_gpa) END AS INTEGER) AS gpa_trend
FROM {_V}
"""

MAJOR_FLAGS_SQL = f"""
SELECT visit_id,
  contains(regexp_replace(regexp_replace(coalesce(major, ''), ',[^,]+-[Mm][Ii][Nn](:[^,]*)?', '', 'g'),
           '[^,]+-[Mm][Ii][Nn](:[^,]*)?,', '', 'g'), ',') AS has_multiple_majors,
  coalesce(contains(major, '-MIN'), false) AS has_minor
FROM {_V}
"""

MINUTES_SINCE_MIDNIGHT_SQL = f"SELECT visit_id, CAST(in_sec // 60 AS INTEGER) AS check_in_time_minutes FROM {_V}"

LUNAR_PHASE_SQL = f"""
WITH j AS (SELECT visit_id, (CAST(date_diff('day', DATE '1970-01-01', in_date) AS DOUBLE) + 2440587.5
                             - 2451550.1) / 29.530588853 AS c FROM {_V})
SELECT visit_id, 2 * pi() * (c - floor(c)) AS moon_phase_radians, cos(2 * pi() * (c - floor(c))) AS cosine_phase
FROM j
"""

TIME_CATEGORY_SQL = f"""
SELECT visit_id, CASE WHEN in_sec // 3600 < 6 THEN 'Late Night' WHEN in_sec // 3600 < 12 THEN 'Morning'
  WHEN in_sec // 3600 < 17 THEN 'Afternoon' WHEN in_sec // 3600 < 22 THEN 'Evening' ELSE 'Late Night' END
  AS time_category
FROM {_V}
"""

COURSE_LEVEL_SQL = f"""
SELECT visit_id, CASE WHEN course_code_by_thousands <= 100 THEN 'Special'
  WHEN course_code_by_thousands <= 3000 THEN 'Lower Classmen'
  WHEN course_code_by_thousands <= 4000 THEN 'Upper Classmen' ELSE 'Graduate' END AS course_level
FROM {_V}
"""

GPA_CATEGORY_SQL = f"""
SELECT visit_id, CASE WHEN isnan(cumulative_gpa) THEN 'Needs Improvement'
  WHEN cumulative_gpa >= 3.5 THEN 'Excellent' WHEN cumulative_gpa >= 3 THEN 'Good'
  WHEN cumulative_gpa >= 2 THEN 'Satisfactory' ELSE 'Needs Improvement' END AS gpa_category
FROM {_V}
"""

CREDIT_LOAD_CATEGORY_SQL = f"""
SELECT visit_id, CASE WHEN isnan(term_credit_hours) THEN 'Overload'
  WHEN term_credit_hours <= 6 THEN 'Part Time' WHEN term_credit_hours <= 12 THEN 'Half Time'
  WHEN term_credit_hours <= 18 THEN 'Full Time' ELSE 'Overload' END AS credit_load_category
FROM {_V}
"""

STANDING_BY_CREDITS_SQL = f"""
SELECT visit_id, CASE WHEN isnan(total_credit_hours_earned) THEN 'Extended'
  WHEN total_credit_hours_earned < 30 THEN 'Freshman' WHEN total_credit_hours_earned < 60 THEN 'Sophomore'
  WHEN total_credit_hours_earned < 90 THEN 'Junior' WHEN total_credit_hours_earned <= 120 THEN 'Senior'
  ELSE 'Extended' END AS class_standing_by_credits
FROM {_V}
"""

STANDING_RECODE_SQL = f"""
SELECT visit_id, CASE class_standing WHEN 'Freshman' THEN 'First Year' WHEN 'Sophomore' THEN 'Second Year'
  WHEN 'Junior' THEN 'Third Year' WHEN 'Senior' THEN 'Fourth Year' ELSE class_standing END
  AS class_standing_self_reported
FROM {_V}
"""

WEEK_VOLUME_SQL = f"""
SELECT visit_id, CASE WHEN semester_week IN (4, 5, 6, 7, 8, 10, 11, 12, 13, 15, 16) THEN 'High Volume'
  WHEN semester_week IN (1, 2, 3, 9, 14, 17) THEN 'Low Volume' ELSE 'Other' END AS week_volume
FROM {_V}
"""

VISIT_DURATION_SQL = f"SELECT visit_id, duration AS duration_in_min FROM {LABELLED_VISITS_SQL}"

SESSION_LENGTH_CATEGORY_SQL = f"""
SELECT visit_id, CASE WHEN duration <= 30 THEN 'Short' WHEN duration <= 90 THEN 'Medium'
  WHEN duration <= 180 THEN 'Long' ELSE 'Extended' END AS session_length_category
FROM {LABELLED_VISITS_SQL}
"""

GROUP_CHECKINS_SQL = f"""
WITH v AS (SELECT visit_id, in_date, in_sec FROM {_V} WHERE in_date IS NOT NULL AND in_sec IS NOT NULL),
g AS (SELECT visit_id, CAST(COUNT(*) OVER (PARTITION BY in_date, in_sec) AS BIGINT) AS group_size FROM v)
SELECT visit_id, group_size, group_size > 1 AS group_check_in,
  CASE WHEN group_size = 1 THEN 'Individual' WHEN group_size <= 3 THEN 'Small Group'
       WHEN group_size <= 6 THEN 'Medium Group' ELSE 'Large Group' END AS group_size_category
FROM g
"""

VISITOR_FEATURES_SQL = f"""
WITH v AS (SELECT regexp_replace(student_id, '^\\s+|\\s+$', '', 'g') AS sid, in_date, semester_week FROM {_V})
SELECT sid AS student_id, CAST(COUNT(*) AS BIGINT) AS total_visits,
  CAST(COUNT(DISTINCT in_date) + MAX(CASE WHEN in_date IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS semester_visits,
  CASE WHEN COUNT(*) FILTER (WHERE semester_week IS NULL) > 0 OR MAX(semester_week) = 0 THEN NULL
       ELSE CAST(COUNT(DISTINCT in_date) + MAX(CASE WHEN in_date IS NULL THEN 1 ELSE 0 END) AS DOUBLE)
            / MAX(semester_week) END AS avg_weekly_visits
FROM v GROUP BY sid
"""

COURSE_LOAD_FEATURES_SQL = f"""
WITH v AS (SELECT regexp_replace(student_id, '^\\s+|\\s+$', '', 'g') AS sid, semester, course_number,
                  course_code_by_thousands AS code FROM {_V})
SELECT sid AS student_id, semester,
  CAST(COUNT(DISTINCT course_number) + MAX(CASE WHEN course_number IS NULL THEN 1 ELSE 0 END) AS BIGINT)
    AS unique_courses,
  CAST(COUNT(DISTINCT code) + MAX(CASE WHEN code IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS course_level_mix,
  AVG(CASE WHEN code > 3000 AND code <= 4000 THEN 1.0 ELSE 0.0 END) AS advanced_course_ratio
FROM v GROUP BY sid, semester
"""
