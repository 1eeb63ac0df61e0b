"""Physical-plan properties that keep the row work inside the JVM and the scans narrow."""

from __future__ import annotations

import re

import pytest

from visitlens.plans import common as CO
from visitlens.plans import features as FE
from visitlens.plans import occupancy as OC

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")

ROW_QUERIES = [OC.occupancy_at_checkin, OC.occupancy_by_weekday_hour, FE.calendar_features, FE.course_name_category,
               FE.major_category, FE.group_checkins, FE.visitor_features, FE.course_load_features,
               ]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", ROW_QUERIES, ids=[q.__name__ for q in ROW_QUERIES])
def test_no_python_in_row_plans(spark, small_dir, query):
    plan = _plan(query(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_occupancy_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(OC.occupancy_at_checkin(spark, small_dir))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert schemas
    for s in schemas:
        cols = {c.split(":")[0] for c in s.split(",")}
        assert cols <= {"visit_id", "check_in_date", "check_in_time", "check_out_time"}, cols


def test_occupancy_reads_visits_at_most_twice(spark, small_dir):
    plan = _plan(OC.occupancy_at_checkin(spark, small_dir))
    assert plan.count("FileScan parquet") <= 2


def test_text_of_dates_and_times_is_matched_once(spark, small_dir):
    """Three date layouts and two times: filters and later steps read what was parsed, not the text."""
    visits = CO.duration_visits(spark, small_dir).where("in_date is not null").selectExpr("visit_id", "in_date", "in_sec", "duration")
    assert visits._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") <= 5


def test_course_load_counts_visits_before_it_copies_rows(spark):
    from visitlens.operators.features import course_load_stats
    visits = spark.range(100).selectExpr("'a' AS student_id", "'Fall 2020' AS semester", "nullif(id % 3, 2) AS course_number",
                                         "IF(id < 25, 4000.0D, IF(id < 50, 3000.0D, NULL)) AS course_code_by_thousands")
    load = course_load_stats(visits)
    plan = load._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" in plan.split("Expand", 1)[1]
    assert [tuple(r) for r in load.collect()] == [("a", "Fall 2020", 3, 3, 0.25)]
