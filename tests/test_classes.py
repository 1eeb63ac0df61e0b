"""Labels of the course and major classes: rule order, null and unknown values."""

from __future__ import annotations

import pytest

from visitlens.functions import rules as R

CASES = {
    "course_name": (R.COURSE_NAME, R.COURSE_NAME_DEFAULT, {
        "  precalculus  ": "Mathematics", "DATA STRUCTURES lab": "Computing", "Advanced Marketing Honors II": "Commerce",
        "Français intermédiaire — conversation": "Foreign Languages", "Chess Lab": "Lab Format", "Topics in Chess Seminar": "Group Format",
        "Advanced Chess": "Upper Level", "Intro to Chess": "Lower Level", "No Response": "Other", None: "Other"}),
    "major": (R.MAJOR, R.MAJOR_DEFAULT, {
        "Art, Nursing": "Care", "Economics,Art": "Economics", "Accounting, Economics-MIN": "Commerce", "Political Science": "Politics and Society",
        "Art": "Fine Arts", "Guest": "Unknown/Non-Degree", "": "Unknown/Non-Degree", None: "Unknown/Non-Degree", "Chess": "Other"}),
    "course_type": (R.COURSE_TYPE, R.COURSE_TYPE_DEFAULT, {
        "MATH": "Mathematical Sciences", "Math": "Mathematical Sciences", "JOUR": "Letters", "No Response": "No Response",
        None: "No Response", "XYZ": "Other"}),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_labels(spark, name):
    rules, default, cases = CASES[name]
    df = spark.createDataFrame([(text,) for text in cases], "text string")
    got = {r["text"]: r["label"] for r in df.select("text", R.first_match("text", rules, default).alias("label")).collect()}
    assert got == cases
