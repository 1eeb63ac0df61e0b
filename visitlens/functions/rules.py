"""Ordered, first-match labelling rules as data, compiled to ``CASE WHEN`` chains.

A rule list is a sequence of ``(test, label)`` pairs tried in order; the
default label applies when no test matches (including null input, unless a
rule handles null first).  Tests are built-in predicates, so a whole rule list
becomes one Spark expression inside generated code.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Rule = tuple[Callable[[Column], Column], str]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_match(c, rules: Sequence[Rule], default: str | None) -> Column:
    """Label of the first rule whose test holds; ``default`` otherwise (None keeps null)."""
    c = _col(c)
    expr = None
    for test, label in rules:
        cond = F.coalesce(test(c), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def at_most(bound):
    return lambda c: c <= F.lit(bound)


def below(bound):
    return lambda c: c < F.lit(bound)


def at_least(bound):
    return lambda c: c >= F.lit(bound)


def one_of(*values):
    return lambda c: c.isin(*values)


def matches(pattern: str, ignore_case: bool = True):
    """Unanchored regular-expression search (Java syntax; lookarounds allowed)."""
    flagged = f"(?i){pattern}" if ignore_case else pattern
    return lambda c: c.rlike(flagged)


def is_null():
    return lambda c: c.isNull()


def not_nan(c) -> Column:
    """Null for NaN, so NaN never satisfies a numeric bound (``NaN >= 3.5`` is true in Spark)."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


# --- Time of day of the check-in hour (null hour: Late Night). -----------------
TIME_OF_DAY = [(below(6), "Late Night"), (below(12), "Morning"), (below(17), "Afternoon"),
               (below(22), "Evening")]
TIME_OF_DAY_DEFAULT = "Late Night"

# --- Course level by thousands code (null: Graduate). -----------------------
COURSE_LEVEL = [(at_most(100), "Special"), (at_most(3000), "Lower Classmen"),
                (at_most(4000), "Upper Classmen")]
COURSE_LEVEL_DEFAULT = "Graduate"

# --- Cumulative GPA (null and NaN: Needs Improvement). -----------------------
GPA = [(at_least(3.5), "Excellent"), (at_least(3), "Good"), (at_least(2), "Satisfactory")]
GPA_DEFAULT = "Needs Improvement"

# --- Term credit hours (null: Overload). -------------------------------------
CREDIT_LOAD = [(at_most(6), "Part Time"), (at_most(12), "Half Time"), (at_most(18), "Full Time")]
CREDIT_LOAD_DEFAULT = "Overload"

# --- Class standing from total earned credits (null: Extended). -------------
STANDING_BY_CREDITS = [(below(30), "Freshman"), (below(60), "Sophomore"), (below(90), "Junior"),
                       (at_most(120), "Senior")]
STANDING_BY_CREDITS_DEFAULT = "Extended"

# --- Session length in minutes (null stays null). ---------------------------
SESSION_LENGTH = [(at_most(30), "Short"), (at_most(90), "Medium"), (at_most(180), "Long"),
                  (lambda c: c > F.lit(180), "Extended")]

# --- Term weeks by usual traffic. --------------------------------------------
HIGH_VOLUME_WEEKS = [4, 5, 6, 7, 8, 10, 11, 12, 13, 15, 16]
LOW_VOLUME_WEEKS = [1, 2, 3, 9, 14, 17]
WEEK_VOLUME = [(one_of(*HIGH_VOLUME_WEEKS), "High Volume"), (one_of(*LOW_VOLUME_WEEKS), "Low Volume")]
WEEK_VOLUME_DEFAULT = "Other"

# --- Self-reported standing renamed to year names (exact match; others pass). ---
STANDING_YEAR_NAMES = {"Freshman": "First Year", "Sophomore": "Second Year",
                       "Junior": "Third Year", "Senior": "Fourth Year"}

# --- Group size at one check-in instant. -------------------------------------
GROUP_SIZE = [(lambda c: c == F.lit(1), "Individual"), (at_most(3), "Small Group"),
              (at_most(6), "Medium Group")]
GROUP_SIZE_DEFAULT = "Large Group"

# --- Subject codes as the visit export writes them, in twelve groups. ---------
COURSE_TYPE_GROUPS = {
    "Mathematical Sciences": ["MATH", "Math", "STAT"],
    "Computing": ["CS", "IT"],
    "Physical Sciences": ["CHEM", "GEOL", "PHYS"],
    "Life Sciences": ["BIOL"],
    "Care": ["NURS"],
    "Technology": ["ENGT"],
    "Commerce": ["ACCT", "ECON", "FIN", "MKT"],
    "People and Politics": ["POLS", "PSYC", "SOC"],
    "Foreign Languages": ["FREN", "SPAN"],
    "Letters": ["ENG", "HIST", "JOUR", "PHIL"],
    "Fine Arts": ["ART", "MUS"],
    "Pedagogy": ["EDHD"],
}
COURSE_TYPE = [(lambda c: c.isNull() | (c == F.lit("No Response")), "No Response")] + [
    (one_of(*codes), group) for group, codes in COURSE_TYPE_GROUPS.items()]
COURSE_TYPE_DEFAULT = "Other"

# --- Course names: the subject if the name tells it, else the format, else the level.
COURSE_NAME = [
    (matches("programming|data structures|networking"), "Computing"),
    (matches("calculus|algebra|statistic"), "Mathematics"),
    (matches("accounting|finance|marketing|economics"), "Commerce"),
    (matches("biology|ecology"), "Life Sciences"),
    (matches("chemistry|geology|mechanics"), "Physical Sciences"),
    (matches("nursing"), "Care"),
    (matches("psychology|sociology|government|human development"), "People and Politics"),
    (matches("history"), "History"),
    (matches("spanish|french|français"), "Foreign Languages"),
    (matches("composition|writing"), "Writing"),
    (matches("drawing|music"), "Fine Arts"),
    (matches("research methods"), "Research Methods"),
    (matches(r"\blab\b"), "Lab Format"),
    (matches("seminar|workshop|recitation"), "Group Format"),
    (matches("independent study|honors"), "Individual Format"),
    (matches("advanced|capstone|topics"), "Upper Level"),
    (matches("intro|principles|intermediate"), "Lower Level"),
]
COURSE_NAME_DEFAULT = "Other"

# --- Majors: the first field named anywhere in the text; then the unknown values.
MAJOR_UNKNOWN_VALUES = ["No Response", "", "Guest", "Non-Degree"]
MAJOR = [
    (matches("nursing"), "Care"),
    (matches("engineering"), "Technology"),
    (matches("computer"), "Computing"),
    (matches("mathematics|statistics"), "Mathematical Sciences"),
    (matches("chemistry|physics"), "Physical Sciences"),
    (matches("biology"), "Life Sciences"),
    (matches("accounting|finance|marketing"), "Commerce"),
    (matches("economics"), "Economics"),
    (matches("education"), "Pedagogy"),
    (matches("psychology"), "Psychology"),
    (matches("political|sociology"), "Politics and Society"),
    (matches("history"), "History"),
    (matches("english|journalism"), "Language and Media"),
    (matches(r"\bart\b|music"), "Fine Arts"),
    (lambda c: c.isNull() | c.isin(*MAJOR_UNKNOWN_VALUES), "Unknown/Non-Degree"),
]
MAJOR_DEFAULT = "Other"

# --- Minor removal patterns for the multiple-majors flag (any case). ---------
MINOR_AFTER_COMMA = "(?i),[^,]+-MIN(:[^,]*)?"
MINOR_BEFORE_COMMA = "(?i)[^,]+-MIN(:[^,]*)?,"


def has_multiple_majors(major) -> Column:
    """A comma remains after removing ``,X-MIN`` then ``X-MIN,`` items; null counts as empty."""
    text = F.coalesce(_col(major), F.lit(""))
    cleaned = F.regexp_replace(F.regexp_replace(text, MINOR_AFTER_COMMA, ""), MINOR_BEFORE_COMMA, "")
    return cleaned.contains(",")


def has_minor(major) -> Column:
    """The raw text contains ``-MIN`` exactly (upper case); null is false."""
    return F.coalesce(_col(major).contains("-MIN"), F.lit(False))


def recode(c, mapping: dict[str, str]) -> Column:
    """Exact lookup; values without an entry (and null) pass through."""
    c = _col(c)
    expr = None
    for k, v in mapping.items():
        expr = F.when(c == F.lit(k), F.lit(v)) if expr is None else expr.when(c == F.lit(k), F.lit(v))
    return expr.otherwise(c) if expr is not None else c
