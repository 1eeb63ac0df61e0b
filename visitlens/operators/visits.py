"""Visit-table preparation shared by every visit query.

``distinct_visits`` removes exact repeats (a repeated visit_id is a copy of the
same row), ``parse_visits`` adds typed date, seconds and a recomputed duration,
and ``labelled_visits`` keeps visits whose duration can be recomputed and is not
negative.  At scale the de-duplication is one hash aggregate on visit_id with a
map-side partial step, so repeats collapse before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitlens.functions.parse import duration_minutes, parse_date, parse_seconds

KEY = "visit_id"


def distinct_visits(visits: DataFrame, key: str = KEY) -> DataFrame:
    """One row per ``key``; repeated rows are identical copies, so any survivor is right."""
    return visits.dropDuplicates([key])


def parse_visits(visits: DataFrame, date_col: str = "check_in_date", in_col: str = "check_in_time",
                 out_col: str | None = "check_out_time") -> DataFrame:
    """Add ``in_date`` (date), ``in_sec``/``out_sec`` (int seconds) and ``duration`` (minutes).

    ``duration`` is recomputed from the parsed times and ignores any exported
    value; it is null when either time is missing and negative past midnight.
    Without a check-out column (scoring exports) ``out_sec`` and ``duration`` are null.
    """
    df = visits.withColumn("in_date", parse_date(date_col)).withColumn("in_sec", parse_seconds(in_col))
    if out_col is not None and out_col in visits.columns:
        df = df.withColumn("out_sec", parse_seconds(out_col))
    else:
        df = df.withColumn("out_sec", F.lit(None).cast("int"))
    return df.withColumn("duration", duration_minutes("in_sec", "out_sec"))


def with_check_in(df: DataFrame) -> DataFrame:
    """Keep visits whose check-in date and time both parse."""
    return df.filter(F.col("in_date").isNotNull() & F.col("in_sec").isNotNull())


def keep_recomputable(df: DataFrame) -> DataFrame:
    """Keep visits with a recomputed duration that is present and not negative (zero kept)."""
    return df.filter(F.col("duration").isNotNull() & (F.col("duration") >= 0))


def clean_visits(visits: DataFrame) -> DataFrame:
    """Distinct, parsed visits (all rows kept, parse failures as nulls).

    Parsing comes first: repeats are copies, and grouping them keeps what was parsed.  After it, every
    filter and every step that reads a date or time would parse the text of its rows again.
    """
    return distinct_visits(parse_visits(visits))


def labelled_visits(visits: DataFrame) -> DataFrame:
    """Distinct parsed visits with a recomputable, non-negative duration."""
    return keep_recomputable(clean_visits(visits))
