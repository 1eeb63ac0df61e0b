"""Calendar, term and astronomical column expressions (built-in Spark only)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Term names and the month each term starts in.
TERM_START_MONTH = {"Spring": 1, "Summer": 6, "Fall": 8, "Winter": 12}

# Mean synodic month (days) and the Julian day of the mean new moon of 2000-01-06.
SYNODIC_MONTH_DAYS = 29.530588853
NEW_MOON_EPOCH_JD = 2451550.1
UNIX_EPOCH_JD = 2440587.5

DAYS_PER_MONTH = 30.44


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def weekday_abbrev(d) -> Column:
    """Mon, Tue, … Sun."""
    return F.date_format(_col(d), "E")


def month_abbrev(d) -> Column:
    """Jan, Feb, … Dec."""
    return F.date_format(_col(d), "MMM")


def is_weekend(d) -> Column:
    """True on Saturday and Sunday; null for a null date."""
    return F.dayofweek(_col(d)).isin(1, 7)


def week_of_month(d) -> Column:
    """ceiling(day of month / 7): 1–5."""
    return F.ceil(F.dayofmonth(_col(d)) / F.lit(7.0)).cast("int")


def hour_of(seconds) -> Column:
    """Hour 0–23 of a seconds-since-midnight column."""
    return F.floor(_col(seconds) / 3600).cast("int")


def minutes_since_midnight(seconds, keep_seconds: bool = False) -> Column:
    """hour·60 + minute (seconds dropped), or seconds/60 with ``keep_seconds``."""
    s = _col(seconds)
    return (s / F.lit(60.0)).cast("double") if keep_seconds else F.floor(s / 60).cast("int")


def term_start(term, months: dict[str, int] = TERM_START_MONTH) -> Column:
    """``Fall 2016`` → 2016-08-01: first word a known term (case matters), last word a year.

    Text is split on single spaces; anything else, including null, is null.
    """
    t = _col(term)
    words = F.split(t, " ")
    first = F.element_at(words, 1)
    last = F.element_at(words, -1)
    year = F.when(last.rlike(r"^[0-9]{4}$"), last.try_cast("int"))
    month = F.coalesce(*[F.when(first == F.lit(name), F.lit(m)) for name, m in months.items()])
    ok = t.isNotNull() & month.isNotNull() & year.isNotNull() & (F.size(words) >= 2)
    return F.when(ok, F.make_date(year, month, F.lit(1)))


def months_between_terms(start_date, end_date, days_per_month: float = DAYS_PER_MONTH) -> Column:
    """(end − start in days) / 30.44; negative kept; null if either is null."""
    return (F.datediff(_col(end_date), _col(start_date)).cast("double") / F.lit(days_per_month)).cast("double")


def julian_day(d) -> Column:
    """Julian day at 00:00 of a date."""
    return F.unix_date(_col(d)).cast("double") + F.lit(UNIX_EPOCH_JD)


def moon_phase_radians(d, period: float = SYNODIC_MONTH_DAYS, epoch_jd: float = NEW_MOON_EPOCH_JD) -> Column:
    """2π × fractional part (in [0, 1)) of (JD − epoch) / period."""
    cycles = (julian_day(d) - F.lit(epoch_jd)) / F.lit(period)
    frac = cycles - F.floor(cycles)
    return (F.lit(2 * math.pi) * frac).cast("double")
