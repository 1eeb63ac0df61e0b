"""Column expressions that parse the raw text of visit exports.

All parsing is built-in Spark expressions (no Python UDFs), so it stays inside
whole-stage code generation.  Anything that does not parse becomes null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted check-in date layouts, tried in order; two-digit years are 20yy.
DATE_FORMATS = ("M/d/yyyy", "M/d/yy", "yyyy-MM-dd")

_TIME_RE = r"^([01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(c, formats=DATE_FORMATS) -> Column:
    """Text date → DateType; strict per layout, so ``13/45/2019`` or ``2/30/2019`` is null.

    Each layout is matched by shape first so that ``M/d/yyyy`` never reads a
    two-digit year.
    """
    c = _col(c)
    month, day, year = (F.substring_index(F.substring_index(c, "/", n), "/", -1) for n in (1, 2, 3))
    # Text in the layout of dates is cast, which costs a small part of what a date formatter does.
    known = {
        "M/d/yyyy": (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z", F.concat_ws("-", year, month, day)),
        "M/d/yy": (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}\z", F.concat_ws("-", F.concat(F.lit("20"), year), month, day)),
        "yyyy-MM-dd": (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z", c),
    }
    parsed = [F.when(c.rlike(known[f][0]), known[f][1].try_cast("date")) if f in known
              else F.try_to_date(c, f) for f in formats]
    return F.coalesce(*parsed)


def parse_seconds(c) -> Column:
    """``H:MM:SS`` or ``HH:MM:SS`` → seconds since midnight (int); other text is null."""
    c = _col(c)
    h, m, s = F.substring_index(c, ":", 1), F.substring(c, -5, 2), F.substring(c, -2, 2)
    return F.when(c.rlike(_TIME_RE), h.try_cast("int") * 3600 + m.try_cast("int") * 60 + s.try_cast("int"))


def nan_to_null(c) -> Column:
    """Floating NaN → null, so aggregates and comparisons treat it as missing."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def trimmed(c) -> Column:
    """Surrounding white space (spaces, tabs, line breaks) removed; case and inner text kept."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def duration_minutes(in_sec, out_sec) -> Column:
    """(check-out − check-in seconds)/60 as double; null when either side is null."""
    return ((_col(out_sec) - _col(in_sec)) / F.lit(60.0)).cast("double")
