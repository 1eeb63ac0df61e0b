"""Occupancy from overlapping visit intervals.

``occupancy_at_checkin`` counts, for every visit, the people present at its
check-in: visits of the same day that arrived up to it in (check-in second,
visit id) order, minus those of them that had already left.  Instead of the
quadratic prefix scan per day it sweeps ±1 events: each visit emits an arrival
and, when its check-out is known, a departure; a running sum over the events,
ordered by time, tie and delta, read off at the arrivals, is the occupancy.

Event order within a day:

=================  ===========  ===========  =====
event              time         tie          delta
=================  ===========  ===========  =====
arrival            check-in     visit_id     +1
departure, out>in  check-out    null (first) −1
departure, out≤in  check-in     visit_id     −1
=================  ===========  ===========  =====

A departure at or before a later arrival's time sorts before it; a zero-length
visit leaves just before its own arrival, so it never counts itself.  The sweep
is blocked by minute (see :mod:`visitlens.operators.sweep`), so a busy day is
spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.operators.sweep import blocked_running_sum

# Minute blocks: a task holds at most one minute of one day's events, and the
# per-day offset window at most 1,440 rows.
BLOCK_SECONDS = 60


def occupancy_sweep(visits: DataFrame, day: str = "in_date", start: str = "in_sec", end: str = "out_sec",
                    key: str = "visit_id", extra_keys: Sequence[str] = (),
                    block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Per visit: ``arrivals``, ``departures`` and ``occupancy`` at its check-in.

    ``visits`` needs one row per ``key`` with non-null ``day`` and ``start``;
    ``end`` may be null (never leaves) or earlier than ``start`` (leaves at
    check-in).  ``extra_keys`` (for example a site) partition the sweep further.
    Returns ``key``, the partition columns, ``arrivals``, ``departures``, ``occupancy``.
    """
    parts = [day, *extra_keys]
    base = visits.select(*parts, key, F.col(start).cast("long").alias("_in"), F.col(end).cast("long").alias("_out"))
    # All events of a visit come from one pass: an arrival, and a departure at the
    # check-out (or just before the arrival when the check-out is not later).
    arrival = F.struct(F.col(key).alias("_k"), F.col("_in").alias("_time"), F.col(key).alias("_tie"),
                       F.lit(1).alias("_delta"))
    leaves_later = F.col("_out") > F.col("_in")
    departure = F.when(F.col("_out").isNotNull(), F.struct(
        F.lit(None).cast("long").alias("_k"),
        F.when(leaves_later, F.col("_out")).otherwise(F.col("_in")).alias("_time"),
        F.when(leaves_later, F.lit(None).cast("long")).otherwise(F.col(key)).alias("_tie"),
        F.lit(-1).alias("_delta")))
    events = base.select(*parts, F.explode(F.array(arrival, departure)).alias("_e"))\
        .filter(F.col("_e").isNotNull())\
        .select(*parts, F.col("_e._k").alias(key), "_e._time", "_e._tie", "_e._delta")
    summed = blocked_running_sum(
        events, keys=parts, block=F.floor(F.col("_time") / F.lit(block_seconds)),
        order=[F.col("_time"), F.col("_tie").asc_nulls_first(), F.col("_delta")],
        values={"arrivals": F.when(F.col("_delta") > 0, 1).otherwise(0).cast("long"),
                "departures": F.when(F.col("_delta") < 0, 1).otherwise(0).cast("long")})
    return summed.filter(F.col("_delta") > 0).select(
        key, *parts, "arrivals", "departures", (F.col("arrivals") - F.col("departures")).alias("occupancy"))


def occupancy_timeline(visits: DataFrame, day: str = "in_date", start: str = "in_sec",
                       end: str = "out_sec", minutes_per_day: int = 1440) -> DataFrame:
    """People present in every whole minute of each day, empty minutes omitted.

    A visit is present in minute ``m`` when ``start/60 ≤ m < end/60`` (seconds).
    Deltas are pre-aggregated per (day, minute) before any window, so the window
    sees at most ``minutes_per_day + 1`` rows per day, however busy the day is.
    """
    spans = visits.select(day, F.ceil(F.col(start) / F.lit(60.0)).cast("int").alias("_a"),
                          F.ceil(F.col(end) / F.lit(60.0)).cast("int").alias("_b"))\
        .filter(F.col("_b") > F.col("_a"))
    edges = F.array(F.struct(F.col("_a").alias("minute"), F.lit(1).alias("d")),
                    F.struct(F.col("_b").alias("minute"), F.lit(-1).alias("d")))
    deltas = spans.select(day, F.explode(edges).alias("_e")).select(day, "_e.minute", "_e.d")\
        .groupBy(day, "minute").agg(F.sum("d").alias("d"))
    w = Window.partitionBy(day).orderBy("minute")
    runs = deltas.select(day, "minute",
                         F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("present"),
                         F.lead("minute").over(w).alias("_next"))\
        .filter((F.col("present") > 0) & F.col("_next").isNotNull())
    exploded = runs.select(day, F.explode(F.sequence(F.col("minute"), F.col("_next") - 1)).alias("minute"),
                           F.col("present").cast("long").alias("present"))
    return exploded.filter((F.col("minute") >= 0) & (F.col("minute") < minutes_per_day))
