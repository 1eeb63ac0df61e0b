"""Linear recurrent state h_t = clamp(a_t·h_(t−1) + b_t) along ordered keys, in nested blocks.

A per-visitor ordered scan would put a visitor's whole history in one task, and one visitor may hold
a large share of all rows.  Instead the rows of a block (for example one visitor's minute) are folded
into a single map ``x ↦ clamp(A·x + B, L, H)``.  For coefficients a ≥ 0 such maps are closed under
composition, so the fold is exact even with clamping.  Maps of minutes are folded into maps of days
in the same way.  Starting states then pass down again: from days to minutes to rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLAMP = 1e6
FREE = 1e308  # bound of a map that clamps nothing
MAP = ("A", "B", "L", "H")


def _applied(step: Column, state: Column) -> Column:
    return F.least(F.greatest(step["A"] * state + step["B"], step["L"]), step["H"])


def _folded(steps: str) -> Column:
    """One map that does what all maps of the array do in turn."""
    identity = F.struct(*[F.lit(v).alias(n) for n, v in zip(MAP, (1.0, 0.0, -FREE, FREE))])
    return F.aggregate(steps, identity, lambda done, step: F.struct(
        (step["A"] * done["A"]).alias("A"), (step["A"] * done["B"] + step["B"]).alias("B"),
        _applied(step, done["L"]).alias("L"), _applied(step, done["H"]).alias("H")))


def _states(steps: str, start: str) -> Column:
    """The state before the first map of the array, then after each one."""
    return F.aggregate(steps, F.array(F.col(start)), lambda states, step: F.concat(
        states, F.array(_applied(step, F.element_at(states, -1)))))


def blocked_linear_scan(df: DataFrame, keys: Sequence[str], blocks: Sequence[str], order: Sequence[str],
                        a: str, b: str, row_id: str, h0: float = 0.0, clamp: float = CLAMP) -> DataFrame:
    """One row per input row: ``row_id`` and ``state``.

    ``blocks`` names nested, order-preserving blocks of a key's rows, coarse ones first (day, minute);
    no task holds more than one innermost block, or the list of blocks inside one outer block.
    ``order`` sorts rows inside a block (its columns must make the order total).  Coefficients ``a``
    must be ≥ 0; null or NaN ``b`` counts as 0.  The state before the first row of each key is ``h0``.
    """
    groups = [[*keys, *blocks[:depth]] for depth in range(len(blocks) + 1)]
    value = F.coalesce(F.when(~F.isnan(b), F.col(b)), F.lit(0.0)).cast("double")
    step = F.struct(*[F.col(o).alias(f"o{i}") for i, o in enumerate(order)], F.col(a).cast("double").alias("A"),
                    value.alias("B"), F.lit(-float(clamp)).alias("L"), F.lit(float(clamp)).alias("H"),
                    F.col(row_id).alias("id"))
    levels = [df.groupBy(*groups[-1]).agg(F.array_sort(F.collect_list(step)).alias("steps"))]
    for group, inner in zip(groups[-2::-1], blocks[::-1]):
        maps = levels[0].select(*group, inner, _folded("steps").alias("_map"))
        step = F.struct(F.col(inner).alias("id"), *[F.col(f"_map.{n}").alias(n) for n in MAP])
        levels.insert(0, maps.groupBy(*group).agg(F.array_sort(F.collect_list(step)).alias("steps")))
    held = levels[0].withColumn("start", F.lit(float(h0)))
    for depth, inner in enumerate(blocks):
        starts = held.select(*groups[depth], F.explode(F.arrays_zip(
            F.col("steps.id").alias("id"), F.slice(_states("steps", "start"), F.lit(1), F.size("steps")).alias("start"))).alias("s"))
        starts = starts.select(*groups[depth], F.col("s.id").alias(inner), F.col("s.start").alias("start"))
        held = levels[depth + 1].join(starts, groups[depth + 1])
    ends = F.slice(_states("steps", "start"), F.lit(2), F.size("steps"))
    return held.select(F.explode(F.arrays_zip(F.col("steps.id").alias("id"), ends.alias("state"))).alias("s")).select(
        F.col("s.id").alias(row_id), F.col("s.state").alias("state"))
