"""Ordered running sums that stay parallel when one partition key is hot.

A running sum per day (``partitionBy(day).orderBy(t)``) puts a whole day in one
task.  ``blocked_running_sum`` cuts each key into blocks that are a prefix of the
sort order (for example the hour of the event time), sums every block in a
small aggregate, turns those totals into per-block offsets with a window over
the block table, and adds the offsets to a running sum computed inside each
block.  The result equals the unblocked running sum exactly, but no task holds
more than one block.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def blocked_running_sum(df: DataFrame, keys: Sequence[str], block: Column, order: Sequence[Column],
                        values: dict[str, Column]) -> DataFrame:
    """Add, for each name in ``values``, the running sum of that column over ``keys``.

    ``block`` must be non-decreasing along ``order`` within each key (it is a
    coarsening of the leading order column), and ``order`` must be a total
    order inside each key for the sum to be deterministic.  Sums run over a
    ``ROWS`` frame up to the current row.
    """
    keys = list(keys)
    staged = df.withColumn("_blk", block)
    for name, expr in values.items():
        staged = staged.withColumn(f"_v_{name}", expr)
    names = list(values)

    totals = staged.groupBy(*keys, "_blk").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in names])
    before = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*keys, "_blk", *[
        F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_o_{n}") for n in names])

    inside = Window.partitionBy(*keys, "_blk").orderBy(*order)\
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    joined = staged.join(offsets, on=[*keys, "_blk"], how="inner")
    out = joined.select("*", *[
        (F.col(f"_o_{n}") + F.sum(f"_v_{n}").over(inside)).alias(n) for n in names])
    return out.drop("_blk", *[f"_v_{n}" for n in names], *[f"_o_{n}" for n in names])


def dense_position(df: DataFrame, block: Column, order: Sequence[Column], name: str = "t") -> DataFrame:
    """Number rows 1…n in the global ``order`` without a single-task global sort.

    ``block`` must be non-decreasing along ``order`` (for example the date, or
    date and hour).  Rows are counted per block; offsets come from a window over
    the small block table; ``row_number`` within each block adds the rest.
    """
    staged = df.withColumn("_blk", block)
    counts = staged.groupBy("_blk").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_blk", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_blk").orderBy(*order)
    return staged.join(offsets, "_blk").withColumn(
        name, (F.col("_off") + F.row_number().over(inside)).cast("long")).drop("_blk", "_off")
