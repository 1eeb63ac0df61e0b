"""Column profiles and distribution summaries.

Whole-table profiles are single aggregates followed by an ``unpivot``, so a
profile of N columns is one scan.  Exact quantiles use Spark's ``percentile``,
whose buffer is a count per distinct value (bounded by the distinct durations,
not by the rows); predictions, which hardly repeat, go through
:func:`visitlens.operators.ranks.exact_quantiles`; ``percentile_approx`` serves
groups of any number and size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.operators.ranks import exact_quantiles


def _is_float(dtype) -> bool:
    return isinstance(dtype, (T.DoubleType, T.FloatType))


def missing_counts(df: DataFrame) -> DataFrame:
    """One row per column with at least one missing value: column_name, missing_count.

    Null is missing, and so is NaN in floating columns; empty text is not.
    """
    aggs = []
    for f in df.schema.fields:
        miss = F.col(f.name).isNull()
        if _is_float(f.dataType):
            miss = miss | F.isnan(f.name)
        aggs.append(F.count_if(miss).cast("long").alias(f.name))
    wide = df.agg(*aggs)
    long = wide.unpivot([], [f.name for f in df.schema.fields], "column_name", "missing_count")
    return long.filter(F.col("missing_count") > 0)


def distinct_counts(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """column_name, distinct_count with null as one value (and NaN as one value)."""
    columns = list(columns or df.columns)
    wide = df.agg(*[F.count_distinct(F.struct(F.col(c))).cast("long").alias(c) for c in columns])
    return wide.unpivot([], columns, "column_name", "distinct_count")


def low_cardinality(df: DataFrame, max_distinct: int = 10, always: Sequence[str] = (),
                    screen_factor: float = 4.0) -> DataFrame:
    """Columns with at most ``max_distinct`` values (null counted), plus ``always``.

    A first pass of HyperLogLog sketches screens out columns that are clearly
    wide, so the exact distinct counts (one shuffle each) run only for the few
    candidates; a candidate is any column whose estimate is below
    ``screen_factor × max_distinct``, far outside the sketch's error.
    """
    est = df.agg(*[F.approx_count_distinct(F.struct(F.col(c))).alias(c) for c in df.columns]).first()
    candidates = [c for c in df.columns if est[c] <= screen_factor * max_distinct or c in always]
    if not candidates:
        return df.sparkSession.createDataFrame([], "column_name string, distinct_count bigint")
    exact = distinct_counts(df, candidates)
    return exact.filter((F.col("distinct_count") <= max_distinct) | F.col("column_name").isin(*always)) \
        if always else exact.filter(F.col("distinct_count") <= max_distinct)


def five_numbers(x: Column, prefix: str = "") -> list[Column]:
    """n, min, q1, median, mean, q3, max; quantiles interpolate at 1 + p(n − 1)."""
    q = F.percentile(x, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return [F.count(x).alias(f"{prefix}n"), F.min(x).cast("double").alias(f"{prefix}min"),
            q.alias("_q"), F.avg(x).alias(f"{prefix}mean"), F.max(x).cast("double").alias(f"{prefix}max")]


def group_summary(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Per group (null is a group): n, min, q1, median, mean, q3, max of ``value``."""
    s = df.groupBy(*by).agg(*five_numbers(F.col(value)))
    return s.select(*by, F.col("n").cast("long").alias("n"), "min", F.col("_q")[0].alias("q1"),
                    F.col("_q")[1].alias("median"), "mean", F.col("_q")[2].alias("q3"), "max")


def approx_quantiles(df: DataFrame, value: str, by: Sequence[str], probs=(0.25, 0.5, 0.75),
                     accuracy: int = 10000) -> DataFrame:
    """Per group and p: an observed value whose rank is within n/accuracy of p·n, and the exact n."""
    s = df.groupBy(*by).agg(F.percentile_approx(value, list(probs), accuracy).alias("_q"),
                            F.count(value).alias("n"))
    exploded = s.select(*by, "n", F.posexplode("_q").alias("_i", "value"))
    p = F.element_at(F.array(*[F.lit(float(v)) for v in probs]), F.col("_i") + 1)
    return exploded.select(*by, p.alias("p"), F.col("value").cast("double").alias("value"),
                           F.col("n").cast("long").alias("n"))


def attach_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row aggregate to every row.

    An equi-join on a constant key with the one-row side broadcast: its size is
    one row by construction, so the broadcast cannot grow with the data.
    """
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one")\
        .drop("_one")


def length_fences(df: DataFrame, value: str, label: str = "length_class", true_iqr: bool = False) -> DataFrame:
    """Short/Medium/Long/Extended by fences Q3, Q3+3s, Q3+7s with s = Q3 − median
    (or Q3 − Q1 with ``true_iqr``)."""
    stats = df.agg(F.percentile(value, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("_q"))\
        .select(F.col("_q")[2].alias("_q3"),
                (F.col("_q")[2] - (F.col("_q")[0] if true_iqr else F.col("_q")[1])).alias("_s"))
    x = F.col(value)
    labelled = attach_scalars(df, stats).withColumn(
        label, F.when(x <= F.col("_q3"), "Short").when(x <= F.col("_q3") + 3 * F.col("_s"), "Medium")
        .when(x <= F.col("_q3") + 7 * F.col("_s"), "Long").otherwise("Extended"))
    return labelled.drop("_q3", "_s")


def density_bins(df: DataFrame, value: str, bins: int = 30) -> DataFrame:
    """``bins`` equal bins centred from min to max; density = count / (n·width).

    Width w = (max − min)/(bins − 1); bin k is centred at min + k·w and covers
    (centre − w/2, centre + w/2], the first also closed on the left.  Empty bins
    are listed.  With w = 0 a single bin holds everything (density null).
    """
    stats = df.agg(F.min(value).alias("_lo"), F.max(value).alias("_hi"), F.count(value).alias("_n"))\
        .withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins - 1)))
    x = F.col(value)
    b = F.when(F.col("_w") == 0, F.lit(0)).otherwise(
        F.greatest(F.lit(0), F.least(F.lit(bins - 1),
                                     F.ceil((x - F.col("_lo")) / F.col("_w") - F.lit(0.5)).cast("int"))))
    counts = attach_scalars(df.filter(x.isNotNull()), stats).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    grid = stats.select("_lo", "_w", "_n", F.explode(F.when(F.col("_w") == 0, F.array(F.lit(0)))
                                                   .otherwise(F.sequence(F.lit(0), F.lit(bins - 1)))).alias("bin"))
    out = grid.join(counts, "bin", "left")
    return out.select(F.col("bin").cast("int").alias("bin"),
                      (F.col("_lo") + F.col("bin") * F.col("_w")).alias("center"),
                      F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      F.try_divide(F.coalesce("count", F.lit(0)).cast("double"), F.col("_n") * F.col("_w")).alias("density"))


def shared_histogram(df: DataFrame, value: str, source: str, max_distinct_for_unit: int = 30,
                     min_width: float = 0.1) -> DataFrame:
    """Counts per source and bin on bins shared by all sources.

    Width from the pooled sample of m values: 2·(Q3 − Q1)/m^(1/3) when it has
    more than 30 distinct values (1 when that is below 0.1), else 1.  Value x
    falls in bin b = ceil(x/w − 0.5), centred at b·w.
    """
    n, distinct = df.agg(F.count(value), F.approx_count_distinct(value)).first()
    if distinct <= 2 * max_distinct_for_unit:  # near the limit the estimate doesn't decide
        distinct = df.agg(F.count_distinct(value)).first()[0]
    width = 1.0
    if distinct > max_distinct_for_unit:
        q1, q3 = exact_quantiles(df, value, [0.25, 0.75])
        width = 2.0 * (q3 - q1) / n ** (1.0 / 3.0)
    w = F.lit(width if width >= min_width else 1.0)
    x = F.col(value)
    binned = df.filter(x.isNotNull()).groupBy(source, F.ceil(x / w - F.lit(0.5)).alias("_b"))
    return binned.agg(F.count(F.lit(1)).alias("count"))\
        .select(source, (F.col("_b") * w).alias("bin_center"), F.col("count").cast("long"))
