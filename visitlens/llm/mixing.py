"""Mixing sources to target weights by Poisson replication.

Each source has a mean repetition rate, its target share over its actual share.  A uniform number
hashed from the document's id is looked up in the cumulative Poisson distribution with that mean;
the document appears as often as the result says, and all copies are shuffled globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.columns import uniform
from visitlens.llm.tables import read, staged

BROADCAST_SOURCES = 100_000


def poisson_steps(rate: Column) -> Column:
    """Cumulative probabilities of 0, 1, 2, ... up to twelve deviations above the mean."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.array(F.exp(-rate)).alias("steps"))

    def add(state: Column, k: Column) -> Column:
        log_p = state["log_p"] + F.log(rate) - F.log(k.cast("double"))
        return F.struct(log_p.alias("log_p"), F.concat(state["steps"], F.array(
            F.element_at(state["steps"], -1) + F.exp(log_p))).alias("steps"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(1), last), start, add, lambda s: s["steps"])).otherwise(
        F.array(F.lit(1.0)))


def source_rates(docs: DataFrame, weights: DataFrame | None = None, source_col: str = "source",
                 temperature: float = 0.5) -> DataFrame:
    """``source`` and its mean repetition rate; the expected number of rows stays that of the input.

    ``weights`` holds (source, weight) rows, one per source; a source that it lacks gets weight 0.
    Without it, a source weighs its number of documents to the power ``temperature``, which lifts
    small sources.  Rows with a null source form a source of their own.
    """
    sizes = docs.groupBy(F.col(source_col).alias("source")).agg(F.count("*").alias("n"))
    if weights is None:
        weighed = sizes.withColumn("weight", F.pow("n", F.lit(temperature)))
    else:
        given = weights.select(F.col(weights.columns[0]).alias("of"), F.col(weights.columns[1]).alias("weight"))
        weighed = (sizes.join(given, F.col("source").eqNullSafe(F.col("of")), "left").drop("of")
                   .withColumn("weight", F.coalesce(F.greatest("weight", F.lit(0.0)), F.lit(0.0))))
    weighed = staged(weighed, "source-sizes")
    total = weighed.agg(F.sum("n").alias("n"), F.sum("weight").alias("weight")).first()
    if not total["weight"]:
        return weighed.select("source", F.lit(0.0).alias("rate"))
    return weighed.select("source", (F.col("weight") * (total["n"] / total["weight"]) / F.col("n")).alias("rate"))


def mix(docs: DataFrame, rates: DataFrame, seed: str = "mix", id_col: str = "doc_id",
        source_col: str = "source") -> DataFrame:
    """Repeat every row by its Poisson draw and shuffle all copies over the whole result.

    All columns stay; ``copy`` numbers a document's copies from 1.  The draw depends on the seed and
    the id alone, so repeated rows are drawn alike and a rerun gives the same copies.
    """
    table = rates.select(F.col("source").alias("_of"), poisson_steps(F.col("rate")).alias("_steps"))
    if rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        table = F.broadcast(table)
    drawn = uniform(seed, F.col(id_col).cast("string"))
    times = F.size(F.filter("_steps", lambda step: step <= F.col("_draw")))
    copies = (docs.withColumn("_draw", drawn).join(table, F.col(source_col).eqNullSafe(F.col("_of")))
              .withColumn("copy", F.explode(F.when(times > 0, F.sequence(F.lit(1), times)))).drop("_of", "_steps", "_draw"))
    place = F.xxhash64(F.lit(seed), F.col(id_col).cast("string"), "copy")
    return (copies.withColumn("_place", place).repartition("_place").sortWithinPartitions("_place").drop("_place"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, their sources rebalanced towards equal shares, in a global random order."""
    docs = read(spark, data_dir, "documents")
    return mix(docs, source_rates(docs))
