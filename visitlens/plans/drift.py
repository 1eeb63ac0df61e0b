"""How far the scoring export has moved from the labelled visits, column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from visitlens.functions.parse import parse_date, parse_seconds
from visitlens.operators.sweep import blocked_running_sum
from visitlens.operators.visits import distinct_visits
from visitlens.plans.common import date_sql, seconds_sql
from visitlens.session import checkpoint_table
from visitlens.sources.tables import SCORING_SCHEMA, VISITS_SCHEMA, read_table

COMPARED = [f for f in SCORING_SCHEMA.fields if f.name != "visit_id" and f.name in VISITS_SCHEMA.names]
PARSED = {"check_in_date": lambda c: F.unix_date(parse_date(c)), "check_in_time": parse_seconds}


def value_counts(train: DataFrame, score: DataFrame, fields: list[T.StructField]) -> DataFrame:
    """One row per column and value, missing ones included: ``text`` or ``number``, and its rows in ``train`` and ``score``."""
    def value(field: T.StructField) -> Column:
        text = isinstance(field.dataType, T.StringType) and field.name not in PARSED
        number = PARSED.get(field.name, F.col)(field.name).cast("double")
        return F.struct(F.lit(field.name).alias("column_name"), F.lit(text).alias("is_text"), (F.col(field.name) if text else F.lit(None).cast("string")).alias("text"),
                        (F.lit(None).cast("double") if text else F.when(~F.isnan(number), number)).alias("number"))

    names = [f.name for f in fields]
    both = train.select(*names, F.lit(1).alias("_train")).unionByName(score.select(*names, F.lit(0).alias("_train")))
    return both.select("_train", F.inline(F.array(*map(value, fields)))).groupBy("column_name", "is_text", "text", "number").agg(
        F.sum("_train").alias("train"), F.sum(1 - F.col("_train")).alias("score"))


def drift(train: DataFrame, score: DataFrame, fields: list[T.StructField]) -> DataFrame:
    """Per column: shares of missing values, share of scoring values never seen, and the distance of the distributions.

    The distance is half the summed difference of all shares for text, and the largest difference of the
    cumulative shares for numbers.  Only distinct values are sorted, in ranges of column and value.
    """
    counts = value_counts(train, score, fields).orderBy("column_name", "number", "text")
    counts = checkpoint_table(counts.withColumn("_range", F.shiftright(F.monotonically_increasing_id(), 33)))
    present = F.col("text").isNotNull() | F.col("number").isNotNull()
    totals = counts.groupBy("column_name").agg(*[F.sum(F.when(test, F.col(c))).alias(f"{name}_{c}") for c in ("train", "score")
                                                 for name, test in (("all", F.lit(True)), ("known", present))])
    summed = blocked_running_sum(counts.where(present), ["column_name"], F.col("_range"), [F.col("number"), F.col("text")],
                                 {"train_to": F.col("train"), "score_to": F.col("score")})
    share = lambda part, source: F.try_divide(F.col(part).cast("double"), F.col(f"known_{source}"))
    gaps = summed.join(F.broadcast(totals), "column_name").groupBy("column_name").agg(  # one row for each column
        F.sum(F.when(F.col("train") == 0, F.col("score")).otherwise(0)).alias("unseen"), F.first("is_text").alias("is_text"),
        (F.sum(F.abs(share("train", "train") - share("score", "score"))) / 2).alias("by_value"),
        F.max(F.abs(share("train_to", "train") - share("score_to", "score"))).alias("by_rank"))
    missing = lambda source: F.try_divide((F.col(f"all_{source}") - F.coalesce(f"known_{source}", F.lit(0))).cast("double"), F.col(f"all_{source}"))
    comparable = (F.col("known_train") > 0) & (F.col("known_score") > 0)
    return totals.join(gaps, "column_name", "left").select(
        "column_name", missing("train").alias("train_missing"), missing("score").alias("score_missing"),
        F.when(F.col("known_score") > 0, F.col("unseen") / F.col("known_score")).alias("unseen_share"),
        F.when(comparable, F.when(F.col("is_text"), F.col("by_value")).otherwise(F.col("by_rank"))).alias("distance"))


def scoring_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the scoring export with the labelled visits before scoring it."""
    tables = [distinct_visits(read_table(spark, data_dir, name)) for name in ("visits", "visits_to_score")]
    return drift(*tables, COMPARED)


def _drift_sql(field: T.StructField) -> str:
    name = field.name
    text = isinstance(field.dataType, T.StringType) and name not in PARSED
    value = {"check_in_date": date_sql(name), "check_in_time": seconds_sql(name)}.get(name, name)
    if isinstance(field.dataType, T.DoubleType):
        value = f"CASE WHEN NOT isnan({name}) THEN {name} END"
    distance = "sum(abs(a / ta - b / tb)) / 2" if text else "max(abs(ca / ta - cb / tb))"
    return f"""SELECT '{name}' AS column_name, (SELECT avg((v IS NULL)::INT) FROM a_{name}) AS train_missing,
      (SELECT avg((v IS NULL)::INT) FROM b_{name}) AS score_missing,
      sum(CASE WHEN a = 0 THEN b ELSE 0 END) / nullif(max(tb), 0) AS unseen_share, CASE WHEN max(ta) > 0 AND max(tb) > 0 THEN {distance} END AS distance
    FROM (SELECT *, sum(a) OVER () AS ta, sum(b) OVER () AS tb, sum(a) OVER (ORDER BY v) AS ca, sum(b) OVER (ORDER BY v) AS cb
          FROM (SELECT v, sum(a)::DOUBLE AS a, sum(b)::DOUBLE AS b FROM (SELECT v, 1 AS a, 0 AS b FROM a_{name} UNION ALL SELECT v, 0, 1 FROM b_{name})
                WHERE v IS NOT NULL GROUP BY v))""", value


SCORING_DRIFT_REPORT_SQL = "WITH " + ", ".join(
    f"{side}_{f.name} AS (SELECT {_drift_sql(f)[1]} AS v FROM (SELECT DISTINCT ON (visit_id) * FROM {table}))"
    for f in COMPARED for side, table in (("a", "visits"), ("b", "visits_to_score"))) + " " + " UNION ALL ".join(_drift_sql(f)[0] for f in COMPARED)
