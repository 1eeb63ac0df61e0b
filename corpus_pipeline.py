"""Cleaning of a document corpus in five stages, each written as Parquet before the next one reads it.

A stage takes the session, the documents that the stage before it kept, and the folder of the other
tables, and returns a DataFrame.  All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import mixing, near_dedup, piece_encoding, pieces, quality, secrets
from visitlens.llm.tables import read, shared_path, small_or_shuffled

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def with_row(docs: DataFrame, *columns: str) -> DataFrame:
    """Only these columns, and the whole rows as ``row``: no other column can clash with what a stage adds."""
    return docs.select(F.struct("*").alias("row"), *columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, null and empty texts among them; repeated rows share their fate."""
    ratios = quality.log_ratios(docs, quality.trusted_documents(spark, data_dir))
    return quality.judge(with_row(docs, "text"), ratios).where("kept").select("row.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate component, linked from a similarity of 0.8 on.

    A pair of that similarity misses all bands with probability 2e-6.
    """
    dropped = near_dedup.near_duplicates(docs, percent=80, bands=33, rows=5).where("not kept").select("doc_id").distinct()
    return docs.join(small_or_shuffled(dropped), "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets by a mark; every document stays, those with a null text as they are."""
    return secrets.redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def balance_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents so that sources move towards equal shares, in a global random order.

    A null source is one of its own.  Rows that repeat an id are drawn alike.
    """
    return mixing.mix(with_row(docs, "doc_id", "source"), mixing.source_rates(docs)).select("row.*")


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the piece ids of every text as ``ids``, none for a null or empty one, and their number as ``n_pieces``.

    If the documents have columns of these names, the new ones end in an underscore.
    """
    plain = docs.toDF(*[f"c{i}" for i in range(len(docs.columns))])
    encoded = piece_encoding.encode(plain, pieces.read_pieces(pieces.default_model()), text_col=f"c{docs.columns.index('text')}")
    free = lambda name: name if name not in docs.columns else free(f"{name}_")
    return encoded.withColumn("n", F.size("ids")).toDF(*docs.columns, free("ids"), free("n_pieces"))


STAGES: list[tuple[str, Stage]] = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each_group),
    ("secrets", hide_secrets),
    ("source mix", balance_sources),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the table of documents; returns what the last one wrote."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = shared_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
