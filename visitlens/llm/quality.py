"""Quality rules: a hashed n-gram likelihood ratio between trusted text and the whole corpus.

Tokens are runs of letters and digits, or runs of other visible characters.  Every token and every
pair of neighbours falls into one of ``buckets`` hash buckets.  Two multinomials are estimated over
the buckets, one from trusted documents and one from all of them.  A document's score is its mean
log ratio per n-gram, so length does not matter, and a fixed threshold decides.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm.columns import WORD, let, words
from visitlens.llm.tables import read

BROADCAST_IDS = 2_000_000  # 16 MB of ids; a larger trusted list is joined by shuffle
THRESHOLD = -0.2  # mean log ratio per n-gram below which a text looks unlike trusted ones


def token_codes(text: Column) -> Column:
    """Hashes of the tokens of a text, in order."""
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+|[^\p{L}\p{N}\s]+"), F.lit(0))
    return F.transform(found, lambda t: F.xxhash64(t))


def ngram_buckets(text: Column, buckets: int) -> Column:
    """Buckets of all tokens, then of all neighbouring pairs; ``buckets`` is a power of two."""
    def bucket(code: Column) -> Column:
        return code.bitwiseAND(F.lit(buckets - 1)).cast("int")

    def of(codes: Column) -> Column:
        heads = F.slice(codes, F.lit(1), F.greatest(F.size(codes) - 1, F.lit(0)))
        pairs = F.transform(heads, lambda c, i: bucket(F.shiftleft(c, 1).bitwiseXOR(F.get(codes, i + 1))))
        return F.concat(F.transform(codes, lambda c: bucket(c)), pairs)

    return let(token_codes(text), of)


def log_ratios(docs: DataFrame, trusted_ids: DataFrame, buckets: int = 16384, id_col: str = "doc_id",
               text_col: str = "text") -> list[float]:
    """Smoothed log ratio of every bucket, from counts over all documents.

    Without trusted text every ratio is 0.  The result has ``buckets`` numbers, whatever the input.
    """
    ids = trusted_ids.select(F.col(trusted_ids.columns[0]).alias("id")).where("id is not null").distinct()
    ids = ids.withColumn("trusted", F.lit(1))
    small = ids.limit(BROADCAST_IDS + 1).count() <= BROADCAST_IDS
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.join(F.broadcast(ids) if small else ids, "id", "left")
    counts = (rows.select("trusted", F.explode(ngram_buckets(F.col("text"), buckets)).alias("bucket"))
              .groupBy("bucket").agg(F.count("*").alias("all"), F.count("trusted").alias("trusted")).collect())
    total, target = sum(r["all"] for r in counts), sum(r["trusted"] for r in counts)
    if not target:
        return [0.0] * buckets
    out = [math.log((total + buckets) / (target + buckets))] * buckets
    for r in counts:
        out[r["bucket"]] = math.log((r["trusted"] + 1) / (target + buckets)) - math.log((r["all"] + 1) / (total + buckets))
    return out


def mean_log_ratio(text: Column, ratios: list[float]) -> Column:
    """Mean of the log ratios over a text's n-grams; 0 for a text without any."""
    table = F.split(F.lit(",".join(f"{x:.4f}" for x in ratios)), ",").cast("array<double>")
    return let(ngram_buckets(text, len(ratios)), lambda grams: F.when(F.size(grams) > 0, F.aggregate(
        grams, F.lit(0.0), lambda total, b: total + F.get(table, b)) / F.size(grams)).otherwise(0.0))


def repeated_window_words(tokens: Column, width: int = 3) -> Column:
    """Words that lie in a window of ``width`` words which the text holds twice or more.

    Windows are compared by hash.  Those found twice are looked up in their list while it is short,
    and by sorting all windows where it is long, which keeps very repetitive long texts fast.
    """
    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, i: F.least(F.lit(width), F.coalesce(F.get(places, i + 1) - p, F.lit(width))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def neighbours(ranked: Column) -> Column:
        same = lambda e, i: (F.when(i > 0, F.get(ranked, i - 1)["code"]).eqNullSafe(e["code"])
                             | F.get(ranked, i + 1)["code"].eqNullSafe(e["code"]))
        return F.sort_array(F.transform(F.filter(ranked, same), lambda e: e["place"]))

    def count(codes: Column) -> Column:
        def places(twice: Column) -> Column:
            listed = F.array_compact(F.transform(codes, lambda c, i: F.when(F.array_contains(twice, c), i)))
            ranked = F.array_sort(F.transform(codes, lambda c, i: F.struct(c.alias("code"), i.alias("place"))))
            return F.when(F.size(twice) <= 64, listed).otherwise(let(ranked, neighbours))

        twice = let(F.sort_array(codes), lambda ranked: F.array_distinct(F.filter(
            ranked, lambda c, i: c == F.get(ranked, i + 1))))
        return F.when(F.size(F.array_distinct(codes)) == F.size(codes), 0).otherwise(
            let(twice, lambda t: let(places(t), covered)))

    def windows(codes: Column) -> Column:
        heads = F.slice(codes, F.lit(1), F.greatest(F.size(codes) - (width - 1), F.lit(0)))
        return F.transform(heads, lambda c, i: F.xxhash64(c, *[F.get(codes, i + k) for k in range(1, width)]))

    return let(F.transform(tokens, lambda w: F.xxhash64(w)), lambda codes: let(windows(codes), count))


def measures(text: Column) -> Column:
    """Counts of a whole text that the fixed rules use; a null text counts as empty."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return let(words(text), lambda tokens: F.struct(
        F.size(tokens).cast("long").alias("n_words"),
        F.length(F.array_join(tokens, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_window_words(tokens).cast("long").alias("n_repeat_words")))


def judge(docs: DataFrame, ratios: list[float], threshold: float = THRESHOLD, text_col: str = "text") -> DataFrame:
    """Add ``measures``, ``base_failed``, ``score`` and ``kept`` to every row.

    A text of fewer than 50 words fails, as does one of which more than half the words lie in
    repeated windows; any other is kept if its score reaches the threshold.  Null texts are empty
    and fail.  Repeated rows get equal verdicts.
    """
    measured = docs.withColumn("measures", measures(F.col(text_col)))
    failed = let(F.col("measures"), lambda m: (m["n_words"] < 50) | (100 * m["n_repeat_words"] > 50 * m["n_words"]))
    return (measured.withColumn("base_failed", failed).withColumn("score", mean_log_ratio(F.col(text_col), ratios))
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)))


def trusted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids of the documents that the label table calls good."""
    return read(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule measures, score and verdict of every document."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    ratios = log_ratios(docs, trusted_documents(spark, data_dir))
    return judge(docs, ratios).select("doc_id", "measures.*", "base_failed", "kept", "score")
