"""Text scores under an interpolated modified Kneser-Ney bigram model of the corpus.

Tasks tally words and word pairs of their slice as sorted hash arrays.  The tallies are shuffled by
the leading word's hash and merged shard by shard, and written to shared storage, where the scoring
tasks memory-map them.  Only a dozen totals pass through the driver, whatever the corpus size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import bytetext as B
from visitlens.llm import shards
from visitlens.llm.tables import read, staged

START, END = np.uint64(1), np.uint64(2)  # tokens around every text
PIECE, SHARD = 1_000_000, 8_000_000  # text bytes tallied at once, and text bytes behind each shard
SPREAD = ("n1", "n2", "n3", "n4", "more")  # words after one, two, three, four and more than two different words
ARRAYS = {"words": ["key", "total", "once", "twice", "more", "n"], "pairs": ["key", "n"], "large": ["key", "n"], "spread": ["key", "n"]}
LARGE = 255  # pair counts from here on are kept in an array of their own


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token codes with one end per document, the code before each, and the token's document."""
    _, _, doc, words = B.word_hashes(data, offsets)
    n = len(offsets) - 1
    stops = np.searchsorted(doc, np.arange(n), "right")
    codes, owner = np.insert(words, stops, END), np.insert(doc, stops, np.arange(n))
    before = np.concatenate([[START], codes[:-1]])
    before[np.concatenate([[True], owner[1:] != owner[:-1]])] = START
    return codes, before, owner


def summed(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys, which = np.unique(keys, return_inverse=True)
    return keys, np.bincount(which, n, len(keys)).astype(np.int64)


def counted_pairs(first: np.ndarray, second: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs in order, with the sums of their counts."""
    order = np.lexsort((second, first))
    first, second, n = first[order], second[order], n[order]
    new = np.flatnonzero(np.concatenate([[True], (first[1:] != first[:-1]) | (second[1:] != second[:-1])]))
    return first[new], second[new], np.add.reduceat(n, new)


def counts_of_counts(n: np.ndarray) -> list[int]:
    return [int((n == k).sum()) for k in (1, 2, 3, 4)]


def discounts(n1: float, n2: float, n3: float, n4: float) -> np.ndarray:
    """Amounts taken from counts of 0, 1, 2 and 3 or more; half a count where a class is empty."""
    if not min(n1, n2, n3):
        return np.array([0, 0.5, 0.5, 0.5])
    share = n1 / (n1 + 2 * n2)
    return np.array([0, *np.clip([1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3], 0.01, [1, 2, 3])])


@dataclass(frozen=True)
class BigramModel:
    """Folders of the mapped arrays, and the corpus totals."""

    folder: str
    bits: int
    tokens: int  # running tokens learned from, ends included
    types: int  # distinct tokens
    pairs: int  # distinct pairs
    pair_discounts: np.ndarray
    word_discounts: np.ndarray
    word_mass: float  # what the discounts of pair variety leave for unseen words

    def table(self, name: str, keys: np.ndarray, columns: list[str]) -> list[np.ndarray]:
        return shards.lookup(*shards.joined(f"{self.folder}/{name}", self.bits), keys, columns)[1]

    def log10(self, codes: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log probability of every token after the one before it, and its plain count."""
        words, which = np.unique(np.concatenate([codes, before]), return_inverse=True)
        now, last = which[:len(codes)], which[len(codes):]
        count, total, *variety = self.table("words", words, ["n", "total", "once", "twice", "more"])
        spread, = self.table("spread", words, ["n"])
        lower = (spread - self.word_discounts[np.minimum(spread, 3)]) / max(self.pairs, 1) + self.word_mass / (self.types + 1)
        left = sum(d * v for d, v in zip(self.pair_discounts[1:], variety))
        pairs, place = np.unique(shards.prefixed(before, codes), return_inverse=True)
        n, = self.table("pairs", pairs, ["n"])
        large = n == LARGE
        n[large] = self.table("large", pairs[large], ["n"])[0]
        n, total, left = n[place], total[last], left[last]
        seen = np.maximum(total, 1)
        p = np.where(total > 0, (n - self.pair_discounts[np.minimum(n, 3)]) / seen + left / seen * lower[now], lower[now])
        return np.log10(p), count[now]


def train(texts: DataFrame) -> BigramModel:
    """Count all rows of the one-column table ``texts``; a null text is an empty one."""
    spark = texts.sparkSession
    size = texts.agg(F.sum(F.octet_length(texts.columns[0]))).first()[0] or 0
    folder, bits = shards.mapped_folder(spark, "bigrams"), shards.shard_bits(size, SHARD)

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in B.pieces(batches, text=0, limit=PIECE):
            codes, before, _ = tokens(*B.flat(batch.column(0)))
            first, second, both = counted_pairs(before, codes, np.ones(len(codes), np.int64))
            yield shards.packed_batch([*shards.by_shard("pair", bits, first, second, both.astype(np.uint32))])

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        shard = int(group["shard"].iloc[0])
        first, second, n = counted_pairs(shards.unpacked(group, "keys", np.uint64), shards.unpacked(group, "others", np.uint64),
                                         shards.unpacked(group, "n", np.uint32).astype(np.int64))
        keys = np.union1d(first, np.array([END] if START in first else [], np.uint64))
        row, stats = np.searchsorted(keys, first), {"key": keys}
        for name, weight in (("total", n), ("once", n == 1), ("twice", n == 2), ("more", n > 2)):
            stats[name] = np.bincount(row, weight, len(keys)).astype(np.int64 if name == "total" else np.uint32)
        count = stats["total"].copy()  # a word is followed once each time it occurs; there are as many ends as starts
        count[keys == END] = count[keys == START]
        count[keys == START] = 0
        shards.save(f"{folder}/words", shard, {**stats, "n": count})
        codes = shards.prefixed(first, second)
        order = np.argsort(codes)
        codes, large = codes[order], n[order] >= LARGE
        shards.save(f"{folder}/pairs", shard, {"key": codes, "n": np.minimum(n[order], LARGE).astype(np.uint8)})
        shards.save(f"{folder}/large", shard, {"key": codes[large], "n": n[order][large]})
        spread, times = np.unique(second, return_counts=True)
        totals = np.array([count.sum(), (count > 0).sum(), len(n), *counts_of_counts(n)], np.int64)
        rows = [*shards.by_shard("spread", bits, spread, spread[:0], times.astype(np.uint32)), (shard, "totals", b"", b"", totals.tobytes())]
        return pd.DataFrame(rows, columns=["shard", "kind", "keys", "others", "n"])

    def place(group: pd.DataFrame) -> pd.DataFrame:
        word, times = summed(shards.unpacked(group, "keys", np.uint64), shards.unpacked(group, "n", np.uint32))
        shards.save(f"{folder}/spread", int(group["shard"].iloc[0]), {"key": word, "n": times.astype(np.uint32)})
        return pd.DataFrame([[int(group["shard"].iloc[0]), *counts_of_counts(times), int((times > 2).sum())]], columns=["shard", *SPREAD])

    merged = staged(texts.mapInArrow(tally, shards.PACKED).groupBy("shard").applyInPandas(merge, shards.PACKED), "bigram-tallies")
    counted = merged.where("kind = 'totals'").select("shard", "n").collect()
    totals = np.sum([np.frombuffer(r["n"], np.int64) for r in counted] or [np.zeros(7, np.int64)], axis=0)
    placed = merged.where("kind = 'spread'").groupBy("shard").applyInPandas(place, "shard long, " + ", ".join(f"{c} long" for c in SPREAD)).collect()
    spread = [sum(r[c] for r in placed) for c in SPREAD]
    for name, written in (("words", counted), ("pairs", counted), ("large", counted), ("spread", placed)):
        shards.complete(f"{folder}/{name}", bits, {r["shard"] for r in written}, ARRAYS[name])
    shards.join(spark, {f"{folder}/{name}": names for name, names in ARRAYS.items()}, bits)
    lower = discounts(*spread[:4])
    mass = (lower[1] * spread[0] + lower[2] * spread[1] + lower[3] * spread[4]) / totals[2] if totals[2] else 1.0
    return BigramModel(folder, bits, int(totals[0]), int(totals[1]), int(totals[2]), discounts(*totals[3:].tolist()), lower, float(mass))


def score(docs: DataFrame, model: BigramModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_tokens``, ``n_known``, ``base_score`` and ``score``, both log10 probabilities of the whole text.

    ``base_score`` takes each token by itself with 0.1 added to every count; ``score`` is the bigram
    model's.  A null or empty text is one end token.  Perplexity is 10 ** (-score / n_tokens).
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in B.pieces(batches, limit=PIECE):
            codes, before, doc = tokens(*B.flat(batch.column(1)))
            logs, count = model.log10(codes, before)
            base = np.log10((count + 0.1) / (model.tokens + 0.1 * (model.types + 1)))
            n, starts = batch.num_rows, np.searchsorted(doc, np.arange(batch.num_rows))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), np.bincount(doc, minlength=n).astype(np.int64), B.doc_sums(count > 0, doc, n).astype(np.int64),
                 np.add.reduceat(base, starts), np.add.reduceat(logs, starts)], names=["id", "n_tokens", "n_known", "base_score", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return (rows.mapInArrow(rate, f"id {rows.schema['id'].dataType.simpleString()}, n_tokens long, n_known long, base_score double, "
                                  "score double").withColumnRenamed("id", id_col))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents under a model of nine tenths of them; ``held_out`` marks the rest.

    A document without an id is held out of training and marked null.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    model = train(docs.where(~held_out).select("text"))
    return score(docs, model).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known",
                                     F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score", "score")
