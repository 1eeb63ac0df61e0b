"""Language identification by prediction by partial matching over bytes.

For each language, contexts of up to ``order`` bytes hold how often each next byte followed.
A byte that a context has not seen costs an escape and is looked up in the next shorter context;
below the empty context all bytes are equally likely.  The statistics are frozen after training,
so the code length of a text under a language is exact, and the shortest code names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import bytetext as B
from visitlens.llm.tables import read

PAD = 10  # a text's first bytes follow line ends


def windows(data: np.ndarray, offsets: np.ndarray, order: int) -> np.ndarray:
    """For every byte, itself and the ``order`` bytes before it in its document, as one number."""
    data = B.LOWER[data].astype(np.uint64)
    out = data.copy()
    place = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    for back in range(1, order + 1):
        before = np.concatenate([np.full(min(back, len(data)), PAD, np.uint64), data[:-back]])
        before[place < back] = PAD
        out |= before << np.uint64(8 * back)
    return out


@dataclass(frozen=True)
class ContextTree:
    """Frozen next-byte statistics: per depth, sorted contexts with totals and distinct followers,
    and sorted (context, byte) keys with counts."""

    depths: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def fit(cls, keys: np.ndarray, counts: np.ndarray, order: int) -> ContextTree:
        depths = []
        for depth in range(order + 1):
            seen, which = np.unique(keys & np.uint64(2 ** (8 * depth + 8) - 1), return_inverse=True)
            number = np.bincount(which, counts)
            context, owner = np.unique(seen >> np.uint64(8), return_inverse=True)
            depths.append((context, np.bincount(owner, number), np.bincount(owner).astype(float), seen, number))
        return cls(depths)

    def bits(self, keys: np.ndarray) -> np.ndarray:
        """Code length of the last byte of every window."""
        cost, left = np.zeros(len(keys)), np.arange(len(keys))
        for depth in range(len(self.depths) - 1, -1, -1):
            context, total, distinct, seen, number = self.depths[depth]
            key = keys[left] & np.uint64(2 ** (8 * depth + 8) - 1)
            at = np.minimum(np.searchsorted(context, key >> np.uint64(8)), len(context) - 1)
            known = context[at] == key >> np.uint64(8)
            to = np.minimum(np.searchsorted(seen, key), len(seen) - 1)
            hit = seen[to] == key
            weight = total[at] + distinct[at]
            cost[left] += np.where(known, np.log2(weight / np.where(hit, number[to], distinct[at])), 0)
            left = left[~hit]
        cost[left] += 8
        return cost


@dataclass(frozen=True)
class LanguageModel:
    """Languages in ascending order, their trees, and code lengths computed once for all trained windows."""

    order: int
    languages: list[str]
    trees: list[ContextTree]
    known: np.ndarray
    costs: np.ndarray

    def bits(self, keys: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.known, keys), len(self.known) - 1)
        out = self.costs[at]
        new = np.flatnonzero(self.known[at] != keys)
        for i, tree in enumerate(self.trees):
            out[new, i] = tree.bits(keys[new])
        return out


def train(docs: DataFrame, sample_docs: int = 2000, order: int = 3, id_col: str = "doc_id", text_col: str = "text",
          lang_col: str = "lang") -> LanguageModel:
    """Learn from about ``sample_docs`` whole documents of each language, chosen by a hash of their id.

    The bound holds in expectation and bounds the model: the counts that reach the driver are at
    most the distinct windows of that sample.  Rows without text or language teach nothing.
    """
    rows = docs.select(F.xxhash64(F.lit("language"), id_col).alias("draw"), F.col(lang_col).alias("lang"),
                       F.col(text_col).alias("text")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel(order, [], [], np.zeros(0, np.uint64), np.zeros((0, 0)))
    share = F.create_map(*[F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, sample_docs / n))])
    chosen = rows.where(F.pmod("draw", F.lit(2**40)) < share[F.col("lang")] * 2.0**40).select("lang", "text")

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in B.pieces(batches):
            for lang in batch.column(0).unique():
                own = batch.filter(pa.compute.equal(batch.column(0), lang))
                keys, counts = np.unique(windows(*B.flat(own.column(1)), order), return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(keys), pa.string()),
                                                  keys.view(np.int64), counts.astype(np.int64)],
                                                 names=["lang", "key", "n"])

    counted = (chosen.mapInArrow(tally, "lang string, key long, n long")
               .groupBy("lang", "key").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counted["lang"].unique())
    trees = []
    for lang in languages:
        own = counted[counted["lang"] == lang]
        trees.append(ContextTree.fit(own["key"].to_numpy().view(np.uint64), own["n"].to_numpy(), order))
    known = np.unique(counted["key"].to_numpy().view(np.uint64))
    costs = np.stack([t.bits(known) for t in trees], 1) if trees else np.zeros((0, 0))
    return LanguageModel(order, languages, trees, known, costs)


def identify(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``lang_pred`` and ``score``, the share of the probability that it holds.

    Only the text decides, and all of it is read.  A text that is null or has no letter, or a model
    that has learned nothing, gives ``und`` with score 0.  Equal code lengths go to the language
    first in order.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        letter = np.zeros(256, bool)
        letter[97:123] = True
        for batch in B.pieces(batches):
            data, offsets = B.flat(batch.column(1))
            n, names, score = batch.num_rows, ["und"] * batch.num_rows, np.zeros(batch.num_rows)
            if model.languages and len(data):
                keys, which = np.unique(windows(data, offsets, model.order), return_inverse=True)
                bits, full = model.bits(keys), np.flatnonzero(np.diff(offsets))
                total = np.stack([np.add.reduceat(bits[:, i][which], offsets[full]) for i in range(bits.shape[1])], 1)
                best = total.argmin(1)
                share = 1 / np.exp2(total.min(1)[:, None] - total).sum(1)
                plain = np.add.reduceat(letter[B.LOWER[data]].astype(np.int64), offsets[full]) > 0
                for row, lang, p, ok in zip(full.tolist(), best.tolist(), share.tolist(), plain.tolist()):
                    if ok or any(map(str.isalpha, batch.column(1)[row].as_py())):
                        names[row], score[row] = model.languages[lang], p
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), score],
                                             names=["id", "lang_pred", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.mapInArrow(predict, f"id {kind}, lang_pred string, score double")
            .withColumnRenamed("id", id_col))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, learned from four fifths of them; ``held_out`` marks the rest.

    A document without an id is held out of training and marked null.
    """
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs.where(~held_out))
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
