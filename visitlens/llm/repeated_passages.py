"""Removal of passages that an earlier document already holds, exact to the byte.

The method is that of bucket-pointer refinement: suffixes first fall into buckets by their q-gram,
and buckets are refined by the bucket identifiers found at later offsets, each refinement reusing
the one before (16, 32, then 50 bytes).  Identifiers are hashes, so all tasks name a bucket alike
without exchanging ranks.

Sorting every suffix would shuffle many times the input.  Instead, neighbouring windows of 50 bytes
that have the same smallest q-gram form one run, and runs are exchanged.  Two equal windows have the
same smallest q-gram, hence meet.  A run that an earlier document has in full settles all its
windows; only first occurrences of runs that merely share their q-gram are refined to windows.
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
from visitlens.llm.tables import read

GRAM = 16
PIECE, SHARD = 400_000, 8_000_000  # text bytes handled at once, and text bytes behind each shard
NOBODY = np.iinfo(np.int64).min  # stands for a missing id; no id is smaller


@dataclass
class Runs:
    """The runs of windows of some documents, and what is needed to refine them."""

    spans: B.Spans
    grams: np.ndarray  # smallest q-gram of each run, scrambled: smallest hashes crowd near zero, shards need them spread
    first: np.ndarray  # first window of each run
    last: np.ndarray
    doc: np.ndarray
    width: int

    def codes(self) -> np.ndarray:
        """A code of each run's whole text."""
        return self.spans.hashes(self.first, self.last + self.width)

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places, identifiers and documents of all windows of the chosen runs."""
        size = (self.last - self.first + 1)[chosen]
        at = np.repeat(self.first[chosen] - np.cumsum(size) + size, size) + np.arange(size.sum())
        return at, self.refined(at, self.width), np.repeat(self.doc[chosen], size)

    def refined(self, at: np.ndarray, depth: int) -> np.ndarray:
        """Bucket identifiers at ``depth`` bytes, from those of half the depth there and further on."""
        if depth <= GRAM:
            return self.spans.hashes(at, at + depth)
        half = GRAM
        while 2 * half < depth:
            half *= 2
        return B.mix(self.refined(at, half) * np.uint64(0x9E3779B97F4A7C15) + self.refined(at + depth - half, half))


def runs(data: np.ndarray, offsets: np.ndarray, width: int) -> Runs:
    """Cut the windows of ``width`` bytes of every document into runs."""
    spans, n = B.Spans(data), len(data)
    places = np.arange(max(n - GRAM + 1, 0))
    smallest, reach = spans.hashes(places, places + GRAM), 1
    wanted = width - GRAM + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        smallest = np.minimum(smallest[:len(smallest) - step], smallest[step:]) if len(smallest) > step else smallest[:0]
        reach += step
    ends = np.repeat(offsets[1:], np.diff(offsets))[:len(smallest)]
    valid = np.flatnonzero(np.arange(len(smallest)) + width <= ends)
    grams = smallest[valid]
    doc = np.searchsorted(offsets, valid, "right") - 1
    new = np.ones(len(valid), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (doc[1:] != doc[:-1])
    starts = np.flatnonzero(new)
    stops = np.append(starts[1:], len(valid)) - 1 if len(starts) else starts
    return Runs(spans, B.mix(grams[starts]), valid[starts], valid[stops], doc[starts], width)


def ids_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).fill_null(NOBODY).to_numpy(zero_copy_only=False)


def extremes(keys: np.ndarray, others: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the rows of each (key, other) the ones with the smallest and the largest id, in order of key."""
    order = np.lexsort((ids, others, keys))
    keys, others, ids = keys[order], others[order], ids[order]
    edge = np.ones(len(keys) + 1, bool)
    edge[1:-1] = (keys[1:] != keys[:-1]) | (others[1:] != others[:-1])
    first = np.maximum.accumulate(np.where(edge[:-1], np.arange(len(keys)), 0))
    keep = edge[:-1] | edge[1:] & (ids != ids[first])
    return keys[keep], others[keep], ids[keep]


def groups(keys: np.ndarray) -> np.ndarray:
    """Starts of the runs of equal keys."""
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))


@dataclass(frozen=True)
class Owners:
    """Mapped tables of the first document that holds a run, or a window."""

    folder: str
    bits: int

    def runs(self, found: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per run: whether its q-gram is shared, the first owner, and whether the q-gram has other runs."""
        codes, which = np.unique(shards.led(found.grams, found.codes(), self.bits), return_inverse=True)
        shared, (owner, mixed) = shards.lookup(*shards.joined(f"{self.folder}/runs", self.bits), codes, ["owner", "mixed"])
        return shared[which], owner[which], mixed[which] > 0

    def windows(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        codes, which = np.unique(codes, return_inverse=True)
        shared, (owner,) = shards.lookup(*shards.joined(f"{self.folder}/windows", self.bits), codes, ["owner"])
        return shared[which], owner[which]


def find_owners(rows: DataFrame, width: int) -> Owners:
    """Exchange runs, then the windows of unsettled runs, of a table of (id, text)."""
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    known = Owners(shards.mapped_folder(rows.sparkSession, "passages"), shards.shard_bits(size, SHARD))
    rows = rows.where("id is not null")

    def tally_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in B.pieces(batches, limit=PIECE):
            found = runs(*B.flat(batch.column(1)), width)
            codes = shards.led(found.grams, found.codes(), known.bits)
            yield shards.packed_batch([*shards.by_shard("run", known.bits, *extremes(found.grams, codes, ids_of(batch)[found.doc]))])

    def merge_runs(group: pd.DataFrame) -> pd.DataFrame:
        grams, whole, ids = extremes(*(shards.unpacked(group, c, t) for c, t in (("keys", np.uint64), ("others", np.uint64), ("n", np.int64))))
        start = groups(grams)
        size = np.diff(np.append(start, len(grams)))
        shared = np.repeat(np.minimum.reduceat(ids, start) < np.maximum.reduceat(ids, start), size)
        grams, whole, ids = grams[shared], whole[shared], ids[shared]
        if len(grams):
            new = groups(whole)
            per_gram = groups(grams[new])
            mixed = np.repeat(np.diff(np.append(per_gram, len(new))) > 1, np.diff(np.append(per_gram, len(new))))
            order = np.argsort(whole[new])
            shards.save(f"{known.folder}/runs", int(group["shard"].iloc[0]), {
                "key": whole[new][order], "owner": ids[new][order], "mixed": mixed[order].astype(np.uint8)})
        return pd.DataFrame({"shard": group["shard"].iloc[:1] if len(grams) else []})

    def tally_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in B.pieces(batches, limit=PIECE):
            found, ids = runs(*B.flat(batch.column(1)), width), ids_of(batch)
            shared, owner, mixed = known.runs(found)
            _, codes, doc = found.windows(shared & mixed & (owner == ids[found.doc]))
            yield shards.packed_batch([*shards.by_shard("window", known.bits, *extremes(codes, np.zeros(len(codes), np.uint8), ids[doc]))])

    def merge_windows(group: pd.DataFrame) -> pd.DataFrame:
        codes, ids = shards.unpacked(group, "keys", np.uint64), shards.unpacked(group, "n", np.int64)
        codes, _, ids = extremes(codes, np.zeros(len(codes), np.uint8), ids)
        start = groups(codes)
        first, last = np.minimum.reduceat(ids, start), np.maximum.reduceat(ids, start)
        shards.save(f"{known.folder}/windows", int(group["shard"].iloc[0]), {"key": codes[start][first < last], "owner": first[first < last]})
        return pd.DataFrame({"shard": group["shard"].iloc[:1]})

    for kind, tally, merge, names in (("runs", tally_runs, merge_runs, ["key", "owner", "mixed"]),
                                      ("windows", tally_windows, merge_windows, ["key", "owner"])):
        written = rows.mapInArrow(tally, shards.PACKED).groupBy("shard").applyInPandas(merge, "shard long").collect()
        shards.complete(f"{known.folder}/{kind}", known.bits, {r["shard"] for r in written}, names)
        shards.join(rows.sparkSession, {f"{known.folder}/{kind}": names}, known.bits)
    return known


def remove_repeats(docs: DataFrame, width: int = 50, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``removed`` byte spans (start, end) and the ``kept`` bytes.

    A byte goes if it lies in a string of ``width`` bytes (17 to 64) that also starts in a document
    with a smaller id.  All strings are judged on the texts as given.  Null texts are empty; rows
    without an id, and rows that share one, take nothing from each other.  Ids are whole numbers.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    known = find_owners(rows, width)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in B.pieces(batches, limit=PIECE):
            data, offsets = B.flat(batch.column(1))
            ids, found = ids_of(batch), runs(data, offsets, width)
            shared, owner, mixed = known.runs(found)
            whole = shared & (owner < ids[found.doc])
            at, codes, doc = found.windows(shared & mixed & ~whole)
            seen, first = known.windows(codes)
            at = at[seen & (first < ids[doc])]
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, np.concatenate([found.first[whole], at]), 1)
            np.add.at(change, np.concatenate([found.last[whole], at]) + width, -1)
            gone = np.cumsum(change[:-1]) > 0
            edge = np.zeros(len(data) + 1, bool)
            edge[offsets] = True
            around = np.concatenate([[False], gone, [False]])
            starts = np.flatnonzero(gone & (~around[:-2] | edge[:-1]))
            ends = np.flatnonzero(gone & (~around[2:] | edge[1:])) + 1
            owner = np.searchsorted(offsets, starts, "right") - 1
            cuts = np.searchsorted(owner, np.arange(batch.num_rows + 1)).astype(np.int32)
            spans = pa.StructArray.from_arrays([starts - offsets[owner], ends - offsets[owner]], ["start", "end"])
            left = np.concatenate([[0], np.cumsum(~gone)])[offsets].astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), batch.num_rows, [None, pa.py_buffer(left), pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(cuts, spans), kept], names=["id", "removed", "kept"])

    return rows.mapInArrow(remove, "id long, removed array<struct<start:long,end:long>>, kept binary").withColumnRenamed("id", id_col)


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once passages of 50 bytes known from earlier ones are gone."""
    found = remove_repeats(read(spark, data_dir, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", (F.octet_length("kept") + gone).cast("long").alias("n_bytes"), gone.alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
