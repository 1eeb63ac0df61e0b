"""Near-duplicate documents by SuperMinHash signatures, banding, exact verification and union-find.

Documents are sets of word shingles.  A SuperMinHash signature gives every element a permutation of
the slots; at step j an element offers the value j + r to the j-th slot of its permutation.  Slots
filled at an early step cannot be improved by later ones, so long documents stop after few steps.
Documents that agree in one band of slots are compared by their full sets, and links are joined up
to components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import bytetext as B
from visitlens.llm.components import connected_components
from visitlens.llm.tables import read, small_or_shuffled, staged

BANDS, ROWS = 28, 6  # a pair of similarity 0.85 misses all bands with probability 2e-6
BLOCK = 50_000  # shingles compared in one task with another block
TEXTS = 1500  # texts likewise: the comparison holds tables of texts by texts


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle codes with their document, ordered by document, then code.

    A document of fewer than ``width`` words has one shingle, its whole sequence.
    """
    _, _, doc, words = B.word_hashes(data, offsets)
    first = np.concatenate([[True], doc[1:] != doc[:-1]]) if len(doc) else np.zeros(0, bool)
    codes, full = np.zeros(len(doc), np.uint64), np.zeros(len(doc), bool)
    for k in range(width):
        same = np.zeros(len(doc), bool)
        rest = max(len(doc) - k, 0)
        same[:rest] = doc[k:] == doc[:rest]
        codes[same] = codes[same] * np.uint64(0xD6E8FEB86659FD93) + words[k:][same[:rest]]
        full = same
    use = full | first
    doc, codes = doc[use], B.mix(codes[use])
    order = np.lexsort((codes, doc))
    doc, codes = doc[order], codes[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (codes[1:] != codes[:-1])
    return doc[new], codes[new]


def super_min_hash(doc: np.ndarray, codes: np.ndarray, n: int, slots: int) -> np.ndarray:
    """Signatures of ``n`` sets given as (document, code) rows; row i of the result belongs to document i."""
    values = np.full(n * slots, np.inf)
    order = None
    for step in range(slots):
        draw = B.mix(codes + np.uint64((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
        pick = step + ((draw >> np.uint64(40)) % np.uint64(slots - step)).astype(np.int64)
        if step == 0:
            slot = pick
        else:
            if order is None:
                order = np.tile(np.arange(slots, dtype=np.uint8 if slots <= 256 else np.uint16), (len(codes), 1))
                order[np.arange(len(codes)), earlier] = 0
            row = np.arange(len(codes))
            slot = order[row, pick].astype(np.int64)
            order[row, pick] = order[:, step]
        np.minimum.at(values, doc * slots + slot, step + (draw & np.uint64(2**40 - 1)).astype(float) / 2**40)
        open_docs = values.reshape(n, slots).max(1) > step + 1
        go = open_docs[doc]
        if not go.any():
            break
        earlier = pick[go]
        doc, codes = doc[go], codes[go]
        order = None if order is None else order[go]
    return values.reshape(n, slots)


def sketches(docs: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    """Per row of (id, text): set size, a code of the whole set, and one key per band."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in B.pieces(batches, limit=1_000_000):
            n = batch.num_rows
            doc, codes = shingle_sets(*B.flat(batch.column(1)), width)
            values = super_min_hash(doc, codes, n, bands * rows).view(np.uint64).reshape(n, bands, rows)
            keys = np.zeros((n, bands), np.uint64) + np.arange(1, bands + 1, dtype=np.uint64)
            for k in range(rows):
                keys = B.mix(keys * np.uint64(0xD6E8FEB86659FD93) + values[:, :, k])
            whole = np.zeros(n, np.uint64)
            np.add.at(whole, doc, B.mix(codes))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), np.bincount(doc, minlength=n).astype(np.int64), whole.view(np.int64),
                 pa.ListArray.from_arrays(np.arange(0, n * bands + 1, bands, dtype=np.int32), keys.ravel().view(np.int64))],
                names=["id", "n_shingles", "whole", "bands"])
    return docs.mapInArrow(sketch, f"id {docs.schema['id'].dataType.simpleString()}, n_shingles long, whole long, "
                                   "bands array<long>")


def full_sets(docs: DataFrame, width: int) -> DataFrame:
    """Per row of (id, text): all shingle codes."""
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in B.pieces(batches):
            doc, codes = shingle_sets(*B.flat(batch.column(1)), width)
            cuts = np.searchsorted(doc, np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(cuts, codes.view(np.int64))],
                                             names=["id", "codes"])
    return docs.mapInArrow(collect, f"id {docs.schema['id'].dataType.simpleString()}, codes array<long>")


def shared_counts(sets: list[np.ndarray], slab: int = 2048) -> np.ndarray:
    """Intersection sizes of all pairs of the given sets, through products of 0/1 matrices."""
    sizes = [len(s) for s in sets]
    _, code, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = times[code] > 1
    owner, code = owner[common], code[common]
    order = np.argsort(code, kind="stable")
    _, column = np.unique(code[order], return_inverse=True)
    owner, out = owner[order], np.zeros((len(sets), len(sets)), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, slab):
        a, b = np.searchsorted(column, [start, start + slab])
        member = np.zeros((len(sets), slab), np.float32)
        member[owner[a:b], column[a:b] - start] = 1
        out += member @ member.T
    return out


def spanning_links(group: pd.DataFrame, percent: int) -> pd.DataFrame:
    """Links of a group of sets, reduced to one per member that reaches its component's smallest id."""
    group = group.drop_duplicates("id").sort_values("id")
    size = group["codes"].str.len().to_numpy()
    shared = shared_counts(list(group["codes"])).astype(np.int64)
    linked = 100 * shared >= percent * (size[:, None] + size[None, :] - shared)
    np.fill_diagonal(linked, True)
    label, last = np.arange(len(group)), None
    while last is None or (label != last).any():
        last = label
        label = np.where(linked, label[None, :], len(group)).min(1)
        label = label[label]
    ids = group["id"].to_numpy()
    return pd.DataFrame({"a": ids, "b": ids[label]})[label != np.arange(len(group))]


def comparison_blocks(met: DataFrame) -> DataFrame:
    """Every (``head``, ``id``) of a gathering once for each pair (``i``, ``j``) of blocks that it is compared in.

    A block holds about ``BLOCK`` shingles and ``TEXTS`` texts at most.
    """
    blocks = (met.groupBy("head").agg(F.ceil(F.greatest(F.sum("n_shingles") / BLOCK, F.count("*") / TEXTS)).cast("int").alias("blocks")))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    return (met.join(blocks, "head").withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("id", "head", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j")))


def near_duplicates(docs: DataFrame, percent: int = 85, width: int = 5, bands: int = BANDS, rows: int = ROWS,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, ``n_shingles``, ``component_id`` and ``kept``.

    Two documents are linked if their sets share at least ``percent`` hundredths of their union.  A
    component is the smallest id that links reach, and its document is the one kept.  Documents with
    equal sets are handled as one.  Those without words are linked with nothing, and so are rows
    without an id; they form no component and are kept.  Repeated rows give repeated results.

    Documents that meet in a bucket are gathered under the bucket's smallest id, and each such
    gathering is compared in blocks of bounded size, so no single task holds a large one.  Its work,
    not its output, grows with the square of the number of *different* texts in a gathering.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    sketched = staged(sketches(texts, width, bands, rows), "sketches")
    classes = (sketched.where("n_shingles > 0 and id is not null").groupBy("whole", "n_shingles")
               .agg(F.min("id").alias("id"), F.first("bands").alias("bands")))
    classes = staged(classes, "text-classes")
    buckets = classes.select("id", "n_shingles", F.explode("bands").alias("key"))
    heads = buckets.groupBy("key").agg(F.min("id").alias("head"), F.count("*").alias("n")).where("n > 1").drop("n")
    met = staged(buckets.join(heads, "key").select("head", "id", "n_shingles").distinct(), "gatherings")
    placed = comparison_blocks(met)
    involved = small_or_shuffled(met.select("id").distinct())
    sets = full_sets(texts.join(involved, "id", "left_semi"), width).dropDuplicates(["id"])
    links = (placed.join(sets, "id").groupBy("head", "i", "j")
             .applyInPandas(lambda group: spanning_links(group, percent), "a long, b long"))
    component = connected_components(links)
    classes = (classes.select("whole", "n_shingles", F.col("id").alias("node")).join(component, "node", "left")
               .select("whole", "n_shingles", F.coalesce("component", "node").alias("component")))
    joined = sketched.join(classes, ["whole", "n_shingles"], "left")
    linked = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return joined.select(F.col("id").alias(id_col), "n_shingles", linked.alias("component_id"),
                         linked.eqNullSafe(F.col("id")).alias("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read(spark, data_dir, "documents"))
