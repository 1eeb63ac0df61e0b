"""SentencePiece encoding and decoding through a relational lattice of distinct words.

Pieces never run across the start of a blank run or a line end, so a text falls into words that are
encoded independently.  The substrings of every distinct word are joined to the piece table; the
matches of a word are the edges of its lattice, and a higher-order fold over them finds its pieces:
the best-scoring path for unigram tables, or merges in order of score for byte-pair tables.  Words
of more than ``LONG`` characters are folded by a queue instead, with the same result.  The
finished dictionary is memory-mapped to write out whole documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import bytetext as B
from visitlens.llm import long_words, shards
from visitlens.llm.columns import let
from visitlens.llm.pieces import SPACE, PieceTable, default_model, read_pieces
from visitlens.llm.tables import read, staged

WORDS = 100_000  # dictionary words in one shard
FOLDED = 30_000  # distinct words that a task encodes; their lattices take some hundred times the space of the words
LONG = 200  # characters from which on a word's lattice isn't spelled out in rows
UNKNOWN_PENALTY = 10.0  # how much worse than the worst piece a character without one scores


def unknown_cost(table: PieceTable) -> float:
    return max((-score for _, _, score in table.rows), default=0.0) + UNKNOWN_PENALTY


def text_words(text: Column) -> Column:
    """A text's words as the piece table writes them: blanks lead, a line end stands alone."""
    marked = F.concat(F.lit(SPACE), F.replace(text, F.lit(" "), F.lit(SPACE)))
    return F.when(F.length(text) > 0, F.regexp_extract_all(marked, F.lit(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n"), F.lit(0)))


def distinct_words(texts: DataFrame, text: Column) -> DataFrame:
    """(``code``, ``word``) for every distinct word of the texts, about ``FOLDED`` of them in a partition at most."""
    words = texts.select(F.explode(text_words(text)).alias("word"))
    found = staged(words.groupBy(F.xxhash64("word").alias("code"), "word").agg(F.count("*").alias("n")).select("code", "word"), "words")
    return found.repartition(max(texts.sparkSession.sparkContext.defaultParallelism, -(-found.count() // FOLDED)), "code", "word")


def lattice(words: DataFrame, table: PieceTable, singles: bool) -> DataFrame:
    """Per distinct (``code``, ``word``): ``n`` characters and ``edges``, the pieces found in it, best score first.

    With ``singles`` every character has an edge by itself, with a null id where the table lacks it;
    else only the first one has, which keeps words without longer pieces.  The code, a hash,
    goes first in the grouping because numbers sort faster than words with long common beginnings;
    substrings meet pieces by hash for the same reason.  No substring is tried that is longer than
    the longest piece with its first two characters.  A word of more than ``LONG`` characters
    keeps only its first one.
    """
    pieces = words.sparkSession.createDataFrame(pd.DataFrame(table.rows, columns=["id", "piece", "score"]),
                                                "id int, piece string, score double")
    begins = pieces.groupBy(F.substring("piece", 1, 2).alias("begin")).agg(F.max(F.length("piece")).alias("longest"))
    starts = (words.select("code", "word", F.length("word").alias("n"),
                           F.explode(F.sequence(F.lit(0), F.when(F.length("word") <= LONG, F.length("word") - 1).otherwise(0))).alias("start"))
              .withColumn("begin", F.xxhash64(F.substring("word", F.col("start") + 1, F.lit(2))))
              .join(F.broadcast(begins.withColumn("begin", F.xxhash64("begin"))), "begin", "left")
              .where("longest > 1 or start = 0" if not singles else "true"))
    reach = F.when(F.col("n") > LONG, 1).otherwise(F.least(F.col("n"), F.col("start") + F.coalesce("longest", F.lit(1))))
    spans = starts.select("code", "word", "n", "start", F.explode(F.sequence(F.col("start") + 1, reach)).alias("end"))
    matched = (spans.withColumn("piece", F.xxhash64(F.substring("word", F.col("start") + 1, F.col("end") - F.col("start"))))
               .join(F.broadcast(pieces.withColumn("piece", F.xxhash64("piece"))), "piece", "left")
               .where("id is not null or end = start + 1" if singles else "end = 1 or id is not null and end > start + 1"))
    edge = F.struct((-F.col("score")).alias("cost"), "start", "end", "id")
    return matched.groupBy("code", "word").agg(F.first("n").alias("n"), F.sort_array(F.collect_list(edge)).alias("edges"))


def merged_spans(n: Column, edges: Column) -> Column:
    """Byte-pair merges: the best piece that two neighbours form is merged, leftmost first, until none is left.

    ``ends`` holds for each character where the symbol starting there ends, -1 inside a symbol.
    """
    wide = F.filter(edges, lambda e: e["end"] - e["start"] > 1)

    def merge(ends: Column, wide: Column) -> Column:
        pair = lambda e: F.get(ends, F.get(ends, e["start"])) == e["end"]
        return let(F.get(F.filter(wide, pair), 0), lambda e: F.when(e.isNull(), ends).otherwise(let(
            F.get(ends, e["start"]), lambda middle: F.transform(
                ends, lambda end, i: F.when(i == e["start"], e["end"]).when(i == middle, -1).otherwise(end)))))

    def run(wide: Column) -> Column:
        turns = F.sequence(F.lit(1), n - 1)
        merged = F.aggregate(turns, F.sequence(F.lit(1), n), lambda ends, turn: merge(ends, wide))
        return F.when((n > 1) & (F.size(wide) > 0), merged).otherwise(F.sequence(F.lit(1), n))

    spans = lambda ends: F.filter(F.transform(ends, lambda end, i: F.struct(i.alias("start"), end.alias("end"))), lambda s: s["end"] > 0)
    return let(let(wide, run), spans)


def best_spans(n: Column, edges: Column, unknown_cost: float) -> Column:
    """Viterbi: the spans of the path whose scores have the largest sum; ties go to the longer last piece."""
    def step(state: Column, end: Column) -> Column:
        arriving = F.transform(F.filter(edges, lambda e: e["end"] == end), lambda e: F.struct(
            (F.get(state, e["start"])["cost"] + F.coalesce(e["cost"], F.lit(unknown_cost))).alias("cost"), e["start"].alias("start")))
        return F.concat(state, F.array(F.array_min(arriving)))

    def back(state: Column, _: Column, best: Column) -> Column:
        at = F.element_at(state, 1)["start"]
        return F.when(at > 0, F.concat(F.array(F.struct(F.get(best, at)["start"].alias("start"), at.alias("end"))), state)).otherwise(state)

    begin = F.array(F.struct(F.lit(0.0).alias("cost"), F.lit(0).alias("start")))
    return let(F.aggregate(F.sequence(F.lit(1), n), begin, step), lambda best: F.aggregate(
        F.sequence(F.lit(1), n), F.array(F.struct(F.get(best, n)["start"].alias("start"), n.alias("end"))),
        lambda state, i: back(state, i, best)))


def fold_words(words: DataFrame, table: PieceTable, unigram: bool) -> DataFrame:
    """:func:`encode_words` up to ``LONG`` characters; longer words have no symbols yet."""
    spans = best_spans(F.col("n"), F.col("edges"), unknown_cost(table)) if unigram else merged_spans(F.col("n"), F.col("edges"))

    def symbol(span: Column) -> Column:
        piece = F.filter("edges", lambda e: (e["start"] == span["start"]) & (e["end"] == span["end"]))
        alone = -1 - F.ascii(F.substring("word", span["start"] + 1, F.lit(1)))
        return F.when(span["end"] - span["start"] == 1, alone).otherwise(F.get(piece, 0)["id"])

    return lattice(words, table, unigram).select("word", F.when(F.col("n") <= LONG, F.transform(spans, symbol)).alias("symbols"))


def with_long_words(folded: DataFrame, table: PieceTable, unigram: bool) -> DataFrame:
    """The stored result of :func:`fold_words` with the symbols of long words, found one word at a time."""
    ids, cost = {piece: i for i, piece, _ in table.rows}, {piece: -score for _, piece, score in table.rows}
    longest, unknown = max(map(len, ids), default=1), unknown_cost(table)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for word in batch["word"]:
                ends = long_words.best_ends(word, cost, longest, unknown) if unigram else long_words.merged_ends(word, cost)
                yield pd.DataFrame({"word": [word], "symbols": [long_words.symbols(word, ends, ids)]})

    late = folded.where("symbols is null").select("word").mapInPandas(run, "word string, symbols array<int>")
    return folded.where("symbols is not null").unionByName(late)


def encode_words(words: DataFrame, table: PieceTable, unigram: bool = False) -> DataFrame:
    """(``word``, ``symbols``): the ids of a word's pieces; a character by itself is -1 minus its code point."""
    return with_long_words(staged(fold_words(words, table, unigram), "word-pieces"), table, unigram)


def spelled(symbols: np.ndarray, size: np.ndarray, alone: dict[int, list[int]], byte_ids: list[int],
            unknown: int) -> tuple[np.ndarray, np.ndarray]:
    """Piece ids and their number per word; characters without a piece become their bytes, or unknown."""
    codes, which = np.unique(symbols, return_inverse=True)
    ids = [[c] if c >= 0 else alone.get(-1 - c) or [byte_ids[b] for b in chr(-1 - c).encode()] if byte_ids else
           alone.get(-1 - c, [unknown]) for c in codes.tolist()]
    length = np.array([len(i) for i in ids], np.int64)
    start, n = np.cumsum(length) - length, length[which]
    step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    per_word = np.diff(np.concatenate([[0], np.cumsum(n)])[np.concatenate([[0], np.cumsum(size)])])
    return np.concatenate([np.array(i, np.int32) for i in ids])[np.repeat(start[which], n) + step], per_word


def save_dictionary(encoded: DataFrame, n_words: int, table: PieceTable) -> tuple[str, int]:
    """Write word codes and ids as shards; returns their folder and the leading bits that name a shard."""
    folder, bits = shards.mapped_folder(encoded.sparkSession, "word-shards"), shards.shard_bits(n_words, WORDS)
    alone = {ord(piece): [i] for i, piece, _ in table.rows if len(piece) == 1}
    byte_ids, unknown = table.byte_ids, table.unknown_id

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = B.flat(batch.column(0))
            codes = B.Spans(data).hashes(offsets[:-1], offsets[1:])
            yield pa.RecordBatch.from_arrays([shards.shard_of(codes, bits), codes.view(np.int64), batch.column(1)],
                                             names=["shard", "code", "symbols"])

    def write(group: pd.DataFrame) -> pd.DataFrame:
        codes = group["code"].to_numpy().view(np.uint64)
        order = np.argsort(codes)
        symbols = group["symbols"].to_numpy()[order]
        ids, size = spelled(np.concatenate(symbols), np.array([len(s) for s in symbols]), alone, byte_ids, unknown)
        shards.save(folder, int(group["shard"].iloc[0]), {"key": codes[order], "end": np.cumsum(size), "size": size.astype(np.int32), "ids": ids})
        return pd.DataFrame({"shard": group["shard"].iloc[:1]})

    plain = encoded.select(F.replace("word", F.lit(SPACE), F.lit(" ")).alias("word"), "symbols")
    written = (plain.mapInArrow(place, "shard long, code long, symbols array<int>").groupBy("shard")
               .applyInPandas(write, "shard long").collect())
    shards.complete(folder, bits, {r["shard"] for r in written}, ["key", "end", "size", "ids"])
    return folder, bits


def document_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes with a blank before every non-empty document, and the starts, ends and documents of its words."""
    full = np.flatnonzero(np.diff(offsets))
    data = np.insert(data, offsets[full], 32)
    heads = offsets[full] + np.arange(len(full))
    blank, line = data == 32, data == 10
    start = np.zeros(len(data), bool)
    start[1:] = (blank[1:] & ~blank[:-1]) | line[1:] | line[:-1]
    start[heads] = True
    starts = np.flatnonzero(start)
    return data, starts, np.append(starts, len(data))[1:], full[np.searchsorted(heads, starts, "right") - 1]


def encode(docs: DataFrame, table: PieceTable, unigram: bool = False, text_col: str = "text") -> DataFrame:
    """Add ``ids``, the piece ids of the whole text; a null or empty text has none.

    The ids are those of the vocabulary's own library.  A blank character other than the space is
    text like any other.  A text that holds the blank mark itself is read as if it held a space.
    """
    text = F.replace(F.col(text_col).cast("string"), F.lit(SPACE), F.lit(" "))
    folded = staged(fold_words(distinct_words(docs, text), table, unigram), "word-pieces")
    folder, bits = save_dictionary(with_long_words(folded, table, unigram), folded.count(), table)
    place = len(docs.columns)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in B.pieces(batches, text=place):
            data, starts, ends, doc = document_words(*B.flat(batch.column(place)))
            codes, which = np.unique(B.Spans(data).hashes(starts, ends), return_inverse=True)
            found, (end, size) = shards.lookup(folder, bits, codes, ["end", "size"])
            if not found.all():
                raise KeyError("a word is missing from the dictionary; did the table change during the run?")
            shard = shards.shard_of(codes, bits)
            known, base = np.zeros(int(size.sum()), np.int32), np.cumsum(size) - size
            for own in np.unique(shard).tolist():
                rows = np.flatnonzero(shard == own)
                step = np.arange(size[rows].sum()) - np.repeat(np.cumsum(size[rows]) - size[rows], size[rows])
                known[np.repeat(base[rows], size[rows]) + step] = shards.load(folder, own, "ids")[np.repeat(end[rows] - size[rows], size[rows]) + step]
            n = size[which]
            step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
            cuts = np.concatenate([[0], np.cumsum(B.doc_sums(n, doc, batch.num_rows))]).astype(np.int32)
            ids = pa.ListArray.from_arrays(cuts, known[np.repeat(base[which], n) + step])
            yield pa.RecordBatch.from_arrays([*batch.columns[:place], ids], names=[*map(str, range(place)), "ids"])

    plain = docs.select([F.col(f"`{c}`").alias(str(i)) for i, c in enumerate(docs.columns)] + [text.alias("_text")])
    schema = ", ".join(f"`{i}` {f.dataType.simpleString()}" for i, f in enumerate(docs.schema.fields)) + ", ids array<int>"
    return plain.mapInArrow(write, schema).toDF(*docs.columns, "ids")


def decode(encoded: DataFrame, table: PieceTable, ids_col: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the ids spell; no ids, or null, give the empty text."""
    size = max([i for i, _, _ in table.rows] + table.byte_ids + [table.unknown_id]) + 1
    spelling = [""] * size
    for i, piece, _ in table.rows:
        spelling[i] = piece.replace(SPACE, " ").encode().hex()
    for byte, i in enumerate(table.byte_ids):
        spelling[i] = f"{byte:02x}"
    known = F.split(F.lit(",".join(spelling)), ",")
    spelled_out = F.unhex(F.array_join(F.transform(ids_col, lambda i: F.get(known, i)), "")).cast("string")
    return encoded.withColumn("decoded", F.coalesce(F.substring(spelled_out, 2, 2**31 - 1), F.lit("")))


def document_pieces(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Piece ids of every whole document, and whether decoding them gives the text back."""
    table = read_pieces(model or default_model())
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    both = decode(encode(docs, table), table)
    return both.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids",
                       F.col("decoded").eqNullSafe(F.coalesce("text", F.lit(""))).alias("restored"))
