"""Greedy word-piece lengths of documents, counted by an automaton without building any piece.

The vocabulary is a byte trie with two roots, one for pieces that start a word and one for
pieces that continue it.  Where a node has no edge for the next byte, its failure link leads to
the node reached after cutting off the longest pieces matched so far, and a stored number says
how many pieces that cuts.  Each word then costs a number of steps linear in its length.
A word that no starting piece fits begins with the blank as a piece of its own.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import bytetext as B
from visitlens.llm.pieces import SPACE, PieceTable, default_model, read_pieces
from visitlens.llm.tables import read

STARTS, CONTINUES = 0, 1


@dataclass(frozen=True)
class Automaton:
    """Sorted edges (node * 256 + byte) with their targets, and per node the failure link, the
    number of pieces it cuts, and the number still to cut when the word ends there (-1: none fit)."""

    edges: np.ndarray
    targets: np.ndarray
    link: np.ndarray
    cut: np.ndarray
    rest: np.ndarray

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Pieces of every span ``data[start:end]``; -1 where some part has no piece."""
        result = np.zeros(len(starts), np.int64)
        word, at, stop = np.arange(len(starts)), starts.astype(np.int64), ends
        node = np.full(len(starts), STARTS)
        while len(word):
            key = node * 256 + data[at]
            place = np.minimum(np.searchsorted(self.edges, key), len(self.edges) - 1)
            hit = self.edges[place] == key
            miss = ~hit
            result[word[miss]] += self.cut[node[miss]]
            node = np.where(hit, self.targets[place], self.link[node])
            at = at + hit
            stuck, over = node < 0, at == stop
            result[word[stuck]] = -1
            last = over & ~stuck
            rest = self.rest[node[last]]
            result[word[last]] = np.where(rest < 0, -1, result[word[last]] + rest)
            go = ~(stuck | over)
            word, at, stop, node = word[go], at[go], stop[go], node[go]
        return result


def build_automaton(starting: list[bytes], continuing: list[bytes], blank: int = 0) -> Automaton:
    """Trie, failure links and cut counts of a vocabulary, breadth first.

    ``blank`` is the number of pieces that spell the blank before a word by itself; 0 if none do.
    """
    children: list[dict[int, int]] = [{}, {}]
    piece = [False, False]
    for root, words in ((STARTS, starting), (CONTINUES, continuing)):
        for word in filter(None, words):
            node = root
            for byte in word:
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    children.append({})
                    piece.append(False)
                node = children[node][byte]
            piece[node] = True
    link, cut = [-1] * len(children), [0] * len(children)
    if blank:
        link[STARTS], cut[STARTS] = CONTINUES, blank
    queue = deque([STARTS, CONTINUES])
    while queue:
        parent = queue.popleft()
        for byte, node in children[parent].items():
            queue.append(node)
            if piece[node]:
                link[node], cut[node] = CONTINUES, 1
                continue
            back, pieces = link[parent], cut[parent]
            while back >= 0 and byte not in children[back]:
                back, pieces = link[back], pieces + cut[back]
            if back >= 0:
                link[node], cut[node] = children[back][byte], pieces
    rest = np.full(len(children), -1)
    rest[CONTINUES] = 0
    for start in range(2, len(children)):
        path, node = [], start
        while node >= 0 and rest[node] < 0:
            path.append(node)
            node = link[node]
        for node in reversed(path if node >= 0 else []):
            rest[node] = rest[link[node]] + cut[node]
    edges = np.array(sorted((n * 256 + b, t) for n, c in enumerate(children) for b, t in c.items()) or [(-1, -1)])
    return Automaton(edges[:, 0], edges[:, 1], np.array(link), np.array(cut), rest)


def vocabulary_automaton(table: PieceTable) -> Automaton:
    """The automaton of a piece table.  Its byte pieces, if any, spell characters that have no piece."""
    pieces = [piece for _, piece, _ in table.rows]
    single = [bytes([b]) for b in range(256)] if table.byte_ids else []
    blank = 1 if SPACE in pieces else len(SPACE.encode()) if single else 0
    return build_automaton([p[1:].encode() for p in pieces if p.startswith(SPACE)], [p.encode() for p in pieces] + single, blank)


def token_counts(docs: DataFrame, automaton: Automaton, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``n_words``, ``n_tokens`` and ``n_unknown`` words.

    A word with a part that no piece covers is one unknown token.  Null and empty texts have no
    words.  Repeated rows are counted each on their own, and other columns are not read.  Within
    a slice of the input every distinct word is walked through the automaton once.
    """
    shared = docs.sparkSession.sparkContext.broadcast(automaton)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in B.pieces(batches):
            data, offsets = B.flat(batch.column(1))
            starts, ends, doc = B.word_bounds(data, offsets)
            _, first, which = np.unique(B.Spans(data).hashes(starts, ends), return_index=True, return_inverse=True)
            tokens = shared.value.count(data, starts[first], ends[first])[which]
            n = batch.num_rows
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), np.bincount(doc, minlength=n).astype(np.int64),
                 B.doc_sums(np.abs(tokens), doc, n).astype(np.int64), B.doc_sums(tokens < 0, doc, n).astype(np.int64)],
                names=["id", "n_words", "n_tokens", "n_unknown"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = rows.mapInArrow(count, f"id {kind}, n_words long, n_tokens long, n_unknown long")
    return counted.withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Greedy piece counts of every whole document, over the vocabulary of a piece model."""
    return token_counts(read(spark, data_dir, "documents"), vocabulary_automaton(read_pieces(model or default_model())))
