"""Secret scans judged by how widely each value is owned across the corpus.

Patterns find candidates in whole texts.  All candidates of the corpus are then counted by distinct
documents and distinct owners: a value that many owners hold is a copied example, one that few hold
looks like a live credential.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import bytetext as B
from visitlens.llm.tables import read, staged

KINDS = ("assign", "access", "hex", "key")  # also their order where two spans start together
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KEY = re.compile(r"[A-Za-z0-9+/_-]{24,}")

FOUND = "array<struct<kind:string,start:long,end:long,value:string>>"


def scan(text: str) -> list[tuple[str, int, int, str]]:
    """Candidates of a text as (kind, start, end, value), places in code points.

    ``assign`` is a named credential with a value of 8 characters or more, ``access`` an access key
    id, ``hex`` a run of 32 or more hexadecimal digits.  ``key`` is any other unbroken run of 24 or
    more characters that mixes capitals, small letters and digits, clear of the spans before.
    """
    found = []
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span(), m[0]) for m in HEX.finditer(text)]
    taken = [(start, end) for _, start, end, _ in found]
    for m in KEY.finditer(text):
        value = m[0]
        if (re.search("[0-9]", value) and re.search("[a-z]", value) and re.search("[A-Z]", value)
                and all(m.end() <= start or end <= m.start() for start, end in taken)):
            found.append(("key", *m.span(), value))
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0])))


def find_candidates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", owner_col: str = "source") -> DataFrame:
    """Per row: ``id``, ``owner``, ``code`` of the row's text and id, and ``found`` candidates, their values as hashes only."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string())]))
        for batch in B.pieces(batches, text=3):
            found = [[{"kind": kind, "start": start, "end": end, "value": hashlib.sha256(value.encode()).hexdigest()}
                      for kind, start, end, value in scan(t or "")] for t in batch.column(3).to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, kind)], names=["id", "owner", "code", "found"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(owner_col).cast("string").alias("owner"),
                       row_code(id_col, text_col).alias("code"), F.col(text_col).cast("string").alias("text"))
    return rows.mapInArrow(search, f"id {rows.schema['id'].dataType.simpleString()}, owner string, code long, found {FOUND}")


def row_code(id_col: str, text_col: str) -> Column:
    """A number that tells rows apart by id and text."""
    return F.xxhash64(F.col(id_col).cast("string"), F.col(text_col))


def ownership(candidates: DataFrame) -> DataFrame:
    """Per distinct value: how many documents and how many owners hold it; a null owner counts as one."""
    held = candidates.select("id", "owner", F.explode("found.value").alias("value"))
    by_owner = (held.groupBy("value", "owner", "id").agg(F.count("*").alias("n"))
                .groupBy("value", "owner").agg(F.count("*").alias("documents")))
    return by_owner.groupBy("value").agg(F.sum("documents").alias("documents"), F.count("*").alias("owners"))


def find_secrets(docs: DataFrame, max_owners: int = 4, id_col: str = "doc_id", text_col: str = "text",
                 owner_col: str = "source") -> DataFrame:
    """Per row: ``id``, ``code`` and ``spans`` with kind, start, end, documents, owners and ``live``.

    A value is live if at most ``max_owners`` owners hold it.  Spans of the kinds ``assign``,
    ``access`` and ``hex`` are always reported; those of kind ``key`` only if live.  Null and empty
    texts have no spans.  Repeated rows count once towards ownership and get equal spans.
    """
    candidates = staged(find_candidates(docs, id_col, text_col, owner_col), "secret-candidates")
    holders = ownership(candidates)
    one = F.struct("span.start", "order", "span.kind", "span.end", "documents", "owners",
                   (F.col("owners") <= max_owners).alias("live"))
    judged = (candidates.where(F.size("found") > 0).dropDuplicates(["code"])
              .select("code", F.explode("found").alias("span")).withColumn("value", F.col("span.value"))
              .withColumn("order", F.array_position(F.lit(list(KINDS)), F.col("span.kind")))
              .join(holders, "value").where((F.col("span.kind") != "key") | (F.col("owners") <= max_owners))
              .groupBy("code").agg(F.sort_array(F.collect_list(one)).alias("spans")))
    return candidates.select("id", "code").join(judged, "code", "left").select(
        F.col("id").alias(id_col), "code", F.coalesce("spans", F.array().cast(judged.schema["spans"].dataType)).alias("spans"))


def redact(docs: DataFrame, max_owners: int = 4, mark: str = "[secret]", id_col: str = "doc_id", text_col: str = "text",
           owner_col: str = "source") -> DataFrame:
    """The same rows and columns, every reported span of the text replaced by ``mark``.

    Overlapping spans become one mark.  Texts without spans stay as they are, null included.
    """
    spans = (find_secrets(docs, max_owners, id_col, text_col, owner_col).where(F.size("spans") > 0)
             .dropDuplicates(["code"]).select(F.col("code").alias("_code"), F.col("spans").alias("_spans")))
    text, none = F.col(text_col), F.struct(F.lit("").alias("done"), F.lit(0).cast("long").alias("at"))

    def cut(state: Column, span: Column) -> Column:
        before = F.when(span["start"] >= state["at"], F.concat(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mark)))
        return F.struct(F.concat(state["done"], F.coalesce(before, F.lit(""))).alias("done"),
                        F.greatest(state["at"], span["end"]).alias("at"))

    cleaned = F.aggregate("_spans", none, cut, lambda s: F.concat(s["done"], F.substring(text, s["at"] + 1, F.length(text))))
    joined = docs.withColumn("_code", row_code(id_col, text_col)).join(spans, "_code", "left")
    return joined.withColumn(text_col, F.when(F.col("_spans").isNull(), text).otherwise(cleaned)).select(docs.columns)


def joined_spans(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of secrets in every document; a document's source is its owner."""
    found = find_secrets(read(spark, data_dir, "documents").select("doc_id", "text", "source"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("spans", lambda s: s["kind"] != "key")
    return found.select("doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
                        F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
