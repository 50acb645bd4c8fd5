"""Removal of long passages that occur in an earlier document.

The words of the corpus form a de Bruijn graph: every run of `span_words`
consecutive words is an edge from its first words to its last ones, and
consecutive runs of a document form a path.  An edge that occurs in several
documents is repeated text.

1. *Sketch.*  Every document yields the smallest hash of the `ANCHOR_WORDS`-word
   pieces in each of its runs.  Equal runs have equal smallest pieces, so only
   runs whose piece occurs in another text can be repeated edges; this sieve
   loses none and spares the rest of the corpus the shuffle below.
2. *Edges.*  The remaining runs are grouped by hash.  The smallest (document,
   position) of an edge is its source coordinate.
3. *Paths.*  Joined back to their sources, consecutive edges that continue
   both in the document and at the source compact into one nonbranching path.
4. *Verification.*  Each edge also carries 32 bits of a second, independent hash,
   which have to agree with those at its source coordinate.

Exact copies of whole texts are found by digest and take no part in 2 and 3, so
a group of copies of any size costs one row per copy.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from versionline.llm.common import BLANK, read_table
from versionline.sources.sinks import new_folder, write_snapshot

SPAN_WORDS = 50
ANCHOR_WORDS = 16
_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
#: Odd, so invertible modulo 2^64: the bases of the two rolling hashes.
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """base^i and base^-i modulo 2^64 for i below `size`."""
    rows = []
    for factor in (base, pow(base, -1, 1 << 64)):
        row = np.full(size, factor, np.uint64)
        row[0] = 1
        rows.append(np.multiply.accumulate(row))
    return rows[0], rows[1]


def run_hashes(hashes: np.ndarray, length: int, base: int = _BASES[0]) -> np.ndarray:
    """A hash of every run of `length` consecutive word hashes."""
    n = len(hashes)
    if n < length:
        return np.empty(0, np.uint64)
    up, down = _powers(base, 1 << max(10, n.bit_length()))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(hashes * up[:n], out=sums[1:])
    mixed = (sums[length:] - sums[:-length]) * down[: n - length + 1]
    mixed ^= mixed >> np.uint64(32)
    return mixed * np.uint64(_BASES[1])


def _word_hashes(found: list[bytes]) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(word) for word in found], np.uint64)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every `width` consecutive values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def _anchors(hashes: np.ndarray, span_words: int) -> np.ndarray:
    """Per run of `span_words` words, the smallest hash of its pieces."""
    size = min(ANCHOR_WORDS, span_words)
    return _smallest(run_hashes(hashes, size), span_words - size + 1).view(np.int64)


def _sketches(docs: DataFrame, span_words: int) -> DataFrame:
    """(doc_id, n_words, digest, anchors) of every document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, anchors = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                found = (text.as_py() or b"").split()
                sizes.append(len(found))
                digests.append(xxhash.xxh3_128_digest(b" ".join(found)))
                anchors.append(np.unique(_anchors(_word_hashes(found), span_words)) if len(found) >= span_words else [])
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(anchors, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "digest", "anchors"])

    return docs.mapInArrow(run, "doc_id long, n_words long, digest binary, anchors array<long>")


def _edges(marked: DataFrame, span_words: int) -> DataFrame:
    """(edge, proof, doc_id, at) of the runs of (doc_id, text, anchors) whose
    smallest piece is among `anchors`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, anchors in zip(batch.column(0), batch.column(1).cast(pa.binary()), batch.column(2), strict=True):
                hashes = _word_hashes(text.as_py().split())
                at = np.flatnonzero(np.isin(_anchors(hashes, span_words), anchors.values.to_numpy()))
                edge, proof = (run_hashes(hashes, span_words, base)[at] for base in _BASES)
                proof = (proof >> np.uint64(32)).astype(np.uint32)
                columns = [pa.array(edge.view(np.int64)), pa.array(proof.view(np.int32)), pa.array(np.full(len(at), doc_id.as_py(), np.int64)), pa.array(at.astype(np.int32))]
                yield pa.RecordBatch.from_arrays(columns, ["edge", "proof", "doc_id", "at"])

    return marked.mapInArrow(run, "edge long, proof int, doc_id long, at int")


def _paths(edges: DataFrame, span_words: int) -> DataFrame:
    """Compact repeated edges into paths: (doc_id, start, length) in words with
    their source (source_id, source_start)."""
    first = edges.groupBy("edge").agg(F.min(F.struct("doc_id", "at", "proof")).alias("source"), F.max("doc_id").alias("last"))
    first = first.where(F.col("source.doc_id") < F.col("last")).select("edge", "source")
    repeated = edges.join(first, "edge").where((F.col("source.doc_id") < F.col("doc_id")) & (F.col("source.proof") == F.col("proof")))
    along = Window.partitionBy("doc_id").orderBy("at")
    offset = F.struct("source.doc_id", (F.col("source.at") - F.col("at")).alias("shift"))
    steps = repeated.select("doc_id", "at", offset.alias("origin")).select(
        "*", F.lag("at").over(along).alias("at_before"), F.lag("origin").over(along).alias("origin_before")
    )
    goes_on = (F.col("at") == F.col("at_before") + 1) & (F.col("origin") == F.col("origin_before"))
    numbered = steps.withColumn("path", F.sum(F.when(goes_on, 0).otherwise(1)).over(along))
    return (
        numbered.groupBy("doc_id", "path")
        .agg(F.min("at").alias("start"), (F.max("at") - F.min("at") + span_words).alias("length"), F.min("origin").alias("origin"))
        .select("doc_id", "start", "length", F.col("origin.doc_id").alias("source_id"), (F.col("start") + F.col("origin.shift")).alias("source_start"))
    )


def repeated_passages(docs: DataFrame, span_words: int = SPAN_WORDS) -> DataFrame:
    """Where documents repeat `span_words` words or more of an earlier one.

    Returns (doc_id, start, length, source_id, source_start), counted in words;
    passages of one document may overlap.  "Earlier" means a smaller doc_id.
    Documents without a doc_id, and rows that share a doc_id but not a text,
    are neither searched nor used as sources.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    spark = docs.sparkSession
    sketches = write_snapshot(_sketches(texts, span_words), new_folder(spark, "passage_sketches"))
    known = (
        sketches.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("digest").alias("digest"), F.max("digest").alias("other"), F.first("n_words").alias("n_words"), F.first("anchors").alias("anchors"))
        .where(f"digest = other AND n_words >= {span_words}")
    )
    by_text = known.groupBy("digest").agg(F.min(F.struct("doc_id", "anchors")).alias("first"))
    copies = (
        known.join(by_text.select("digest", F.col("first.doc_id").alias("source_id")), "digest")
        .where("source_id < doc_id")
        .select("doc_id", F.lit(0).alias("start"), F.col("n_words").cast("int").alias("length"), "source_id", F.lit(0).alias("source_start"))
    )
    pieces = by_text.select("first.doc_id", F.explode("first.anchors").alias("anchor"))
    shared = pieces.groupBy("anchor").agg(F.count("*").alias("texts")).where("texts > 1")
    marked = pieces.join(shared, "anchor", "left_semi").groupBy("doc_id").agg(F.collect_list("anchor").alias("anchors"))
    edges = write_snapshot(_edges(texts.join(marked, "doc_id"), span_words), new_folder(spark, "passage_edges"))
    return copies.unionByName(_paths(edges, span_words))


def _cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """`text` without the words in `spans` (start, length), and their number.
    All other characters stay as they are."""
    words = [match.start() for match in _WORD.finditer(text)]
    gone = np.zeros(len(words) + 1, bool)
    for start, length in spans:
        gone[start : start + length] = True
    gone[-1] = False
    edges = np.flatnonzero(np.diff(gone, prepend=False)).tolist()
    places = [*words, len(text)]
    kept, at = [], 0
    for start, end in zip(edges[::2], edges[1::2], strict=True):
        kept.append(text[at : places[start]])
        at = places[end]
    return b"".join([*kept, text[at:]]), int(gone.sum())


def _shortened(docs: DataFrame, span_words: int) -> DataFrame:
    """(row, text, n_removed): each row of `docs`, with what is left of its text."""
    spans = repeated_passages(docs, span_words).groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    rows = docs.select(F.struct("*").alias("row"), "doc_id")

    @F.pandas_udf("text string, n_removed long")
    def cut(texts, spans):
        import pandas as pd

        done = [(t, 0) if s is None or t is None else _cut(t.encode(), [(x["start"], x["length"]) for x in s]) for t, s in zip(texts, spans, strict=True)]
        return pd.DataFrame({"text": [t if isinstance(t, str) or t is None else t.decode() for t, _ in done], "n_removed": [n for _, n in done]})

    return rows.join(spans, "doc_id", "left").select("row", cut("row.text", "spans").alias("cut")).select("row", "cut.*")


def remove_repeated_passages(docs: DataFrame, span_words: int = SPAN_WORDS) -> DataFrame:
    """Cut every word covered by a run of `span_words` words that also occurs in
    a document with a smaller doc_id.

    Returns the columns of `docs` (doc_id, text and any others) with the
    shortened text, and n_removed, the number of words cut, in place of a column
    of that name.  Runs are judged on the input.  The earliest document keeps its
    text; a text that is cut whole becomes blank; NULL stays NULL.
    """
    kept = [name for name in docs.columns if name != "n_removed"]
    return _shortened(docs, span_words).select(*[F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in kept], "n_removed")


def shorten_repeated_passages(docs: DataFrame, span_words: int = SPAN_WORDS) -> DataFrame:
    """Like `remove_repeated_passages`, with the columns of `docs` only."""
    return _shortened(docs, span_words).select(*[F.col("text") if name == "text" else F.col("row")[name].alias(name) for name in docs.columns])


def _single_spaced(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), f"{BLANK}+", " "))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its word count, the words cut from it because an
    earlier document has them, and a digest of the words left."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    plain = kept.select("doc_id", "n_removed", _single_spaced(F.col("text")).alias("kept"))
    left = F.when(F.col("kept") == "", 0).otherwise(F.length("kept") - F.length(F.replace("kept", F.lit(" "), F.lit(""))) + 1)
    return plain.select("doc_id", (left + F.col("n_removed")).cast("long").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
