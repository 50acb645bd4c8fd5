"""Score documents by cross-entropy difference.

Two models of character trigrams, one of a target set and one of the whole
corpus, share a vocabulary: all characters of the corpus and one unknown.  A
document's score is its mean loss per character under the target model less that
under the background model (Moore and Lewis, 2010): the lower, the more the text
resembles the target.

A character's chance after the two before it is

    p(c | ab) = (n(abc) + k p(c | b)) / (n(ab) + k),

and so on down to an equal chance for the whole vocabulary; a text starts after
two blanks of its own.  Both models leave out the document that is scored, so
none is judged by its own words.  Background counts are scaled to the size of the
target set, so that both models are smoothed alike.

All trigrams are counted exactly, in a table that grows with the corpus.  The
documents' trigrams, each once per document, are joined to it: the most frequent
ones, a bounded number, where the documents are, and only the rest by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from versionline.llm.common import read_table
from versionline.sources.sinks import new_folder, write_snapshot

#: Weight of the next shorter context, in counts.
BACK_OFF = 5.0
#: A trigram is one number, with so many bits per character; 0 stands for a blank
#: before the text.
_BITS = 21
_CHUNK = 1 << 20
#: Trigrams whose counts are sent to every task, about 100 bytes each.
FREQUENT = 400_000
_ROWS_AT_ONCE = 1 << 16
#: The parts of a trigram abc whose counts the chances need.
_PARTS = {"abc": lambda key: key, "ab": lambda key: key >> _BITS, "bc": lambda key: key & (1 << 2 * _BITS) - 1, "b": lambda key: (key >> _BITS) & (1 << _BITS) - 1, "c": lambda key: key & (1 << _BITS) - 1}


def _added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found, where = np.unique(keys, return_inverse=True)
    return found, np.bincount(where, counts, len(found)).astype(np.int64)


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """The different trigrams of a text, and how often each occurs."""
    found, text = [], text or ""
    for at in range(0, len(text), _CHUNK):
        part = text[max(0, at - 2) : at + _CHUNK]
        codes = np.frombuffer(part.encode("utf-32-le", "replace"), "<u4").astype(np.int64) + 1
        codes = codes if at else np.concatenate([[0, 0], codes])
        found.append(np.unique(codes[:-2] << 2 * _BITS | codes[1:-1] << _BITS | codes[2:], return_counts=True))
    keys, counts = (np.concatenate(parts) for parts in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
    return (keys, counts) if len(found) < 2 else _added_up(keys, counts)


def count_trigrams(docs: DataFrame) -> DataFrame:
    """(key, target, background): how often each trigram occurs in the target
    documents of `docs` (text, is_target), and in all."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(*trigrams(text), bool(mark)) for text, mark in zip(batch["text"].to_pylist(), batch["is_target"].to_pylist(), strict=True)]
            keys = np.concatenate([k for k, _, _ in found])
            counts = np.concatenate([n for _, n, _ in found])
            every, background = _added_up(keys, counts)
            _, target = _added_up(keys, np.concatenate([n * mark for _, n, mark in found]))
            yield pa.RecordBatch.from_arrays([pa.array(every), pa.array(target), pa.array(background)], ["key", "target", "background"])

    parts = docs.select("text", "is_target").mapInArrow(run, "key long, target long, background long")
    return parts.groupBy("key").agg(F.sum("target").alias("target"), F.sum("background").alias("background"))


def _with_parts(counts: DataFrame) -> DataFrame:
    """Add the counts of the parts of each trigram, as target_ab and so on."""
    mask = F.lit((1 << _BITS) - 1)
    parts = {"ab": F.shiftright("key", _BITS), "bc": F.col("key").bitwiseAND(F.lit((1 << 2 * _BITS) - 1)), "b": F.shiftright("key", _BITS).bitwiseAND(mask), "c": F.col("key").bitwiseAND(mask)}
    sums = [F.sum(model).over(Window.partitionBy(part)).alias(f"{model}_{name}") for name, part in parts.items() for model in ("target", "background")]
    return counts.select("key", F.col("target").alias("target_abc"), F.col("background").alias("background_abc"), *sums)


def _document_trigrams(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (row, doc_id, text, is_target) and different
    trigram, with the document's own counts of its parts.  A row without text
    has one row with a NULL key."""
    names = ["row", "doc_id", "is_target", "size", "key", *[f"own_{part}" for part in _PARTS]]

    def joined(batch: pa.RecordBatch, found: list[tuple[int, list[np.ndarray]]]) -> pa.RecordBatch:
        which = pa.array(np.repeat([at for at, _ in found], [len(columns[0]) for _, columns in found]))
        same = [batch[name].take(which) for name in ("row", "doc_id", "is_target")]
        size, key, *own = (np.concatenate(parts) for parts in zip(*(columns for _, columns in found), strict=True))
        return pa.RecordBatch.from_arrays([*same, pa.array(size), pa.array(key, mask=size == 0), *map(pa.array, own)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, rows = [], 0
            for at, text in enumerate(batch["text"].to_pylist()):
                keys, counts = trigrams(text)
                own = []
                for part in _PARTS.values():
                    _, where = np.unique(part(keys), return_inverse=True)
                    own.append(np.bincount(where, counts)[where].astype(np.int32))
                columns = [np.full(len(keys), counts.sum()), keys, *own]
                found.append((at, columns if len(keys) else [np.zeros(1, c.dtype) for c in columns]))
                rows += len(found[-1][1][0])
                if rows >= _ROWS_AT_ONCE:
                    yield joined(batch, found)
                    found, rows = [], 0
            if found:
                yield joined(batch, found)

    return docs.select("row", "doc_id", "text", "is_target").mapInArrow(
        run, "row long, doc_id long, is_target boolean, size long, key long, " + ", ".join(f"own_{part} int" for part in _PARTS)
    )


def _loss(model: str, own: Column, total: int, scale: float, vocabulary: int) -> Column:
    """The summed loss of a trigram in a document; `own` says whether the model
    has counted the document."""
    left = lambda part: (F.col(f"{model}_{part}") - F.when(own, F.col(f"own_{part}")).otherwise(0)) * scale
    everything = (F.lit(total) - F.when(own, F.col("size")).otherwise(0)) * scale
    chance = F.lit(1.0 / vocabulary)
    for part, context in (("c", everything), ("bc", left("b")), ("abc", left("ab"))):
        chance = (left(part) + BACK_OFF * chance) / (context + BACK_OFF)
    return -F.log(chance) * F.col("own_abc")


def _joined(found: DataFrame, counts: DataFrame, rows: int, frequent: int) -> DataFrame:
    """The documents' trigrams with their counts."""
    if rows <= frequent:
        return found.join(F.broadcast(counts), "key", "left")
    # Fewer than `frequent` trigrams occur more often than this.
    often = counts.agg(F.percentile_approx("background_abc", 1 - frequent / rows, 10_000)).first()[0]
    near = found.join(F.broadcast(counts.where(F.col("background_abc") > often)), "key", "left")
    settled = F.col("key").isNull() | F.col("background_abc").isNotNull()
    rare = near.where(~settled).select(found.columns).join(counts.where(F.col("background_abc") <= often), "key")
    return near.where(settled).unionByName(rare)


def marked_documents(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """`docs` (doc_id, text) with `is_target`: whether `target_ids` names the document."""
    marks = target_ids.select(F.col("doc_id").cast("long")).where("doc_id IS NOT NULL").distinct().withColumn("is_target", F.lit(True))
    # The few marks of each part are held in memory, so that texts are not sorted.
    marked = docs.select(F.col("doc_id").cast("long"), "text").join(marks.hint("shuffle_hash"), "doc_id", "left")
    return marked.withColumn("is_target", F.col("is_target").isNotNull())


def cross_entropy_difference(docs: DataFrame, target_ids: DataFrame, frequent: int = FREQUENT) -> DataFrame:
    """Score documents (doc_id, text) against those named in `target_ids`.

    Returns (doc_id, n_chars, target_loss, background_loss, score), losses per
    character in nats.  Empty and NULL texts have n_chars 0 and NULL losses.
    Repeated rows are scored each by itself.  If no target document has text, the
    target model gives all characters equal chances.
    """
    marked = marked_documents(docs, target_ids)
    counts = write_snapshot(_with_parts(count_trigrams(marked)), new_folder(docs.sparkSession, "trigrams"))
    last = F.col("key").bitwiseAND(F.lit((1 << _BITS) - 1))
    sums = counts.agg(F.count("*"), F.sum("target_abc"), F.sum("background_abc"), F.count_distinct(last)).first()
    rows, target, background, characters = (value or 0 for value in sums)
    scale = target / background if target else 1.0
    losses = [_loss("target", F.col("is_target"), target, 1.0, characters + 1), _loss("background", F.lit(True), background, scale, characters + 1)]
    found = _joined(_document_trigrams(marked.withColumn("row", F.monotonically_increasing_id())), counts, rows, frequent)
    sums = found.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("size").alias("n_chars"), *[F.sum(loss).alias(name) for loss, name in zip(losses, ("target", "background"), strict=True)])
    means = [F.try_divide(F.col(name), F.col("n_chars")).alias(f"{name}_loss") for name in ("target", "background")]
    return sums.select("doc_id", "n_chars", *means).withColumn("score", F.col("target_loss") - F.col("background_loss"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document scored against those labelled as good."""
    good = read_table(spark, tables_dir, "labels").where("quality = 1")
    return cross_entropy_difference(read_table(spark, tables_dir, "documents"), good)
