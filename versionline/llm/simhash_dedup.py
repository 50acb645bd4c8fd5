"""Near-duplicate documents by SimHash, with candidates from a pigeonring.

Two 64-bit fingerprints at most `d` bits apart are found without comparing all
pairs.  Lay the bits out as a ring of `m` segments.  If the whole ring differs
in at most `d` bits, there is a segment from which every chain of `l`
consecutive segments differs in at most `l * d / m` bits (Qin and Xiao,
"Pigeonring", VLDB 2018).  Chains whose budget is below one bit must agree
exactly, and the chains after them may hold a single difference, so one half of
that stretch agrees as well.  Those agreeing bits are the join key; the rest of
the chain budgets prune the candidates before the full distance is checked.

Only distinct fingerprints are joined, so a group of exact copies of any size
is one row there.  A fingerprint has a bounded number of others within `d`
bits, which bounds the links it can get.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionline.llm.common import read_table
from versionline.operators.components import connected_components
from versionline.sources.sinks import materialize

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEGMENTS = 8
_SEGMENT_BITS = 64 // SEGMENTS
#: Shingles whose bits are counted at once; bounds memory for long texts.
_CHUNK = 1 << 15


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text as a signed 64-bit number."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(found))
    cuts = zip(starts[: len(found) - size + 1].tolist(), ends[size - 1 :].tolist(), strict=True)
    hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in cuts], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), _CHUNK):
        part = hashes[at : at + _CHUNK].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(2 * ones > len(hashes), bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, others: tuple[str, ...] = ()) -> DataFrame:
    """(doc_id, fingerprint) of every row of `docs` (doc_id, text), with its
    columns `others`."""
    rows = docs.select(F.col("doc_id").cast("long"), "text", *others)
    schema = ", ".join(["doc_id long", "fingerprint long", *(f"{name} {rows.schema[name].dataType.simpleString()}" for name in others)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), prints, *batch.columns[2:]], ["doc_id", "fingerprint", *others])

    return rows.mapInArrow(run, schema)


def _chain_budgets(max_distance: int) -> list[int]:
    return [length * max_distance // SEGMENTS for length in range(1, SEGMENTS + 1)]


def _top_bits(start: int, count: int) -> int:
    """A signed 64-bit mask of `count` bits after the first `start`."""
    mask = ((1 << count) - 1) << (64 - start - count)
    return mask - (1 << 64) if mask >> 63 else mask


def links(prints: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs of distinct fingerprints at most `max_distance` bits apart.

    `prints` has one row per distinct `fingerprint`, with its `node`; the
    result names the nodes, as (u, v).
    """
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {SEGMENTS - 1}")
    budgets = _chain_budgets(max_distance)
    exact = budgets.count(0) * _SEGMENT_BITS
    single = budgets.count(1) * _SEGMENT_BITS
    halves = [(0, single // 2), (single // 2, single - single // 2)] if single else [(0, 0)]
    masks = [_top_bits(0, exact) | (_top_bits(exact + at, n) if n else 0) for at, n in halves]
    turned = prints.select("node", "fingerprint", F.explode(F.sequence(F.lit(0), F.lit(SEGMENTS - 1))).alias("turn")).withColumn(
        "ring",
        F.expr(f"shiftleft(fingerprint, turn * {_SEGMENT_BITS}) | shiftrightunsigned(fingerprint, 64 - turn * {_SEGMENT_BITS})"),
    )
    keys = F.array(*[F.struct(F.lit(i).alias("half"), F.col("ring").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)])
    keyed = turned.withColumn("key", F.explode(keys)).select("node", "ring", "turn", "key.half", "key.bits")
    a, b = keyed.alias("a"), keyed.alias("b")
    apart = F.col("a.ring").bitwiseXOR(F.col("b.ring"))
    near = F.col("a.node") < F.col("b.node")
    for length, budget in enumerate(budgets, 1):
        near &= F.bit_count(apart.bitwiseAND(F.lit(_top_bits(0, length * _SEGMENT_BITS)))) <= budget
    same_key = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("turn", "half", "bits")]
    return a.join(b, same_key[0] & same_key[1] & same_key[2] & near).select(F.col("a.node").alias("u"), F.col("b.node").alias("v")).distinct()


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE, others: tuple[str, ...] = ()) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked.

    Returns one row per row of `docs` (doc_id, text): doc_id, fingerprint
    (long) and component_id, the smallest doc_id reachable over links of at
    most `max_distance` bits.  NULL, empty and blank texts have fingerprint
    zero and are linked like others.  Repeated rows are kept.  A NULL doc_id
    takes part but never names a group unless the group has no other.  Columns
    of `docs` named in `others` are added to the result.
    """
    prints = materialize(fingerprints(docs, shingle_words, others))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    groups = connected_components(links(distinct.where("node IS NOT NULL"), max_distance))
    named = distinct.join(groups, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id", *others)


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and its group of
    near duplicates, named by the smallest doc_id in it."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
