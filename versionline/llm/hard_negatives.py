"""Hard negatives for contrastive training: for an anchor and each of its
nearest rows of the same label, the most similar rows of other labels that are
still clearly less similar than that positive.

Scores are exact inner products of fixed-point vectors, by the method of the
Four Russians.  For each group of eight dimensions an anchor has a table of the
sums of all 256 subsets of its components.  The other row's components are cut
into bit planes, eight dimensions to a byte; each byte looks up one sum, and the
planes are added with a shift from one to the next.

Rows meet in blocks: every tile of rows with every block of anchors, each such
pair a group of its own.  Only the best rows per tile leave it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from versionline.sources.sinks import materialize

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative's score lies between these percentages of the positive's.
LOWEST, HIGHEST = 30, 90
ROWS_PER_TILE = 8192
ANCHORS_PER_BLOCK = 4096
#: Anchors whose tables are held at once.
_AT_ONCE = 64


def fixed_point_rows(rows: DataFrame, anchors: Column, scale: int = SCALE) -> DataFrame:
    """(vec_id, label, components, is_anchor) of the rows that take part.

    `rows` has vec_id, label and embedding.  A row with a NULL vec_id, label or
    vector, or with a NULL or non-finite component, takes no part.  A component
    x becomes floor(scale * x).  Of several rows with one vec_id, that with the
    greatest label, then vector, counts.  `anchors` is a condition on `rows`.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    found = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    found = found.select(F.col("vec_id").cast("long"), F.struct("label", whole.alias("components"), F.coalesce(anchors, F.lit(False)).alias("is_anchor")).alias("row"))
    return found.groupBy("vec_id").agg(F.max("row").alias("row")).select("vec_id", "row.*")


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows of `width` columns, short ones filled up with zeros."""
    lists = column.combine_chunks()
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False)
    filled = np.zeros((len(sizes), width), np.int64)
    filled[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy()
    return filled


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """Tables (group of eight dimensions, subset, anchor) of component sums."""
    count, width = anchors.shape
    groups = anchors.T.reshape(width // 8, 8, count)
    tables = np.zeros((width // 8, 256, count), np.int64)
    for bit in range(8):
        tables[:, 1 << bit : 2 << bit] = tables[:, : 1 << bit] + groups[:, bit, None]
    return tables


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """Bytes (plane, group of eight dimensions, row) of two's complement
    components, the sign's plane first."""
    bits = max(int(rows.max(initial=0)), -int(rows.min(initial=0)) - 1, 0).bit_length() + 1
    planes = [np.packbits((rows >> bit & 1).astype(np.uint8).reshape(len(rows), -1, 8), axis=2, bitorder="little")[:, :, 0].T for bit in range(bits - 1, -1, -1)]
    return np.stack(planes)


def scores(planes: np.ndarray, tables: np.ndarray) -> np.ndarray:
    """Inner products (row, anchor), by looking up and shifting only."""
    total = np.zeros((planes.shape[2], tables.shape[2]), np.int64)
    for nth, plane in enumerate(planes):
        total <<= 1
        for group, subsets in zip(plane, tables, strict=True):
            if nth:
                total += subsets[group]
            else:
                total -= subsets[group]
    return total


def _read_block(rows: pa.Table, anchors: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Row ids in ascending order, row labels, row vectors and anchor vectors."""
    rows = rows.sort_by("vec_id")
    longest = max((max(t["components"].combine_chunks().value_lengths().to_pylist(), default=0) for t in (rows, anchors)), default=0)
    width = max(8, -(-longest // 8) * 8)
    return rows["vec_id"].to_numpy(), rows["label"].to_numpy(), _matrix(rows["components"], width), _matrix(anchors["components"], width)


def _result(columns: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Table:
    joined = [np.concatenate(parts) if parts else np.zeros(0, np.int64) for parts in (zip(*columns, strict=True) if columns else [[]] * len(names))]
    return pa.table(dict(zip(names, joined, strict=True)), pa.schema([(name, pa.int64()) for name in names]))


def _best_positives(rows: pa.Table, anchors: pa.Table, most: int) -> pa.Table:
    """The best `most` rows of each anchor's label in one tile.  Anchors only
    meet rows of their own label here."""
    names = ["anchor_id", "positive_id", "positive_score"]
    if not len(rows) or not len(anchors):
        return _result([], names)
    ids, labels, vectors, wanted = _read_block(rows, anchors)
    anchor_ids, anchor_labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    found = []
    for label in np.intersect1d(labels, anchor_labels):
        same = np.flatnonzero(labels == label)
        planes, who = bit_planes(vectors[same]), np.flatnonzero(anchor_labels == label)
        for start in range(0, len(who), _AT_ONCE):
            some = who[start : start + _AT_ONCE]
            each = scores(planes, subset_sums(wanted[some]))
            for nth, anchor in enumerate(some):
                others = np.flatnonzero(ids[same] != anchor_ids[anchor])
                best = others[np.argsort(-each[others, nth], kind="stable")[:most]]
                found.append((np.full(len(best), anchor_ids[anchor]), ids[same][best], each[best, nth]))
    return _result(found, names)


def _best_negatives(rows: pa.Table, anchors: pa.Table, most: int, lowest: int, highest: int) -> pa.Table:
    """The best `most` rows of other labels in one tile, for each anchor and
    positive, within the bounds that the positive's score sets."""
    names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
    if not len(rows) or not len(anchors):
        return _result([], names)
    ids, labels, vectors, wanted = _read_block(rows, anchors)
    planes, count, found = bit_planes(vectors), len(ids), []
    about = anchors.select(["vec_id", "label", "positives"]).to_pylist()
    for start in range(0, len(about), _AT_ONCE):
        each = scores(planes, subset_sums(wanted[start : start + _AT_ONCE]))
        for nth, anchor in enumerate(about[start : start + _AT_ONCE]):
            bounds = [(-(-lowest * p["positive_score"] // 100), highest * p["positive_score"] // 100) for p in anchor["positives"]]
            score = each[:, nth]
            usable = np.flatnonzero((labels != anchor["label"]) & (score >= min(low for low, _ in bounds)) & (score <= max(high for _, high in bounds)))
            # Ascending keys: higher scores first, then smaller ids.
            keys = np.sort(usable - score[usable] * count)
            for positive, (low, high) in zip(anchor["positives"], bounds, strict=True):
                first, last = np.searchsorted(keys, [-high * count, (1 - low) * count])
                best = keys[first : max(first, min(last, first + most))] % count
                same = [np.full(len(best), value) for value in (anchor["vec_id"], positive["positive_id"], positive["positive_score"])]
                found.append((*same, ids[best], score[best]))
    return _result(found, names)


def _ranked(found: DataFrame, group: list[str], score: str, name: str, most: int) -> DataFrame:
    best = Window.partitionBy(*group).orderBy(F.desc(score), name)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)


def hard_negatives(
    rows: DataFrame,
    anchors: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    lowest: int = LOWEST,
    highest: int = HIGHEST,
    scale: int = SCALE,
    rows_per_tile: int = ROWS_PER_TILE,
    anchors_per_block: int = ANCHORS_PER_BLOCK,
) -> DataFrame:
    """For each anchor and each of its `positives` best other rows of the same
    label, the `negatives` best rows of other labels whose score lies between
    `lowest` and `highest` percent of the positive's.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score
    and negative_score.  Higher scores come first, ties by smaller vec_id.  An
    anchor without positives, or a positive without negatives in its bounds, has
    no row; fewer than asked for are all returned.  Vectors of unlike length are
    compared as if the shorter one went on with zeros.  Scores times
    `rows_per_tile` must fit into 63 bits.  See `fixed_point_rows` for rows that
    take no part.
    """
    found = materialize(fixed_point_rows(rows, anchors, scale))
    n_rows, n_anchors = found.agg(F.count("*"), F.count_if("is_anchor")).first()
    tiles, blocks = max(1, -(-n_rows // rows_per_tile)), max(1, -(-n_anchors // anchors_per_block))
    dealt = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    # Few groups of much work each: as many partitions as groups, up to a few per core.
    cores = max(found.sparkSession.sparkContext.defaultParallelism, int(found.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    parts = min(2 * tiles * blocks, 8 * cores)
    tiled = found.select("vec_id", "label", "components", dealt(tiles).alias("tile"), every(blocks).alias("block")).repartition(parts, "tile", "block").groupBy("tile", "block")

    def meet(of_anchors: DataFrame, best, schema: str) -> DataFrame:
        spread = of_anchors.select("*", every(tiles).alias("tile"), dealt(blocks).alias("block")).repartition(parts, "tile", "block")
        return tiled.cogroup(spread.groupBy("tile", "block")).applyInArrow(best, schema)

    wanted = found.where("is_anchor").drop("is_anchor")
    near = meet(wanted, lambda left, right: _best_positives(left, right, positives), "anchor_id long, positive_id long, positive_score long")
    near = _ranked(near, ["anchor_id"], "positive_score", "positive_id", positives)
    listed = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    far = meet(
        materialize(wanted.join(listed, "vec_id")),
        lambda left, right: _best_negatives(left, right, negatives, lowest, highest),
        "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long",
    )
    far = _ranked(far, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return far.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
