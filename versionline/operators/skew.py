"""Joins and groupings by key that keep every task small: rows of a frequent key are
dealt over several tasks, and larger tables over more of them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

#: A key's pairs are dealt out in parts of about this many.
PAIRS_PER_PART = 1_000_000
#: A key's rows are dealt out in parts of about this many.
ROWS_PER_PART = 100_000
#: A task holds about this many rows while it sorts them.
ROWS_PER_TASK = 200_000
_LEFT, _RIGHT = "__vl_left", "__vl_right"


def _counts(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def _dealt(df: DataFrame, parts: DataFrame, keys: Sequence[str], own: str, other: str) -> DataFrame:
    """Deal the rows of keys in `parts` over their `own` parts by a hash of the
    row, and copy them to each `other` part.  `parts` names only frequent keys, so
    it is small."""
    row_hash = F.xxhash64(*[df[c] for c in df.columns])
    found = df.withColumn("__vl_hash", row_hash).join(F.broadcast(parts), list(keys), "left")
    mine, copies = F.pmod("__vl_hash", F.coalesce(own, F.lit(1))), F.explode(F.sequence(F.lit(0), F.coalesce(other, F.lit(1)) - 1))
    return found.withColumn(own, mine.cast("int")).withColumn(other, copies).drop("__vl_hash")


def product_join(left: DataFrame, right: DataFrame, keys: Sequence[str], pairs_per_part: int = PAIRS_PER_PART) -> DataFrame:
    """Inner equi-join on `keys` that deals each key's pairs over several tasks.

    The number of parts of a key follows from its rows on both sides, so no key
    is too large.  Both sides of a frequent key are split, and each part of one
    meets each part of the other, so few rows are copied for many pairs.  NULL
    keys never match, as in any equi-join.
    """
    keys, side = list(keys), max(1, int(pairs_per_part**0.5))
    sizes = _counts(left, keys, _LEFT).join(_counts(right, keys, _RIGHT), keys)
    large = sizes.where(F.col(_LEFT).cast("double") * F.col(_RIGHT) > pairs_per_part)
    parts = large.select(*keys, *[F.ceil(F.col(n) / side).cast("int").alias(n) for n in (_LEFT, _RIGHT)])
    split = _dealt(left, parts, keys, _LEFT, _RIGHT)
    return split.join(_dealt(right, parts, keys, _RIGHT, _LEFT), [*keys, _LEFT, _RIGHT]).drop(_LEFT, _RIGHT)


def lookup_join(rows: DataFrame, found: DataFrame, keys: Sequence[str], how: str, rows_per_part: int = ROWS_PER_PART) -> DataFrame:
    """Equi-join of many `rows` to few rows per key of `found`: "inner", "left",
    "left_semi" or "left_anti".  The rows of a frequent key are dealt over several
    tasks, and what is found for it is copied to each."""
    keys = list(keys)
    large = _counts(rows, keys, _LEFT).where(F.col(_LEFT) > rows_per_part)
    parts = large.select(*keys, F.ceil(F.col(_LEFT) / rows_per_part).cast("int").alias(_LEFT), F.lit(1).alias(_RIGHT))
    split = _dealt(rows, parts, keys, _LEFT, _RIGHT)
    return split.join(_dealt(found, parts, keys, _RIGHT, _LEFT), [*keys, _LEFT, _RIGHT], how).drop(_LEFT, _RIGHT)


def key_sizes(rows: DataFrame, keys: Sequence[str], mark: Column, most_rows: int = ROWS_PER_PART) -> tuple[int, list[Row]]:
    """The number of `rows`, and the keys with more than `most_rows` of them, each
    with the value of the aggregate `mark`.  The list is short: it has at most one
    entry for every `most_rows` rows."""
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(_LEFT), mark.alias("mark"))
    frequent = F.when(F.col(_LEFT) > most_rows, F.struct(*keys, "mark"))
    count, found = sizes.agg(F.coalesce(F.sum(_LEFT), F.lit(0)), F.collect_list(frequent)).first()
    return count, found


def one_of(keys: Sequence[str], found: Iterable[Row]) -> Column:
    """Whether a row has one of the `found` keys, NULLs equal."""
    same = [reduce(Column.__and__, [F.col(k).eqNullSafe(F.lit(row[k])) for k in keys]) for row in found]
    return reduce(Column.__or__, same, F.lit(False))


def together(rows: DataFrame, keys: Sequence[str], count: int, rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """`rows` with those of a key in one partition, in more partitions the more rows
    (`count`) there are.  Later steps by key, or by key and more, need no shuffle."""
    tasks, spark = -(-count // rows_per_task), rows.sparkSession
    # Spark merges small partitions only if their number is not given, and then by
    # bytes: for more rows than fill the cores once, tasks would grow with the table.
    if tasks <= min(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))):
        return rows.repartition(*keys)
    return rows.repartition(tasks, *keys)
