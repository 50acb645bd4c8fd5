"""Upkeep of the stored tables: repairing the history, joining accounts of one
client, and erasing clients."""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionline.functions.dates import day_first_date
from versionline.operators import merge as M
from versionline.plans.feed import read_if_present
from versionline.plans.lineage import readable_date
from versionline.sources import materialize, new_folder, read_history, write_snapshot
from versionline.spec import CLIENT_ADDRESS as SPEC

_ERASED = "Id bigint"


def repair_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored history rebuilt so that its audits find nothing.  It is written to
    a new folder, and rows that can't be repaired to quarantine."""
    history = read_history(spark, base_dir)
    repaired, unreadable = rebuilt_history(history)
    write_snapshot(unreadable, new_folder(spark, "quarantine/unreadable_history"))
    return write_snapshot(repaired, new_folder(spark, "history/repaired"))


def rebuilt_history(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The timelines that the rows of `history` tell, and the rows left out because
    their client or move date is unknown.  Stored ends and flags are not trusted."""
    date = F.when(F.col("Id").isNotNull(), readable_date(F.col("movedIn")))
    known = date.isNotNull()
    moves = history.where(known).withColumn("movedIn", F.date_format(date, "dd-MM-yyyy")).select(*SPEC.update_columns)
    return M.scd2_merge_timeline(history.limit(0), moves), history.where(~known)


def surviving_accounts(merged: DataFrame) -> DataFrame:
    """The account at the end of each merged account's chain, as (Id, survivor).

    `merged` (Id, into) names for each merged account the one it went into, which may
    have been merged itself.  Each step doubles the distance looked ahead, so a chain
    of n accounts takes log2(n) steps.  Accounts merged in a circle raise an error.
    """
    found = materialize(merged.select("Id", F.col("into").alias("survivor")).distinct())
    if not found.groupBy("Id").count().where("count > 1").isEmpty():
        raise ValueError("an account is merged into two others")
    longest = found.count()
    reach = 1
    while True:
        ahead = found.select(F.col("Id").alias("survivor"), F.col("survivor").alias("next"))
        if found.join(ahead, "survivor", "left_semi").isEmpty():
            return found
        if reach > longest:
            raise ValueError("accounts are merged in a circle")
        found = materialize(found.join(ahead, "survivor", "left").select("Id", F.coalesce("next", "survivor").alias("survivor")))
        reach *= 2


def merge_accounts(spark: SparkSession, history: DataFrame, merged: DataFrame) -> DataFrame:
    """One history for each client who had several accounts (see `surviving_accounts`).

    The moves of merged accounts are merged into the surviving account's timeline;
    rows without a valid move date only change their Id.  Other clients keep their
    rows.  The history and the table of survivors, which other tables need to follow
    the change, are written to new folders.
    """
    survivors = write_snapshot(surviving_accounts(merged), new_folder(spark, "surviving_accounts"))
    moved = history.join(survivors, "Id").withColumn("Id", F.col("survivor")).select(*SPEC.history_columns)
    valid = day_first_date("movedIn").isNotNull()
    timelines = M.scd2_merge_timeline(history.join(survivors, "Id", "left_anti"), moved.where(valid).select(*SPEC.update_columns))
    return write_snapshot(timelines.unionByName(moved.where(~valid)), new_folder(spark, "history/merged_accounts"))


def erase(tables: Mapping[str, tuple[DataFrame, str]], clients: DataFrame, out_dir: str, state_dir: str) -> DataFrame:
    """Write `tables` without the rows of `clients` (Id), and count what was removed.

    `tables` maps a name to a table and its column of clients.  Each is written to a
    folder of its name in `out_dir`.  The clients are recorded in `state_dir` first,
    so `without_erased` keeps them out of later feeds even if this run is stopped.
    Returns each client with the number of rows removed from each table, in columns
    named as the tables.
    """
    spark = clients.sparkSession
    listed = write_snapshot(clients.select("Id").where("Id IS NOT NULL").distinct(), os.path.join(state_dir, "erased", uuid.uuid4().hex))
    counts = listed.select("Id", *[F.lit(0).cast("bigint").alias(name) for name in tables])
    for name, (table, client) in tables.items():
        gone = listed.withColumnRenamed("Id", client)
        table.join(gone, client, "left_anti").select(*table.columns).write.parquet(os.path.join(out_dir, name))
        removed = table.select(client).join(gone, client, "left_semi").groupBy(F.col(client).alias("Id")).agg(F.count("*").alias("removed"))
        counts = counts.unionByName(removed.select("Id", *[(F.col("removed") if other == name else F.lit(0)).cast("bigint").alias(other) for other in tables]))
    return counts.groupBy("Id").agg(*[F.sum(name).alias(name) for name in tables])


def without_erased(spark: SparkSession, feed: DataFrame, state_dir: str, client: str = "Id") -> DataFrame:
    """The rows of a feed whose clients are not recorded as erased in `state_dir`."""
    erased = read_if_present(spark, os.path.join(state_dir, "erased", "*"), _ERASED)
    return feed if erased is None else feed.join(erased.distinct().withColumnRenamed("Id", client), client, "left_anti").select(*feed.columns)
