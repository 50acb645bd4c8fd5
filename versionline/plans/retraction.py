"""Taking faulty feed batches back out of a merged history."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionline.operators import merge as M
from versionline.operators.skew import lookup_join
from versionline.plans.feed import read_if_present
from versionline.sources import materialize, new_folder, read_batches, read_history, read_updates, write_snapshot

_RETRACTED = "batch_id bigint"


def with_resends(batch_ids: DataFrame, batches: DataFrame) -> DataFrame:
    """`batch_ids` (batch_id) and every batch that re-sends one of them, directly
    or through another re-send, by the manifest `batches`."""
    found = newest = materialize(batch_ids.select("batch_id").distinct())
    resends = batches.where("replay_of IS NOT NULL").select(F.col("batch_id").alias("resend"), F.col("replay_of").alias("batch_id"))
    while not newest.isEmpty():
        named = resends.join(newest, "batch_id").select(F.col("resend").alias("batch_id")).distinct()
        newest = materialize(named.join(found, "batch_id", "left_anti"))
        found = found.unionByName(newest)
    return found


def without_retracted(spark: SparkSession, updates: DataFrame, state_dir: str) -> DataFrame:
    """The feed rows that merges may still use: those of batches not recorded as
    retracted in `state_dir`."""
    retracted = read_if_present(spark, os.path.join(state_dir, "retracted", "*"), _RETRACTED)
    return updates if retracted is None else updates.join(retracted.distinct(), "batch_id", "left_anti")


def retract_batches(
    spark: SparkSession, merged: DataFrame, history: DataFrame, updates: DataFrame, batches: DataFrame, batch_ids: DataFrame, state_dir: str
) -> DataFrame:
    """The merged history as if `batch_ids` and their re-sends had never arrived.

    `merged` is the timeline merge of `updates` into `history`, less what
    `state_dir` records as retracted before.  Only clients that the batches
    report are merged again, from their stored rows and their other reports; a
    client reported nowhere else gets back exactly its stored rows.  All others
    are copied.  The batches are recorded in `state_dir` first, so a run that is
    stopped can be repeated, and the new history goes to a new folder.
    """
    gone = with_resends(batch_ids, batches)
    gone.write.parquet(os.path.join(state_dir, "retracted", uuid.uuid4().hex))
    clients = materialize(M.accepted_updates(updates).join(gone, "batch_id", "left_semi").select("Id").distinct())
    reports = lookup_join(without_retracted(spark, updates, state_dir), clients, ["Id"], "left_semi")
    again = M.scd2_merge_timeline(lookup_join(history, clients, ["Id"], "left_semi"), reports)
    kept = lookup_join(merged, clients, ["Id"], "left_anti")
    return write_snapshot(kept.unionByName(again), new_folder(spark, "history/retracted"))


def most_resent_batch(updates: DataFrame, batches: DataFrame) -> DataFrame:
    """(batch_id) of the original batch with rows in the feed that most manifest
    rows re-send; of equals, the smallest id."""
    resends = batches.where("replay_of IS NOT NULL")
    originals = updates.select("batch_id").distinct().join(resends.select("batch_id"), "batch_id", "left_anti")
    counts = resends.groupBy(F.col("replay_of").alias("batch_id")).agg(F.count("*").alias("resends"))
    return originals.join(counts, "batch_id", "left").orderBy(F.desc_nulls_last("resends"), "batch_id").select("batch_id").limit(1)


def retract_feed_batch(spark: SparkSession, base_dir: str, state_dir: str | None = None, batch_id: int | None = None) -> DataFrame:
    """The history after the whole feed was merged and one faulty batch was taken
    back out (default: the one re-sent most often), with all its re-sends."""
    history, updates, batches = read_history(spark, base_dir), read_updates(spark, base_dir), read_batches(spark, base_dir)
    state_dir = state_dir or new_folder(spark, "retractions")
    faulty = most_resent_batch(updates, batches) if batch_id is None else spark.createDataFrame([(batch_id,)], _RETRACTED)
    merged = write_snapshot(M.scd2_merge_timeline(history, without_retracted(spark, updates, state_dir)), new_folder(spark, "history/timeline"))
    return retract_batches(spark, merged, history, updates, batches, faulty, state_dir)
