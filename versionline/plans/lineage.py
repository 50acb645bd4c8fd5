"""Where merged versions come from, when they were believed, and feed rows that
can be repaired."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from versionline.operators import merge as M
from versionline.operators.beliefs import believed_history
from versionline.sources import new_folder, read_batches, read_history, read_updates, write_snapshot
from versionline.spec import CLIENT_ADDRESS as SPEC


def merged_version_lineage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of the merged history with its origin: whether it was
    stored, how many feed rows report it, and the batch that did so first."""
    return traced_merge(read_history(spark, base_dir), read_updates(spark, base_dir), read_batches(spark, base_dir))


def traced_merge(history: DataFrame, updates: DataFrame, batches: DataFrame) -> DataFrame:
    """The timeline merge with `stored`, `feed_rows`, `first_batch_id` and `source` for
    each version.  A version's sources share its key, names, address and start (NULLs
    equal).  Batches without a manifest row count as the last to arrive."""
    manifest = batches.select("batch_id", "received_at", "source")
    arrival = F.struct(F.col("received_at").isNull().alias("unlisted"), "received_at", "batch_id", "source")
    reported = updates.join(manifest, "batch_id", "left").withColumn("arrival", arrival)
    # The merge traces versions itself, while all rows of a client are together.
    return M.scd2_merge_timeline(history, reported, arrival="arrival").select(
        *SPEC.history_columns, "stored", F.col("reports").alias("feed_rows"), F.col("first.batch_id").alias("first_batch_id"), F.col("first.source").alias("source")
    )


def bitemporal_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version the merged history ever held, with the period in which it
    was believed.  A feed row is known from the arrival of its batch on, or from
    its own capture where the manifest lacks the batch."""
    arrivals = read_batches(spark, base_dir).select("batch_id", "received_at")
    reports = read_updates(spark, base_dir).join(arrivals, "batch_id", "left")
    return believed_history(read_history(spark, base_dir), reports.withColumn("known_at", F.coalesce("received_at", "captured_at")))


def readable_date(text: Column) -> Column:
    """The day written day-month-year or year-month-day, with hyphens, a year of
    four digits and any spaces around it; NULL if it is no real day."""
    bare = F.trim(text)
    day_first = F.when(bare.rlike("^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"), F.try_to_date(bare, "d-M-yyyy"))
    year_first = F.when(bare.rlike("^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"), F.try_to_date(bare, "yyyy-M-d"))
    return F.coalesce(day_first, year_first)


def repair_updates(updates: DataFrame) -> DataFrame:
    """The feed rows that the timeline merge rejects, with `repaired_movedIn`: the
    move date as the merge reads it, NULL where it or the client is unknown."""
    date = F.when(F.col("Id").isNotNull(), readable_date(F.col("movedIn")))
    return M.rejected_updates(updates).drop("reason").withColumn("repaired_movedIn", F.date_format(date, "dd-MM-yyyy"))


def recover_rejected_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected feed rows with their repaired dates.  Writes the history merged
    with the recovered rows, and those that stay rejected to quarantine."""
    history, updates = read_history(spark, base_dir), read_updates(spark, base_dir)
    repaired = write_snapshot(repair_updates(updates), new_folder(spark, "repaired_updates"))
    recovered = repaired.where(F.col("repaired_movedIn").isNotNull())
    feed = M.accepted_updates(updates).unionByName(recovered.withColumn("movedIn", F.col("repaired_movedIn")).drop("repaired_movedIn"))
    write_snapshot(M.scd2_merge_timeline(history, feed), new_folder(spark, "history/recovered"))
    left = repaired.where(F.col("repaired_movedIn").isNull()).drop("repaired_movedIn")
    write_snapshot(left, new_folder(spark, "quarantine/unreadable_updates"))
    return repaired
