"""Jobs over the raw change feed: ingestion into a clean update log,
classification of reports against the stored timeline, and lateness."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from versionline.functions.dates import day_first_date
from versionline.operators import merge as M
from versionline.plans.audits import manifest_issues
from versionline.sources import new_folder, read_batches, read_history, read_updates, write_snapshot

CONTENT = ["Id", "firstName", "lastName", "address", "movedIn"]
UPDATE_COLUMNS = [*CONTENT, "batch_id", "captured_at"]


def late_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted feed rows dated before the client's latest valid stored start,
    with that start's text."""
    history, updates = read_history(spark, base_dir), read_updates(spark, base_dir)
    latest = (
        history.withColumn("d", day_first_date("movedIn"))
        .where(F.col("d").isNotNull())
        .groupBy("Id")
        .agg(F.max(F.struct("d", "movedIn")).alias("w"))
        .select("Id", F.col("w.d").alias("latest_d"), F.col("w.movedIn").alias("latest_stored"))
    )
    rows = M.accepted_updates(updates).withColumn("d", day_first_date("movedIn"))
    return rows.join(latest, "Id").where(F.col("d") < F.col("latest_d")).select(*UPDATE_COLUMNS, "latest_stored")


def classify_updates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed row labelled by what it does to the client's timeline:
    rejected, new_key, replay, backdate, restate, late_arrival or later_move."""
    return classify(read_history(spark, base_dir), read_updates(spark, base_dir))


def classify(history: DataFrame, updates: DataFrame) -> DataFrame:
    """Label each update row by its effect on the stored timeline (see
    `classify_updates`); per-client lookups use only calendar-bounded
    summaries of the history, joined back on (client, day) or (client, address)."""
    stored = history.withColumn("d", day_first_date("movedIn")).where(F.col("d").isNotNull())
    rows = updates.withColumn("d", day_first_date("movedIn"))

    # Per client: the latest stored date.
    latest = stored.groupBy("Id").agg(F.max("d").alias("latest_d"))
    # Per client and address: stored dates, to find replays (same date) and
    # backdates (a later date).
    addr_days = stored.where(F.col("address").isNotNull()).select("Id", "address", "d").dropDuplicates()
    addr_last = addr_days.groupBy("Id", "address").agg(F.max("d").alias("addr_latest_d"))
    replays = addr_days.withColumn("is_replay", F.lit(True))

    # The stored address in force at each report date: over one timeline per
    # client of stored days (greatest address per day) and the distinct report
    # days, carry the last stored address forward.  Both sides are bounded per
    # client by the calendar.
    stored_days = stored.groupBy("Id", "d").agg(F.max(F.struct("address")).alias("addr"))
    report_days = rows.where(F.col("Id").isNotNull() & F.col("d").isNotNull()).select("Id", "d").dropDuplicates()
    timeline = stored_days.withColumn("kind", F.lit(0)).unionByName(
        report_days.withColumn("kind", F.lit(1)), allowMissingColumns=True
    )
    upto = Window.partitionBy("Id").orderBy("d", "kind").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    asof = (
        timeline.withColumn("prior", F.last("addr", ignorenulls=True).over(upto))
        .where(F.col("kind") == 1)
        .select("Id", "d", F.col("prior.address").alias("prior_address"))
    )

    x = (
        rows.join(latest, "Id", "left")
        .join(addr_last, ["Id", "address"], "left")
        .join(replays, ["Id", "address", "d"], "left")
        .join(asof, ["Id", "d"], "left")
    )
    kind = (
        F.when(F.col("Id").isNull() | F.col("d").isNull(), "rejected")
        .when(F.col("latest_d").isNull(), "new_key")
        .when(F.col("is_replay").isNotNull(), "replay")
        .when(F.col("addr_latest_d") > F.col("d"), "backdate")
        .when(F.col("address") == F.col("prior_address"), "restate")
        .when(F.col("d") < F.col("latest_d"), "late_arrival")
        .otherwise("later_move")
    )
    return x.select(*UPDATE_COLUMNS, kind.alias("kind"))


# ------------------------------------------------------------ ingestion


def ingest_update_feed(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """The raw feed loaded into a clean, deduplicated update log, skipping
    re-sent batches.  The log goes to a new folder, or is continued in the
    `state_dir` of an earlier run."""
    return ingest_feed(
        spark, read_updates(spark, base_dir), read_batches(spark, base_dir), state_dir or new_folder(spark, "update_log")
    )


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """Parquet files under `path`, or None when nothing was written there yet."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def ingest_feed(spark: SparkSession, updates: DataFrame, batches: DataFrame, log_dir: str) -> DataFrame:
    """Append the not yet ingested batches of `updates` to the log at `log_dir`
    and return the whole log, one row per distinct report with its first batch
    and capture time.

    Rows the timeline merge rejects go to `log_dir/quarantine`; what is
    wrong with any batch of the feed or the manifest, empty and re-sent ones
    included, goes to `log_dir/manifest_check`, a full list for each run.  Re-sent batches
    (manifest rows with `replay_of`) are skipped, as are batches recorded in
    `log_dir/ingested`.  That record is written after the rows, so a run
    stopped in between ingests the same batches again into a fresh part, and
    the log's de-duplication absorbs the repeat.
    """
    run = new_folder(spark, "ingest_run").rsplit("/", 1)[-1]
    resent = batches.where(F.col("replay_of").isNotNull()).select("batch_id")
    todo = updates.join(resent, "batch_id", "left_anti")
    done = read_if_present(spark, os.path.join(log_dir, "ingested", "*"), "batch_id bigint")
    if done is not None:
        todo = todo.join(done, "batch_id", "left_anti")
    todo = write_snapshot(todo.select(*UPDATE_COLUMNS), os.path.join(log_dir, "staged", run))

    manifest_issues(updates, batches).where(F.col("issue") != "ok").write.parquet(
        os.path.join(log_dir, "manifest_check", run)
    )
    M.rejected_updates(todo).write.parquet(os.path.join(log_dir, "quarantine", run))
    part = (
        M.accepted_updates(todo)
        .groupBy(*CONTENT)
        .agg(F.min("batch_id").alias("first_batch_id"), F.min("captured_at").alias("first_captured_at"))
    )
    written = write_snapshot(part, os.path.join(log_dir, "rows", run))
    todo.select("batch_id").where(F.col("batch_id").isNotNull()).distinct().write.parquet(
        os.path.join(log_dir, "ingested", run)
    )
    log = spark.read.schema(written.schema).parquet(os.path.join(log_dir, "rows", "*"))
    return log.groupBy(*CONTENT).agg(
        F.min("first_batch_id").alias("first_batch_id"), F.min("first_captured_at").alias("first_captured_at")
    )
