"""Streaming jobs over the change feed.

Each job reads the feed with `readStream` (Parquet files arriving in a
folder), checkpoints its progress (and state, if any) under a checkpoint folder, and
publishes through `foreachBatch`.

Publication is exactly-once without deleting anything: every attempt at an
epoch writes its parts to new folders tagged with the epoch and an attempt id,
then appends an index entry that commits them.  Readers take, per epoch, one
committed attempt; parts of an attempt that stopped before its commit are
never read.  An epoch replayed after a restart therefore neither loses nor
doubles rows.  An epoch writes only the clients that it touches.  The published
results do not depend on how the feed is split into micro-batches.  A job given the `state_dir` of an earlier run goes on from
there and reads only files that have arrived since.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from versionline.operators import merge as M
from versionline.operators.skew import lookup_join
from versionline.plans.feed import CONTENT, read_if_present
from versionline.plans.snapshots import CURRENT_COLUMNS, current_rows, upsert_current
from versionline.sources import UPDATES_SCHEMA, new_folder, read_batches, read_history
from versionline.sources.buckets import LAYERS_DDL, Buckets, LayeredTable
from versionline.sources.tables import table_path

_INDEX = f"epoch bigint, attempt string, layers {LAYERS_DDL}, committed_at timestamp"
_TAGS = ["_epoch", "_attempt"]


def read_feed_stream(
    spark: SparkSession, source: str, file_glob: str | None = None, files_per_trigger: int | None = None, schema: StructType = UPDATES_SCHEMA
) -> DataFrame:
    """The feed as a stream of Parquet files under `source` (a folder)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def table_stream(spark: SparkSession, tables_dir: str, name: str = "address_updates", schema: StructType = UPDATES_SCHEMA) -> DataFrame:
    """A table of a folder of tables (default: the feed), read as a stream.

    The table is a folder of files or a single file, on any file system that
    Spark reads.  A table that is missing or has no files raises an error."""
    path = table_path(tables_dir, name)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(place) or files.getContentSummary(place).getFileCount() == 0:
        raise FileNotFoundError(f"no feed files at {path}")
    if files.getFileStatus(place).isDirectory():
        return read_feed_stream(spark, path, schema=schema)
    return read_feed_stream(spark, tables_dir, file_glob=os.path.basename(path), schema=schema)


def run_to_end(stream_writer, checkpoint: str) -> None:
    query = stream_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _tag(epoch: int, attempt: str) -> str:
    return f"{epoch:012d}-{attempt}"


class Epoch:
    """One attempt at publishing one epoch."""

    def __init__(self, spark: SparkSession, out_dir: str, epoch: int):
        self.spark, self.out_dir, self.epoch = spark, out_dir, epoch
        self.attempt = uuid.uuid4().hex
        self.tag = _tag(epoch, self.attempt)

    def part(self, name: str, df: DataFrame, partition_by: tuple[str, ...] = ()) -> None:
        tagged = df.withColumn("_epoch", F.lit(self.epoch).cast("bigint")).withColumn("_attempt", F.lit(self.attempt))
        tagged.write.partitionBy(*partition_by).parquet(os.path.join(self.out_dir, name, f"step={self.tag}"))

    def publish(self, table: LayeredTable, rows: DataFrame, touched: DataFrame) -> None:
        """Write all rows of the touched clients over the published table, and commit."""
        self.commit(table.replace(rows, touched, os.path.join(self.out_dir, "published", self.tag)))

    def commit(self, table: LayeredTable | None = None) -> None:
        """Make the epoch's parts count, and the table that it publishes."""
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(self.epoch, self.attempt, table.layers if table else (), now)], _INDEX).write.parquet(
            os.path.join(self.out_dir, "index", self.tag)
        )


def _committed(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """One committed attempt per epoch (the last committed)."""
    index = read_if_present(spark, os.path.join(out_dir, "index", "*"), _INDEX)
    if index is None:
        return None
    best = index.groupBy("epoch").agg(F.max(F.struct("committed_at", "attempt", "layers")).alias("c"))
    return best.select(
        F.col("epoch").alias("_epoch"), F.col("c.attempt").alias("_attempt"), F.col("c.layers").alias("layers")
    )


def read_committed(spark: SparkSession, out_dir: str, name: str, schema: str) -> DataFrame | None:
    """Rows of part `name` from committed attempts only."""
    committed = _committed(spark, out_dir)
    parts = read_if_present(spark, os.path.join(out_dir, name), f"{schema}, _epoch bigint, _attempt string, step string")
    if committed is None or parts is None:
        return None
    return parts.join(committed.select(*_TAGS), _TAGS, "left_semi").drop(*_TAGS, "step")


def published_table(spark: SparkSession, out_dir: str, schema: StructType, buckets: Buckets, below: int | None = None) -> LayeredTable:
    """The published table as of the newest committed epoch (older than `below`)."""
    table, committed = LayeredTable(schema, buckets), _committed(spark, out_dir)
    if committed is None:
        return table
    if below is not None:
        committed = committed.where(F.col("_epoch") < below)
    newest = committed.orderBy(F.desc("_epoch")).first()
    return table.with_layers(newest["layers"]) if newest else table


# ------------------------------------------------------------ history merge

UPDATES_DDL = (
    "Id bigint, firstName string, lastName string, address string, movedIn string, "
    "batch_id bigint, captured_at timestamp"
)
_HISTORY_COLUMNS = ["Id", "firstName", "lastName", "address", "movedIn", "movedOut", "status"]


def stored_table(spark: SparkSession, history: DataFrame, out_dir: str, buckets: Buckets) -> LayeredTable:
    """The stored history in buckets, written when first asked for."""
    index, table = os.path.join(out_dir, "stored", "index"), LayeredTable(history.schema, buckets)
    known = read_if_present(spark, os.path.join(index, "*"), f"layers {LAYERS_DDL}")
    if known is None:
        tag = uuid.uuid4().hex
        table = table.replace(history, history, os.path.join(out_dir, "stored", "rows", tag))
        spark.createDataFrame([(table.layers,)], f"layers {LAYERS_DDL}").write.parquet(os.path.join(index, tag))
        return table
    return table.with_layers(known.first()["layers"])


def merge_stream(
    spark: SparkSession, history: DataFrame, feed: DataFrame, out_dir: str, checkpoint: str, buckets: Buckets = Buckets()
) -> DataFrame:
    """Keep a published history current while `feed` streams in.

    Per micro-batch: rejected rows go to quarantine; accepted rows join the
    raw update log; the clients the batch touches are rebuilt by the timeline
    merge from the stored history and their whole log.  The first micro-batch
    publishes all clients; later ones write only those they touch.  Rebuilding
    from the log makes the result independent of micro-batch boundaries.
    """
    stored_history = history.select(*_HISTORY_COLUMNS)

    def apply(batch: DataFrame, epoch: int) -> None:
        e = Epoch(spark, out_dir, epoch)
        accepted = M.accepted_updates(batch).select(*UPDATES_SCHEMA.fieldNames())
        e.part("quarantine", M.rejected_updates(batch))
        e.part("log", buckets.add(accepted), (buckets.column,))
        log = read_committed(spark, out_dir, "log", f"{UPDATES_DDL}, {buckets.column} int")
        table, stored = published_table(spark, out_dir, stored_history.schema, buckets, below=epoch), stored_history
        if table.layers:
            changed = buckets.of(accepted)
            stored = stored_table(spark, stored_history, out_dir, buckets).read(spark, changed)
            log = log.where(F.col(buckets.column).isin(changed))
        log = accepted if log is None else log.drop(buckets.column).unionByName(accepted)
        touched = M.touched_keys(accepted)
        if table.layers:
            stored, log = (lookup_join(rows, touched, ["Id"], "left_semi") for rows in (stored, log))
        # Without a published table, the merge passes on the clients it does not touch.
        rebuilt = M.scd2_merge_timeline(stored, log).select(*_HISTORY_COLUMNS)
        e.publish(table, rebuilt, touched)

    run_to_end(feed.writeStream.foreachBatch(apply), checkpoint)
    table = published_table(spark, out_dir, stored_history.schema, buckets)
    return table.read(spark) if table.layers else stored_history


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame | None:
    """Rejected feed rows of a merge stream's committed micro-batches."""
    return read_committed(spark, out_dir, "quarantine", f"{UPDATES_DDL}, reason string")


def streaming_history_merge(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """The stored history kept current from the streaming feed."""
    out = state_dir or new_folder(spark, "stream_history")
    return merge_stream(spark, read_history(spark, base_dir), table_stream(spark, base_dir), out, os.path.join(out, "_checkpoint"))


# ------------------------------------------------------------ current table


def current_stream(
    spark: SparkSession, history: DataFrame, feed: DataFrame, out_dir: str, checkpoint: str, buckets: Buckets = Buckets()
) -> DataFrame:
    """Upsert each micro-batch into the one-row-per-client current table."""
    base = current_rows(history).withColumn("origin", F.lit(0)).select(*CURRENT_COLUMNS, "origin")

    def apply(batch: DataFrame, epoch: int) -> None:
        table = published_table(spark, out_dir, base.schema, buckets, below=epoch)
        touched = M.touched_keys(M.accepted_updates(batch))
        before = table.read(spark, buckets.of(touched)).join(touched, "Id", "left_semi") if table.layers else base
        Epoch(spark, out_dir, epoch).publish(table, upsert_current(before, batch), touched)

    run_to_end(feed.writeStream.foreachBatch(apply), checkpoint)
    table = published_table(spark, out_dir, base.schema, buckets)
    return (table.read(spark) if table.layers else base).select(*CURRENT_COLUMNS)


def streaming_current_addresses(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """The current-address table kept up to date from the streaming feed."""
    out = state_dir or new_folder(spark, "stream_current")
    return current_stream(spark, read_history(spark, base_dir), table_stream(spark, base_dir), out, os.path.join(out, "_checkpoint"))


# ------------------------------------------------------------ dedupe

_FIRST_DDL = (
    "Id bigint, firstName string, lastName string, address string, movedIn string, "
    "first_batch_id bigint, first_captured_at timestamp"
)


def _changes(agg: DataFrame, spark: SparkSession, out_dir: str, checkpoint: str, mode: str) -> None:
    def apply(batch: DataFrame, epoch: int) -> None:
        e = Epoch(spark, out_dir, epoch)
        e.part("changes", batch)
        e.commit()

    run_to_end(agg.writeStream.outputMode(mode).foreachBatch(apply), checkpoint)


def dedupe_stream(spark: SparkSession, feed: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Distinct reports of the streaming feed with their first batch and
    capture time.

    Each micro-batch writes the smallest batch id and capture time of its own
    reports; these are combined when read.  So no state grows with the feed, and
    a repeat is absorbed however late it arrives.
    """

    def apply(batch: DataFrame, epoch: int) -> None:
        e = Epoch(spark, out_dir, epoch)
        firsts = batch.groupBy(*CONTENT).agg(F.min("batch_id").alias("first_batch_id"), F.min("captured_at").alias("first_captured_at"))
        e.part("changes", firsts)
        e.commit()

    run_to_end(feed.writeStream.foreachBatch(apply), checkpoint)
    changes = read_committed(spark, out_dir, "changes", _FIRST_DDL)
    if changes is None:
        return spark.createDataFrame([], _FIRST_DDL)
    return changes.groupBy(*CONTENT).agg(
        F.min("first_batch_id").alias("first_batch_id"), F.min("first_captured_at").alias("first_captured_at")
    )


def streaming_dedupe_updates(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Distinct reports of the streaming feed, earliest capture kept."""
    out = state_dir or new_folder(spark, "stream_dedupe")
    return dedupe_stream(spark, table_stream(spark, base_dir), out, os.path.join(out, "_checkpoint"))


# ------------------------------------------------------------ hourly counts

_HOURLY_DDL = "window_start timestamp, source string, rows bigint"


def hourly_stream(spark: SparkSession, feed: DataFrame, batches: DataFrame, out_dir: str, checkpoint: str) -> DataFrame:
    """Feed rows per UTC hour of capture and sending channel, every row
    counted (no lateness bound)."""
    keyed = feed.join(batches.select("batch_id", "source"), "batch_id", "left")
    counts = keyed.groupBy(F.window("captured_at", "1 hour").start.alias("window_start"), "source").agg(
        F.count(F.lit(1)).alias("rows")
    )
    _changes(counts, spark, out_dir, checkpoint, "update")
    changes = read_committed(spark, out_dir, "changes", _HOURLY_DDL)
    if changes is None:
        return spark.createDataFrame([], _HOURLY_DDL)
    # Totals only grow, so the newest total of a window is its largest.
    return changes.groupBy("window_start", "source").agg(F.max("rows").alias("rows"))


def streaming_updates_per_hour(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Hourly feed counts per channel from the streaming feed."""
    out = state_dir or new_folder(spark, "stream_hourly")
    return hourly_stream(spark, table_stream(spark, base_dir), read_batches(spark, base_dir), out, os.path.join(out, "_checkpoint"))


_CLOSED_DDL = "window_start timestamp, window_end timestamp, rows bigint"


def late_drop_stream(spark: SparkSession, feed: DataFrame, out_dir: str, checkpoint: str, lateness: str = "6 hours") -> DataFrame:
    """Hourly feed counts that close each window once the watermark (latest
    capture time seen minus `lateness`) passes its end; rows arriving after
    their window closed are dropped.  Closed windows are appended once."""
    counts = (
        feed.withWatermark("captured_at", lateness)
        .groupBy(F.window("captured_at", "1 hour"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "rows")
    )
    _changes(counts, spark, out_dir, checkpoint, "append")
    closed = read_committed(spark, out_dir, "changes", _CLOSED_DDL)
    if closed is None:
        return spark.createDataFrame([], _CLOSED_DDL)
    return closed


def streaming_late_row_drop(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Closed hourly windows of the streaming feed under a six-hour lateness bound."""
    out = state_dir or new_folder(spark, "stream_late_drop")
    return late_drop_stream(spark, table_stream(spark, base_dir), out, os.path.join(out, "_checkpoint"))
