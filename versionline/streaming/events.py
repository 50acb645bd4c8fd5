"""Client events published with the address in force, while events and moves stream in."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from versionline.operators import merge as M
from versionline.plans.facts import VERSION_FIELDS, point_in_time_join
from versionline.sources import HISTORY_SCHEMA, UPDATES_SCHEMA, new_folder, read_history
from versionline.sources.buckets import Buckets
from versionline.sources.tables import EVENTS_SCHEMA
from versionline.streaming import feed as S

_EVENT_COLUMNS = ["Id" if name == "client_id" else name for name in EVENTS_SCHEMA.fieldNames()]
#: The published table, with the client named as in the history.
_PUBLISHED = StructType([*EVENTS_SCHEMA.fields, *[HISTORY_SCHEMA[name] for name in VERSION_FIELDS]])


def events_stream(
    spark: SparkSession, history: DataFrame, feed: DataFrame, events: DataFrame, out_dir: str, checkpoint: str, buckets: Buckets = Buckets()
) -> DataFrame:
    """Publish every event of `events` once, with its client's version in force.

    Both streams are read by one query, so one checkpoint holds their progress.  An
    event is published in the micro-batch that brings it, however early or late it
    is.  Each micro-batch joins the events of the clients it touches again, those
    published before included, to their history merged from all moves so far; so a
    move that arrives late corrects them.  Only such clients are written.  The stored
    history is dealt to buckets once there are published events to correct.
    """
    published = _renamed(_PUBLISHED)
    stored_history = history.select(*HISTORY_SCHEMA.fieldNames())
    moves = feed.select(F.struct(*UPDATES_SCHEMA.fieldNames()).alias("move"), F.lit(None).cast(EVENTS_SCHEMA).alias("event"))
    arrivals = moves.unionByName(events.select(F.lit(None).cast(UPDATES_SCHEMA).alias("move"), F.struct(*EVENTS_SCHEMA.fieldNames()).alias("event")))

    def apply(batch: DataFrame, epoch: int) -> None:
        e = S.Epoch(spark, out_dir, epoch)
        accepted = M.accepted_updates(batch.where("move IS NOT NULL").select("move.*")).select(*UPDATES_SCHEMA.fieldNames())
        new = batch.where("event IS NOT NULL").select("event.*").withColumnRenamed("client_id", "Id")
        e.part("log", buckets.add(accepted), (buckets.column,))
        touched = accepted.select("Id").union(new.select("Id")).distinct()
        log = S.read_committed(spark, out_dir, "log", f"{S.UPDATES_DDL}, {buckets.column} int")
        table, stored, again = S.published_table(spark, out_dir, published, buckets, below=epoch), stored_history, new
        if table.layers:
            changed = buckets.of(touched)
            log = log.where(F.col(buckets.column).isin(changed))
            stored = S.stored_table(spark, stored_history, out_dir, buckets).read(spark, changed)
            again = table.read(spark, changed).join(touched, "Id", "left_semi").select(*_EVENT_COLUMNS).unionByName(new)
        moves = accepted if log is None else accepted.unionByName(log.drop(buckets.column))
        if table.layers:
            stored, moves = (rows.join(touched, "Id", "left_semi") for rows in (stored, moves))
        # Without published events, there are none to correct, and looking up the
        # touched clients first would cost more than merging all.
        histories = M.scd2_merge_timeline(stored, moves)
        e.publish(table, point_in_time_join(again, histories, "Id", "occurred_at"), touched)

    S.run_to_end(arrivals.writeStream.foreachBatch(apply), checkpoint)
    rows = S.published_table(spark, out_dir, published, buckets).read(spark)
    return rows.select(*[F.col("Id" if name == "client_id" else name).alias(name) for name in _PUBLISHED.fieldNames()])


def _renamed(schema: StructType) -> StructType:
    return StructType([type(field)("Id", field.dataType) if field.name == "client_id" else field for field in schema])


def streaming_events_with_address(spark: SparkSession, base_dir: str, state_dir: str | None = None) -> DataFrame:
    """Each client event with the version in force at that instant, by the stored
    history and the whole feed."""
    out = state_dir or new_folder(spark, "stream_events")
    events = S.table_stream(spark, base_dir, "client_events", EVENTS_SCHEMA)
    return events_stream(spark, read_history(spark, base_dir), S.table_stream(spark, base_dir), events, out, os.path.join(out, "_checkpoint"))
