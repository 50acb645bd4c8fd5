"""Streaming jobs: results independent of the micro-batch split, restarts
without loss or doubling, and the lateness bound."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from versionline.operators import merge as M
from versionline.plans.snapshots import current_rows, upsert_current
from versionline.sources import UPDATES_SCHEMA, read_batches, read_history, read_updates
from versionline.streaming.feed import (
    current_stream,
    dedupe_stream,
    hourly_stream,
    late_drop_stream,
    merge_stream,
    quarantined,
    read_feed_stream,
)

from helpers import bag


@pytest.fixture(scope="module")
def odd(data_dir):
    return os.path.join(data_dir, "odd")


def _split_feed(spark, updates, parts):
    """Write the feed as several files, one micro-batch each."""
    src = tempfile.mkdtemp(prefix="feed-", dir="/tmp")
    chunks = updates.withColumn("part", F.pmod(F.xxhash64("Id", "movedIn", "captured_at"), F.lit(parts)))
    for p in range(parts):
        chunks.where(F.col("part") == p).drop("part").coalesce(1).write.parquet(os.path.join(src, f"in-{p:03d}"))
    return src


def _stage(src, dst, names):
    os.makedirs(dst, exist_ok=True)
    for n in names:
        for f in os.listdir(os.path.join(src, n)):
            if f.endswith(".parquet"):
                os.link(os.path.join(src, n, f), os.path.join(dst, f"{n}-{f}"))


def test_history_merge_independent_of_split_and_restart(spark, odd):
    history, updates = read_history(spark, odd), read_updates(spark, odd)
    want = bag(M.scd2_merge_timeline(history, updates).collect())
    src = _split_feed(spark, updates, 4)
    live = tempfile.mkdtemp(prefix="live-", dir="/tmp")
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    ckpt = os.path.join(out, "_checkpoint")
    _stage(src, live, ["in-000", "in-001"])
    merge_stream(spark, history, read_feed_stream(spark, live, files_per_trigger=1), out, ckpt)
    _stage(src, live, ["in-002", "in-003"])
    got = merge_stream(spark, history, read_feed_stream(spark, live, files_per_trigger=1), out, ckpt)
    assert bag(got.collect()) == want
    assert bag(quarantined(spark, out).collect()) == bag(M.rejected_updates(updates).collect())


def test_current_table_independent_of_split(spark, odd):
    history, updates = read_history(spark, odd), read_updates(spark, odd)
    want = bag(upsert_current(current_rows(history).withColumn("origin", F.lit(0)), updates).drop("origin").collect())
    src = _split_feed(spark, updates, 3)
    live = tempfile.mkdtemp(prefix="live-", dir="/tmp")
    _stage(src, live, ["in-000", "in-001", "in-002"])
    out = tempfile.mkdtemp(prefix="out-", dir="/tmp")
    got = current_stream(spark, history, read_feed_stream(spark, live, files_per_trigger=1), out, os.path.join(out, "_c"))
    assert bag(got.collect()) == want


def test_dedupe_and_hourly_counts_with_restart(spark, odd):
    updates, batches = read_updates(spark, odd), read_batches(spark, odd)
    src = _split_feed(spark, updates, 3)
    live = tempfile.mkdtemp(prefix="live-", dir="/tmp")
    out_d, out_h = tempfile.mkdtemp(dir="/tmp"), tempfile.mkdtemp(dir="/tmp")
    _stage(src, live, ["in-000"])
    dedupe_stream(spark, read_feed_stream(spark, live, files_per_trigger=1), out_d, os.path.join(out_d, "_c"))
    hourly_stream(spark, read_feed_stream(spark, live, files_per_trigger=1), batches, out_h, os.path.join(out_h, "_c"))
    _stage(src, live, ["in-001", "in-002"])
    d = dedupe_stream(spark, read_feed_stream(spark, live, files_per_trigger=1), out_d, os.path.join(out_d, "_c"))
    h = hourly_stream(spark, read_feed_stream(spark, live, files_per_trigger=1), batches, out_h, os.path.join(out_h, "_c"))
    content = ["Id", "firstName", "lastName", "address", "movedIn"]
    want_d = updates.groupBy(*content).agg(F.min("batch_id"), F.min("captured_at"))
    assert bag(d.collect()) == bag(want_d.collect())
    keyed = updates.join(batches.select("batch_id", "source"), "batch_id", "left")
    want_h = keyed.groupBy(F.window("captured_at", "1 hour").start.alias("w"), "source").count()
    assert bag(h.collect()) == bag(want_h.collect())


def test_late_rows_are_dropped_after_window_closes(spark):
    t0 = dt.datetime(2025, 3, 1, 10, 0, 0)
    src = tempfile.mkdtemp(prefix="late-", dir="/tmp")

    def batch(name, times):
        rows = [(1, "A", "B", "X", "01-01-2020", 1, t) for t in times]
        spark.createDataFrame(rows, UPDATES_SCHEMA).coalesce(1).write.parquet(os.path.join(src, name))

    live = tempfile.mkdtemp(prefix="live-", dir="/tmp")
    out = tempfile.mkdtemp(dir="/tmp")
    batch("a", [t0, t0 + dt.timedelta(minutes=5)])
    batch("b", [t0 + dt.timedelta(hours=10)])  # moves the watermark past 10:00-11:00
    batch("c", [t0 + dt.timedelta(minutes=30), t0 + dt.timedelta(hours=10, minutes=1)])  # 10:30 is too late
    batch("d", [t0 + dt.timedelta(hours=30)])  # closes the 20:00 window
    for name in "abcd":
        _stage(src, live, [name])
        got = late_drop_stream(spark, read_feed_stream(spark, live, files_per_trigger=1), out, os.path.join(out, "_c"), "2 hours")
    counts = {r["window_start"]: r["rows"] for r in got.collect()}
    assert counts[t0] == 2
    assert counts[t0 + dt.timedelta(hours=10)] == 2


def test_uncommitted_and_replayed_attempts(spark):
    from versionline.streaming.feed import Epoch, read_committed

    out = tempfile.mkdtemp(prefix="epochs-", dir="/tmp")
    rows = spark.createDataFrame([(1,), (2,)], "x bigint")
    first = Epoch(spark, out, 0)
    first.part("p", rows)
    first.commit()
    # An attempt at epoch 1 that stopped before committing is never read.
    Epoch(spark, out, 1).part("p", rows)
    # Epoch 0 replayed after a restart and committed again: read once.
    again = Epoch(spark, out, 0)
    again.part("p", rows)
    again.commit()
    got = read_committed(spark, out, "p", "x bigint")
    assert sorted(r["x"] for r in got.collect()) == [1, 2]
