"""Events and moves that stream in together."""

import datetime as dt
import os
import tempfile

import pytest

from versionline.operators import merge as M
from versionline.plans.facts import point_in_time_join
from versionline.sources import read_history, read_updates
from versionline.sources.tables import EVENTS_SCHEMA, read_events
from versionline.streaming.events import events_stream, streaming_events_with_address
from versionline.streaming.feed import read_feed_stream

from helpers import bag, history_df, updates_df


def test_first_events_need_no_copy_of_the_history(spark, tmp_path):
    tables = {
        "address_history": history_df(spark, [(1, "a", "01-01-2000", None, True), (2, "b", "01-01-2000", None, True)]),
        "address_updates": updates_df(spark, [(1, "c", "01-01-2010")]),
        "client_events": spark.createDataFrame([(n, n, dt.datetime(2015, 1, 1), "call", 1.0) for n in (1, 2, 3)], EVENTS_SCHEMA),
    }
    for name, rows in tables.items():
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    published = streaming_events_with_address(spark, str(tmp_path), str(tmp_path / "out"))
    assert {(row["client_id"], row["address"]) for row in published.collect()} == {(1, "c"), (2, "b"), (3, None)}
    assert not (tmp_path / "out" / "stored").exists()


@pytest.mark.parametrize("leads", ["events", "moves"])
def test_published_events_whichever_stream_leads(spark, data_dir, leads):
    """Three micro-batches and more, with a stop in between."""
    odd = os.path.join(data_dir, "odd")
    history, updates, events = read_history(spark, odd), read_updates(spark, odd), read_events(spark, odd)
    moves_dir, events_dir, out = (tempfile.mkdtemp(prefix=f"{name}-", dir="/tmp") for name in ("moves", "events", "out"))
    moves, facts = updates.randomSplit([0.5, 0.5], 3), events.randomSplit([0.5, 0.5], 5)

    def arrive(new_moves, new_events):
        for folder, parts in ((moves_dir, new_moves), (events_dir, new_events)):
            for part in parts:
                part.coalesce(1).write.mode("append").parquet(folder)
        feed = read_feed_stream(spark, moves_dir, files_per_trigger=1)
        return events_stream(spark, history, feed, read_feed_stream(spark, events_dir, files_per_trigger=1, schema=EVENTS_SCHEMA), out, os.path.join(out, "_checkpoint"))

    first = arrive(moves[:1], facts) if leads == "events" else arrive(moves, facts[:1])
    assert first.count() == (events if leads == "events" else facts[0]).count()
    last = arrive(moves[1:], []) if leads == "events" else arrive([], facts[1:])
    want = point_in_time_join(events, M.scd2_merge_timeline(history, updates), "client_id", "occurred_at")
    assert last.columns == want.columns and bag(last.collect()) == bag(want.collect())
