"""Jobs that continue earlier runs, tables behind URIs, and exact copies."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql.types import StructType

from versionline.operators.merge import scd2_merge_timeline
from versionline.plans import facts
from versionline.plans.audits import address_history_audit_summary, batch_manifest_check
from versionline.plans.feed import ingest_update_feed
from versionline.plans.profiles import collapse_repeated_addresses
from versionline.sources import BATCHES_SCHEMA, HISTORY_SCHEMA, UPDATES_SCHEMA
from versionline.sources.buckets import Buckets, LayeredTable
from versionline.streaming import feed as streams

from helpers import bag


def _feed(spark, batches):
    # Made-up reports: client 1 moves once per batch.
    rows = [(1, "a", "b", address, day, batch, dt.datetime(2024, 1, 1)) for batch, address, day, _ in batches]
    listed = [(batch, "web", f"f{batch}", dt.datetime(2024, 1, hour), 1, None) for batch, _, _, hour in batches]
    return spark.createDataFrame(rows, UPDATES_SCHEMA), spark.createDataFrame(listed, BATCHES_SCHEMA)


def test_exact_copies_in_a_run(spark):
    folder = tempfile.mkdtemp(prefix="copies-", dir="/tmp")
    rows = [(i, "a", "b", "A", day, end, end is None) for i in range(20) for day, end in (("01-01-2010", None), ("01-01-2011", "01-01-2012")) for _ in range(3)]
    spark.createDataFrame(rows, HISTORY_SCHEMA).write.parquet(f"{folder}/address_history.parquet")
    got = collapse_repeated_addresses(spark, folder).collect()
    assert {(r["Id"], r["movedIn"], r["movedOut"], r["status"]) for r in got} == {(i, "01-01-2010", "01-01-2012", False) for i in range(20)}
    assert len(got) == 20


@pytest.mark.parametrize("job", ["streaming_dedupe_updates", "streaming_updates_per_hour", "streaming_late_row_drop", "streaming_current_addresses", "streaming_history_merge"])
def test_streams_over_folders_behind_a_uri(spark, data_dir, job):
    plain = os.path.join(data_dir, "odd")
    folder = tempfile.mkdtemp(prefix="uri-", dir="/tmp")
    for name in ("address_updates", "address_history", "update_batches"):
        spark.read.parquet(f"{plain}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    run = getattr(streams, job)
    state = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    want = bag(run(spark, plain).collect())
    assert bag(run(spark, f"file://{folder}", state).collect()) == want
    assert bag(run(spark, f"file://{folder}", state).collect()) == want


def test_a_stream_without_files_is_an_error(spark):
    with pytest.raises(FileNotFoundError):
        streams.streaming_dedupe_updates(spark, tempfile.mkdtemp(prefix="none-", dir="/tmp"))


def test_ingestion_reports_every_manifest_issue(spark, data_dir):
    folder, state = os.path.join(data_dir, "odd"), tempfile.mkdtemp(prefix="log-", dir="/tmp")
    first = bag(ingest_update_feed(spark, folder, state).collect())
    assert bag(ingest_update_feed(spark, folder, state).collect()) == first
    listed = spark.read.parquet(f"{state}/manifest_check/*").distinct()
    assert bag(listed.collect()) == bag(batch_manifest_check(spark, folder).where("issue != 'ok'").select(*listed.columns).collect())


def test_versions_at_an_instant(spark):
    # Made-up events on the day of a move, just before it, and without a client.
    history = spark.createDataFrame([(1, "a", "b", "A", "01-01-2010", "01-01-2012", False), (1, "a", "b", "B", "01-01-2012", "bad", True)], HISTORY_SCHEMA)
    utc = dt.timezone.utc
    times = [dt.datetime(2011, 12, 31, 23, 59, tzinfo=utc), dt.datetime(2012, 1, 1, tzinfo=utc), dt.datetime(2009, 1, 1, tzinfo=utc)]
    events = spark.createDataFrame([(1, t) for t in times] + [(1, times[0]), (None, times[0]), (1, None)], "who bigint, at timestamp")
    got = facts.point_in_time_join(events, history, "who", "at")
    assert sorted((r["address"] or "") for r in got.collect()) == ["", "", "", "A", "A", "B"]
    assert got.columns == ["who", "at", *facts.VERSION_FIELDS]


def test_audit_summary_has_every_finding(spark, data_dir):
    rows = address_history_audit_summary(spark, os.path.join(data_dir, "odd")).collect()
    assert len(rows) == 9 and all(r["clients"] <= r["findings"] and (r["sample_id"] is None) == (r["findings"] == 0) for r in rows)


def _written(folder):
    """The buckets under `folder`, per step in the order of writing."""
    steps = sorted(os.listdir(folder), key=lambda step: os.stat(f"{folder}/{step}").st_mtime_ns)
    return [sum(name.startswith("bucket_of_") for name in os.listdir(f"{folder}/{step}")) for step in steps]


def test_a_table_changed_step_by_step(spark):
    # Made-up clients in one bucket; each step gives some of them new rows.
    folder = tempfile.mkdtemp(prefix="layers-", dir="/tmp")
    table, want, unnamed, sizes = LayeredTable(StructType.fromDDL("Id bigint, value bigint"), Buckets(1)), {}, [], []
    for step in range(9):
        clients = range(200) if step == 0 else range(7 * step, 7 * step + 10)
        now = {client: [1000 * step + copy for copy in range(1 + client % 2)] for client in clients}
        want |= now
        unnamed.append((None, step))
        rows = [(client, value) for client, values in now.items() for value in values] + [(None, step)]
        touched = spark.createDataFrame([(client,) for client in [*clients, None]], "Id bigint")
        table = table.replace(spark.createDataFrame(rows, table.schema), touched, f"{folder}/{step}")
        assert bag(table.read(spark).collect()) == bag([(client, value) for client, values in want.items() for value in values] + unnamed)
        sizes.append(spark.read.parquet(f"{folder}/{step}").count())
    assert sizes[0] == 301 and max(sizes[1:]) < 301 // 2 and len(table.layers) <= 4
