"""Jobs on a few rows made up for the test, with the results worked out by hand."""

import datetime as dt
import tempfile

import pytest

from versionline.plans.audits import history_gaps_overlaps
from versionline.plans.feed import classify_updates
from versionline.plans.profiles import returning_clients
from versionline.sources import DELIVERIES_SCHEMA, HISTORY_SCHEMA, UPDATES_SCHEMA

from helpers import bag


@pytest.fixture(scope="module")
def tables(spark):
    folder = tempfile.mkdtemp(prefix="small-", dir="/tmp")
    history = [
        # Client 1 leaves A, returns to it, and leaves a gap; one row is an exact copy.
        (1, "A", "01-01-2010", "01-01-2011"),
        (1, "A", "01-01-2010", "01-01-2011"),
        (1, "B", "01-01-2011", "01-06-2011"),
        (1, "A", "01-01-2012", None),
        # Client 2 has an overlap, an end that is no date, an open row before the last, and a bad start.
        (2, "A", "01-01-2010", "01-01-2012"),
        (2, "A", "01-01-2011", "Null"),
        (2, None, "01-01-2013", None),
        (2, "C", "01-01-2014", None),
        (2, "A", "2015-01-01", None),
    ]
    utc = dt.timezone.utc
    parcels = [
        (1, 1, dt.datetime(2010, 12, 31, 23, 59, tzinfo=utc), 1.5),
        (2, 1, dt.datetime(2011, 1, 1, tzinfo=utc), None),
        (3, 1, dt.datetime(2011, 7, 1, tzinfo=utc), 2.0),
        (4, 1, dt.datetime(2012, 1, 1, tzinfo=utc), 4.0),
        (5, None, dt.datetime(2012, 1, 1, tzinfo=utc), 1.0),
        (6, 9, dt.datetime(2012, 1, 1, tzinfo=utc), 1.0),
        (7, 3, dt.datetime(2012, 1, 1, tzinfo=utc), 1.0),
    ]
    reports = [
        (None, "A", "01-01-2010"),
        (1, "A", "1-1-2010"),
        (3, "A", "01-01-2010"),
        (1, "B", "01-01-2011"),
        (1, "B", "01-01-2010"),
        (1, "A", "01-01-2013"),
        (1, "C", "01-01-2011"),
        (1, "C", "01-01-2012"),
        (1, None, "01-01-2013"),
    ]
    at = dt.datetime(2024, 1, 1, tzinfo=utc)
    spark.createDataFrame([(i, "f", "l", *rest, rest[2] is None) for i, *rest in history], HISTORY_SCHEMA).write.parquet(f"{folder}/address_history.parquet")
    spark.createDataFrame([(i, "f", "l", *rest, n, at) for n, (i, *rest) in enumerate(reports)], UPDATES_SCHEMA).write.parquet(f"{folder}/address_updates.parquet")
    spark.createDataFrame([(n, i, when, None, "x", 1.0, fee) for n, i, when, fee in parcels], DELIVERIES_SCHEMA).write.parquet(f"{folder}/deliveries.parquet")
    return folder


def test_gaps_and_overlaps(spark, tables):
    assert bag(history_gaps_overlaps(spark, tables).collect()) == bag(
        [
            (1, "01-01-2011", "01-06-2011", "01-01-2012", "gap"),
            (2, "01-01-2010", "01-01-2012", "01-01-2011", "overlap"),
            (2, "01-01-2011", "Null", "01-01-2013", "bad_end"),
            (2, "01-01-2013", None, "01-01-2014", "open"),
        ]
    )


def test_returns(spark, tables):
    # Client 2 stays at A, which is no return.
    assert bag(returning_clients(spark, tables).collect()) == bag([(1, 1)])


def test_kinds_of_reports(spark, tables):
    kinds = [r["kind"] for r in classify_updates(spark, tables).orderBy("batch_id").collect()]
    assert kinds == ["rejected", "rejected", "new_key", "replay", "backdate", "restate", "late_arrival", "later_move", "later_move"]
