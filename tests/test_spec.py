"""The merges follow the column roles of a HistorySpec: composite keys,
several tracked columns, native dates, and clear schema errors."""

import datetime as dt

import pytest

from versionline.operators import merge as M
from versionline.spec import HistorySpec

from helpers import bag

SPEC = HistorySpec(
    keys=("tenant", "client"),
    tracked=("street", "city"),
    carried=("name",),
    start="valid_from",
    end="valid_to",
    current="is_current",
    date_format=None,
)
HIST = "tenant string, client bigint, name string, street string, city string, valid_from date, valid_to date, is_current boolean"
UPD = "tenant string, client bigint, name string, street string, city string, valid_from date"


def D(y, m=1):
    return dt.date(y, m, 1)


def test_composite_keys_two_tracked_native_dates(spark):
    hist = spark.createDataFrame(
        [("t1", 1, "Ann", "Main", "Oslo", D(2010), None, True), ("t2", 1, "Bob", "Main", "Oslo", D(2010), None, True)], HIST
    )
    # Same street, new city: a change of any tracked column opens a version.
    upd = spark.createDataFrame([("t1", 1, "Ann", "Main", "Bergen", D(2012)), ("t1", 1, "Ann", "Main", "Bergen", D(2013))], UPD)
    for merge in (M.scd2_merge_timeline, M.scd2_merge_compat):
        out = merge(hist, upd, SPEC)
        assert out.columns == list(SPEC.history_columns)
        rows = bag(out.collect())
        assert ("t1", 1, "Ann", "Main", "Oslo", D(2010), D(2012), False) in rows
        assert ("t2", 1, "Bob", "Main", "Oslo", D(2010), None, True) in rows
    timeline = bag(M.scd2_merge_timeline(hist, upd, SPEC).collect())
    assert ("t1", 1, "Ann", "Main", "Bergen", D(2012), None, True) in timeline
    assert len(timeline) == 3


def test_missing_column_is_reported(spark):
    hist = spark.createDataFrame([(1, "A")], "Id bigint, address string")
    upd = spark.createDataFrame([(1, "A")], "Id bigint, address string")
    with pytest.raises(ValueError, match="lacks column"):
        M.scd2_merge_timeline(hist, upd)


def test_mode_dispatch(spark):
    from versionline import scd2_merge
    from helpers import history_df, short, updates_df

    h = history_df(spark, [(1, "A", "01-01-2010", "01-01-2014", False), (1, "B", "01-01-2014", None, True)])
    u = updates_df(spark, [(1, "B", "01-01-2013")])
    assert len(short(scd2_merge(h, u))) == 2
    assert len(short(scd2_merge(h, u, mode="compat"))) == 1
    with pytest.raises(ValueError):
        scd2_merge(h, u, mode="other")
