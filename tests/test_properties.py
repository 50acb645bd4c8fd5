"""Property tests of the timeline merge on generated inputs: it equals a
plain-Python statement of its rule, and replaying its input changes nothing."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from versionline.operators import merge as M
from versionline.sources import HISTORY_SCHEMA, UPDATES_SCHEMA

from helpers import bag
from plain_timeline import timeline_merge

dates = st.sampled_from(["01-01-2010", "02-01-2010", "15-06-2011", "29-02-2012", "30-02-2012", "1-1-2013", None])
addresses = st.sampled_from(["A", "B", "b", " B", None])
names = st.sampled_from(["Ann", "Bo", None])
keys = st.sampled_from([1, 2, 3])

history_rows = st.lists(
    st.tuples(keys, names, names, addresses, dates, st.sampled_from([None, "Null", "15-06-2011"]), st.booleans()),
    max_size=12,
)
update_rows = st.lists(st.tuples(st.sampled_from([1, 2, 4, None]), names, names, addresses, dates), max_size=12)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _updates(spark, rows):
    t = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(*r, 1, t) for r in rows], UPDATES_SCHEMA)


@SETTINGS
@given(history_rows, update_rows)
def test_timeline_equals_its_rule(spark, hist, upd):
    got = M.scd2_merge_timeline(spark.createDataFrame(hist, HISTORY_SCHEMA), _updates(spark, upd))
    assert bag(got.collect()) == bag(timeline_merge(hist, upd))


@SETTINGS
@given(history_rows, update_rows)
def test_replaying_changes_nothing(spark, hist, upd):
    u = _updates(spark, upd)
    once = M.scd2_merge_timeline(spark.createDataFrame(hist, HISTORY_SCHEMA), u).collect()
    twice = M.scd2_merge_timeline(spark.createDataFrame(once, HISTORY_SCHEMA), u).collect()
    assert bag(once) == bag(twice)


@SETTINGS
@given(history_rows, update_rows)
def test_compat_equals_its_rule(spark, hist, upd):
    from plain_compat import compat_merge

    got = M.scd2_merge_compat(spark.createDataFrame(hist, HISTORY_SCHEMA), _updates(spark, upd))
    assert bag(got.collect()) == bag(compat_merge(hist, upd))
