"""Laws of the timeline merge and the batch-by-batch application."""

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from versionline.functions.dates import day_first_date
from versionline.operators import merge as M
from versionline.sources import HISTORY_SCHEMA, UPDATES_SCHEMA

from helpers import bag
from plain_timeline import timeline_merge

DATES = ["01-01-2010", "15-06-2011", "01-01-2012", "31-02-2012", " 01-01-2013", "01-01-2014", None, "2015-01-01"]
ADDRS = ["A", "B", "a", None, "C"]


def _random_inputs(seed, n_hist=40, n_upd=60):
    rnd = random.Random(seed)
    hist = [
        (rnd.choice([1, 2, 3, 4]), rnd.choice(["X", None]), "L", rnd.choice(ADDRS), rnd.choice(DATES),
         rnd.choice([None, "01-01-2012", "Null"]), rnd.choice([True, False]))
        for _ in range(n_hist)
    ]
    upd = [
        (rnd.choice([1, 2, 3, 5, None]), rnd.choice(["X", "Y", None]), "L", rnd.choice(ADDRS), rnd.choice(DATES),
         rnd.choice([10, 11, 12]), dt.datetime(2025, 1, 1) + dt.timedelta(hours=rnd.randint(0, 100)))
        for _ in range(n_upd)
    ]
    return hist, upd


def test_timeline_matches_plain_statement(spark):
    for seed in range(4):
        hist, upd = _random_inputs(seed)
        got = M.scd2_merge_timeline(spark.createDataFrame(hist, HISTORY_SCHEMA), spark.createDataFrame(upd, UPDATES_SCHEMA))
        assert bag(got.collect()) == bag(timeline_merge(hist, [u[:5] for u in upd])), seed


def test_replay_changes_nothing_and_one_current_row(spark):
    hist, upd = _random_inputs(11)
    h = spark.createDataFrame(hist, HISTORY_SCHEMA)
    u = spark.createDataFrame(upd, UPDATES_SCHEMA)
    once = M.scd2_merge_timeline(h, u)
    twice = M.scd2_merge_timeline(spark.createDataFrame(once.collect(), HISTORY_SCHEMA), u)
    assert bag(once.collect()) == bag(twice.collect())
    touched = {r[0] for r in upd if r[0] is not None}
    dated = once.where(F.col("Id").isin(list(touched))).where(day_first_date("movedIn").isNotNull())
    per_key = {r["Id"]: r["n"] for r in dated.groupBy("Id").agg(F.sum(F.col("status").cast("int")).alias("n")).collect()}
    # Every touched key with an accepted update has exactly one current timeline row.
    accepted = {r[0] for r in upd if r[0] is not None and r[4] in ("01-01-2010", "15-06-2011", "01-01-2012", "01-01-2014")}
    assert all(per_key.get(k) == 1 for k in accepted)


def test_input_order_does_not_matter(spark):
    hist, upd = _random_inputs(5)
    a = M.scd2_merge_timeline(spark.createDataFrame(hist, HISTORY_SCHEMA), spark.createDataFrame(upd, UPDATES_SCHEMA))
    b = M.scd2_merge_timeline(
        spark.createDataFrame(list(reversed(hist)), HISTORY_SCHEMA).repartition(3),
        spark.createDataFrame(list(reversed(upd)), UPDATES_SCHEMA).repartition(5),
    )
    assert bag(a.collect()) == bag(b.collect())


def _sequential(hist, upd, order):
    state = hist
    for b in order:
        state = timeline_merge(state, [u[:5] for u in upd if u[5] == b])
    return state
