"""The history of beliefs equals merging anew at every moment."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from versionline.operators.beliefs import believed_history
from versionline.operators.merge import scd2_merge_timeline
from versionline.plans.lineage import bitemporal_history
from versionline.sources import HISTORY_SCHEMA, read_history, read_updates
from versionline.sources.tables import UPDATES_SCHEMA

from helpers import bag
from plain_timeline import timeline_merge

REPORT = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in UPDATES_SCHEMA) + ", known_at timestamp"


def _periods(history, reports):
    """Merge anew at every moment and note when each row comes and goes."""
    held, out = dict.fromkeys(history), []
    for moment in sorted({r[-1] for r in reports}):
        now = set(timeline_merge(history, [r[:5] for r in reports if r[-1] <= moment]))
        out += [(*row, since, moment) for row, since in held.items() if row not in now]
        held = {row: held.get(row, moment) for row in now}
    return out + [(*row, since, None) for row, since in held.items()]


def test_equals_merging_at_every_moment(spark):
    chance = random.Random(5)
    days = ["01-01-2010", "02-01-2010", "05-03-2011", "31-12-2012", "01-01-2013", "2013-01-01", None]
    pick = lambda: (chance.randint(1, 12), chance.choice(["a", "b", None]), "n", chance.choice(["A", "B", "C", None]), chance.choice(days))
    # Made-up clients with few days and addresses, so that versions leave and return.
    history = []
    for _ in range(60):
        row, end = pick(), chance.choice([*days, "Null"])
        history += [(*row, end, end is None)] * chance.randint(1, 2)
    reports = [(*pick(), 1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, chance.randint(1, 20), 5, 0, 0, 7)) for _ in range(250)]
    reports += [(None, "a", "n", "A", days[0], 1, dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1))]
    got = believed_history(spark.createDataFrame(history, HISTORY_SCHEMA), spark.createDataFrame(reports, REPORT))
    assert bag(got.collect()) == bag(_periods(history, reports))


def test_ends_of_the_beliefs(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    history, found = read_history(spark, folder), bitemporal_history(spark, folder).cache()
    last = scd2_merge_timeline(history, read_updates(spark, folder)).distinct()
    assert bag(found.where(F.col("known_to").isNull()).drop("known_from", "known_to").collect()) == bag(last.collect())
    assert bag(found.where(F.col("known_from").isNull()).drop("known_from", "known_to").collect()) == bag(history.distinct().collect())
    assert found.where("known_from >= known_to").isEmpty()


def test_nothing_reported(spark):
    history = spark.createDataFrame([(1, "a", "b", "A", "x", None, True)] * 2, HISTORY_SCHEMA)
    assert [tuple(r) for r in believed_history(history, spark.createDataFrame([], REPORT)).collect()] == [(1, "a", "b", "A", "x", None, True, None, None)]
