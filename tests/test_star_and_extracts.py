"""The star schema's keys, and histories built from extracts."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from versionline.operators.extracts import history_from_extracts
from versionline.plans.lineage import readable_date
from versionline.plans.snapshots import addresses_at_year_ends
from versionline.sources import HISTORY_SCHEMA


def test_history_from_extracts(spark):
    days = [dt.date(2000 + i, 12, 31) for i in range(5)]
    # Clients made up for the test: one stays, one leaves and returns, one moves; the third extract is empty.
    rows = [(days[0], 1, "a"), (days[1], 1, "a"), (days[0], 2, None), (days[1], 2, "b"), (days[3], 1, "a"), (days[4], 1, "a"), (days[4], 3, "c"), (days[4], 3, "c")]
    found = history_from_extracts(spark.createDataFrame(rows, "taken_on date, Id long, address string"), days)
    assert sorted(map(tuple, found.collect()), key=str) == [
        (1, "a", "31-12-2000", "31-12-2002", False),
        (1, "a", "31-12-2003", None, True),
        (2, "b", "31-12-2001", "31-12-2002", False),
        (2, None, "31-12-2000", "31-12-2001", False),
        (3, "c", "31-12-2004", None, True),
    ]


def test_readable_dates(spark):
    texts = {" 1-2-2020 ": dt.date(2020, 2, 1), "2020-12-3": dt.date(2020, 12, 3), "31-02-2020": None, "01-13-2020": None, "1/2/2020": None, "01-02-20": None, "": None, None: None}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", readable_date(F.col("t")).alias("d")).collect()
    assert {row["t"]: row["d"] for row in rows} == texts


def test_extracts_are_shuffled_before_they_are_repeated_by_year(spark):
    # Made-up stays; the second one overlaps the first and starts later.
    rows = [(1, "a", "b", "A", "01-01-2010", None, True), (1, "a", "b", "B", "01-01-2012", "01-01-2014", False), (2, "a", "b", None, "31-12-2013", "01-01-2014", False)]
    known = addresses_at_year_ends(spark.createDataFrame(rows, HISTORY_SCHEMA), 2010, 2014)
    assert {(r["Id"], r["year"]): r["address"] for r in known.collect()} == {(1, 2010): "A", (1, 2011): "A", (1, 2012): "B", (1, 2013): "B", (1, 2014): "A", (2, 2013): None}
    assert known.count() == 6
    extracts = known.select(F.make_date("year", F.lit(12), F.lit(31)).alias("taken_on"), "Id", "address")
    versions = history_from_extracts(extracts, [dt.date(year, 12, 31) for year in range(2010, 2015)])
    plan = versions._jdf.queryExecution().executedPlan().toString()
    assert "Generate" in plan and "Exchange" not in plan[: plan.index("Generate")]
