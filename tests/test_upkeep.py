"""Repairing histories, merging accounts and erasing clients."""

import os
import tempfile

import pytest

from versionline.plans import audits, upkeep
from versionline.sources import table_path

from helpers import bag, history_df, short, updates_df


def test_repaired_history_passes_every_audit(spark, data_dir):
    folder = tempfile.mkdtemp(prefix="repaired-", dir="/tmp")
    repaired = upkeep.repair_history(spark, os.path.join(data_dir, "odd"))
    repaired.write.parquet(table_path(folder, "address_history"))
    checks = [audits.history_gaps_overlaps, audits.current_flag_violations, audits.invalid_history_dates, audits.duplicate_history_rows, audits.stale_status_flags]
    assert [check.__name__ for check in checks if not check(spark, folder).isEmpty()] == []
    assert bag(upkeep.repair_history(spark, folder).collect()) == bag(repaired.collect())


def test_rows_that_cannot_be_repaired(spark):
    rows = [(1, "a", " 1-2-2020", "x", False), (1, "b", "2021-03-04", None, False), (1, "c", "31-02-2022", None, True), (None, "d", "01-01-2020", None, True), (2, "e", None, None, True)]
    repaired, left = upkeep.rebuilt_history(history_df(spark, rows))
    assert short(repaired) == bag([(1, "a", "01-02-2020", "04-03-2021", False), (1, "b", "04-03-2021", None, True)])
    assert short(left) == bag(rows[2:])


def test_accounts_merge_into_the_end_of_their_chain(spark):
    chain = [(n, n + 1) for n in range(1, 20)] + [(30, 20), (30, 20), (40, 41)]
    found = upkeep.surviving_accounts(spark.createDataFrame(chain, "Id long, into long"))
    assert bag(found.collect()) == bag([(n, 20) for n in range(1, 20)] + [(30, 20), (40, 41)])
    for wrong in ([(1, 2), (2, 3), (3, 1)], [(1, 1)], [(1, 2), (1, 3)]):
        with pytest.raises(ValueError):
            upkeep.surviving_accounts(spark.createDataFrame(wrong, "Id long, into long"))


def test_merged_accounts_have_one_history(spark):
    history = history_df(
        spark,
        [(1, "a", "01-01-2020", None, True), (1, "?", "x", None, True), (2, "b", "01-01-2021", None, True), (3, "c", "01-01-2019", None, True)]
        + [(9, "z", "01-01-2020", "Null", False)] * 2
        + [(None, "n", "01-01-2020", None, True)],
    )
    merged = upkeep.merge_accounts(spark, history, spark.createDataFrame([(1, 2), (2, 3)], "Id long, into long"))
    assert short(merged) == bag(
        [(3, "c", "01-01-2019", "01-01-2020", False), (3, "a", "01-01-2020", "01-01-2021", False), (3, "b", "01-01-2021", None, True), (3, "?", "x", None, True)]
        + [(9, "z", "01-01-2020", "Null", False)] * 2
        + [(None, "n", "01-01-2020", None, True)]
    )
    assert bag(upkeep.merge_accounts(spark, history, spark.createDataFrame([], "Id long, into long")).collect()) == bag(history.collect())


def test_erased_clients_stay_away(spark):
    history = history_df(spark, [(1, "a", "01-01-2020", None, True)] * 2 + [(2, "b", "01-01-2020", None, True), (None, "n", None, None, None)])
    parcels = spark.createDataFrame([(7, 2), (8, 1), (9, None)], "parcel long, client long")
    folder = tempfile.mkdtemp(prefix="erased-", dir="/tmp")
    state = os.path.join(folder, "state")
    feed = updates_df(spark, [(1, "c", "01-01-2022"), (2, "c", "01-01-2022"), (None, "c", "01-01-2022")])
    assert upkeep.without_erased(spark, feed, state).count() == 3
    listed = spark.createDataFrame([(1,), (1,), (5,), (None,)], "Id long")
    removed = upkeep.erase({"history": (history, "Id"), "parcels": (parcels, "client")}, listed, os.path.join(folder, "new"), state)
    assert bag(removed.collect()) == bag([(1, 2, 1), (5, 0, 0)])
    left = {name: spark.read.parquet(os.path.join(folder, "new", name)) for name in ("history", "parcels")}
    assert short(left["history"]) == short(history.where("Id IS NULL OR Id = 2")) and bag(left["parcels"].collect()) == bag([(7, 2), (9, None)])
    assert {row["Id"] for row in upkeep.without_erased(spark, feed, state).collect()} == {2, None}
    again = upkeep.erase({"history": (left["history"], "Id"), "parcels": (left["parcels"], "client")}, listed, os.path.join(folder, "newer"), state)
    assert bag(again.collect()) == bag([(1, 0, 0), (5, 0, 0)])
