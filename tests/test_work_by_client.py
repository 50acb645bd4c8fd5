"""Steps by client: few shuffles, more tasks for more rows, and the same result
whether a client counts as frequent or not."""

import datetime as dt

from pyspark.sql import functions as F

from helpers import bag, history_df, updates_df
from versionline.operators import merge as M
from versionline.operators.beliefs import believed_history
from versionline.operators.skew import key_sizes, together
from versionline.plans.lineage import traced_merge

STORED = [
    (1, "a", "01-01-2000", "01-01-2010", False),
    (1, "a", "01-01-2000", "01-01-2010", False),
    (1, "b", "01-01-2010", None, True),
    (1, "c", "2001-02-03", None, True),
    (2, "a", "01-01-2001", None, True),
    (2, "a", "01-01-2001", None, True),
    (3, "d", "01-01-2002", None, True),
    (None, "e", "01-01-2003", None, True),
]
REPORTS = [(1, "c", "01-01-2005"), (1, "b", "01-01-2010"), (1, "b", "01-01-2011"), (3, "d", "01-01-2001"), (4, "f", "01-01-2004"), (None, "g", "01-01-2004")]


def shuffles(df):
    """The exchanges in the plan of `df`."""
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_timeline_merge_shuffles_once(spark):
    assert shuffles(M.scd2_merge_timeline(history_df(spark, STORED), updates_df(spark, REPORTS))) == 1


def test_versions_are_traced_in_the_same_shuffle(spark):
    reports = updates_df(spark, REPORTS)
    batches = spark.createDataFrame([(1, dt.datetime(2025, 1, 1), "post")], "batch_id long, received_at timestamp, source string")
    assert shuffles(traced_merge(history_df(spark, STORED), reports, F.broadcast(batches))) == 1


def test_versions_of_frequent_clients_are_traced_like_others(spark):
    history, updates = history_df(spark, STORED), updates_df(spark, REPORTS * 2).withColumn("came", F.col("captured_at"))
    common, frequent = (M.scd2_merge_timeline(history, updates, most_rows=n, arrival="came") for n in (1000, 1))
    assert bag(common.collect()) == bag(frequent.collect())
    told = {(row["Id"], row["address"], row["movedIn"]): (row["stored"], row["reports"]) for row in frequent.collect()}
    assert told[1, "b", "01-01-2010"] == (True, 2) and told[4, "f", "01-01-2004"] == (False, 2) and told[2, "a", "01-01-2001"] == (True, 0)


def test_candidates_are_shuffled_once(spark):
    assert shuffles(M.candidate_versions(history_df(spark, STORED), updates_df(spark, REPORTS))) == 1


def test_more_rows_get_more_tasks(spark):
    rows = spark.range(1000)
    assert together(rows, ["id"], 1000, rows_per_task=10).rdd.getNumPartitions() == 100


def test_tasks_stay_small_with_many_shuffle_partitions(spark):
    """Adaptive execution would put these few bytes into fewer tasks."""
    rows = spark.range(1000)
    found = together(rows, ["id"], 1000, rows_per_task=1000 // 7).select(F.spark_partition_id()).distinct().count()
    assert found == 8 == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_frequent_clients_merge_like_others(spark):
    history, updates = history_df(spark, STORED), updates_df(spark, REPORTS)
    common, frequent = (M.scd2_merge_timeline(history, updates, most_rows=n) for n in (1000, 1))
    assert bag(common.collect()) == bag(frequent.collect())


def test_frequent_clients_merge_like_others_by_the_classic_rules(spark, monkeypatch):
    history, updates = history_df(spark, STORED), updates_df(spark, REPORTS)
    jobs = [M.scd2_merge_compat, M.candidate_versions, M.apply_backdates, M.detect_backdates]
    common = [bag(job(history, updates).collect()) for job in jobs]
    sizes = M.key_sizes
    monkeypatch.setattr(M, "key_sizes", lambda rows, keys, mark, most_rows: sizes(rows, keys, mark, 1))
    assert common == [bag(job(history, updates).collect()) for job in jobs]


def test_key_sizes_name_frequent_keys(spark):
    count, found = key_sizes(history_df(spark, STORED), ["Id"], F.lit(1), most_rows=2)
    assert (count, [row["Id"] for row in found]) == (8, [1])


def test_copies_of_stored_versions_are_believed_once(spark):
    reports = updates_df(spark, REPORTS).withColumn("known_at", F.col("captured_at"))
    once, twice = (believed_history(history_df(spark, rows), reports) for rows in (list(dict.fromkeys(STORED)), STORED * 2))
    assert bag(once.collect()) == bag(twice.collect())
