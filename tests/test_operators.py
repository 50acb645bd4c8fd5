"""Skew-safe helpers against their plain forms, on rows built here."""

import random

import pytest
from pyspark.sql import functions as F
from versionline.operators.skew import _dealt, lookup_join, product_join

from helpers import bag


def _rows(n=400, seed=7):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        key = rnd.choice([1, 1, 1, 1, 2, 3, None])  # key 1 is hot
        day = rnd.choice([None, 1, 2, 3, 5, 8, 13])
        tie = rnd.choice([None, "a", "b", "c"])
        out.append((key, day, tie, i))
    return out


def test_product_join_equals_plain_join(spark):
    rnd = random.Random(1)
    big = spark.createDataFrame([(rnd.choice([1, 1, 1, 2, None]), i) for i in range(300)], "k bigint, a int")
    small = spark.createDataFrame([(rnd.choice([1, 2, 3, None]), i) for i in range(40)], "k bigint, b int")
    got = product_join(big, small, ["k"], pairs_per_part=50)
    want = big.join(small, "k")
    assert bag(got.select("k", "a", "b").collect()) == bag(want.select("k", "a", "b").collect())


def _tasks_of_frequent_key(spark, join):
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        return join().where("k = 1").select(F.spark_partition_id()).distinct().count()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_equals_plain_join(spark, how):
    rows = spark.createDataFrame(_rows(), "k bigint, d int, t string, v int")
    found = spark.createDataFrame([(4 if how == "left_anti" else 1, "x"), (2, "y"), (None, "z")], "k bigint, name string")
    got = lookup_join(rows, found, ["k"], how, rows_per_part=10)
    want = rows.join(found, "k", how)
    assert got.columns == want.columns and bag(got.collect()) == bag(want.collect())
    assert _tasks_of_frequent_key(spark, lambda: lookup_join(rows, found, ["k"], how, rows_per_part=10)) > 1


def test_pairs_of_a_frequent_key_need_few_copies(spark):
    left, right = (spark.range(1000).select(F.lit(1).alias("k"), F.col("id").alias(name)) for name in "ab")
    parts = spark.createDataFrame([(1, 10, 10)], "k int, __vl_left int, __vl_right int")
    assert _dealt(left, parts, ["k"], "__vl_left", "__vl_right").count() == 10_000
    assert product_join(left, right, ["k"], pairs_per_part=10_000).distinct().count() == 1_000_000
    assert _tasks_of_frequent_key(spark, lambda: product_join(left, right, ["k"], pairs_per_part=10_000)) > 1
