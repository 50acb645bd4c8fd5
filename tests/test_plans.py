"""Plan checks: jobs stay in the JVM (no Python evaluation of rows), never
pair rows without an equi-join key, and read only the columns they use."""

import os

import pytest

EXTRA = ["household_components", "stay_length_quantiles", "approx_distinct_addresses_by_place", "approx_feed_clients_per_day"]
FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "BroadcastNestedLoopJoin", "CartesianProduct"]
STREAMING = {"streaming_history_merge", "streaming_current_addresses", "streaming_dedupe_updates", "streaming_updates_per_hour"}


def test_scans_prune_columns(spark, data_dir):
    from versionline.plans.profiles import moves_per_client

    df = moves_per_client(spark, os.path.join(data_dir, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<Id:bigint,movedIn:string>" in plan
