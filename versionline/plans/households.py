"""Households: clients linked by living at the same address at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from versionline.operators.versions import with_dates
from versionline.operators.components import connected_components
from versionline.sources import materialize, read_history

_FAR_FUTURE = "9999-12-31"


def overlap_groups(history: DataFrame) -> DataFrame:
    """(Id, address, grp) edges: per address, stays whose periods chain by
    overlap form one group (periods run from a valid start up to, not
    including, the end; no end when it is missing or invalid).

    Sorting an address's stays by start, a stay opens a new group when it
    starts at or after the latest end seen so far; the groups are the
    connected components of the overlap graph at that address, found without
    pairing stays.  Only the first stay of a start day can open a group (a
    non-empty stay ends after its start), so the sweep runs over one summary
    row per (address, start day): an address with very many stays costs a
    sort bounded by the calendar, not by its row count.
    """
    rows = with_dates(history).where(F.col("start_d").isNotNull() & F.col("address").isNotNull())
    rows = rows.withColumn("end_x", F.coalesce("end_d", F.to_date(F.lit(_FAR_FUTURE))))
    # Both the day summary and the edges read these stays; materialise the
    # narrow projection once instead of scanning and parsing the history twice.
    rows = materialize(rows.where(F.col("end_x") > F.col("start_d")).select("Id", "address", "start_d", "end_x"))
    days = rows.groupBy("address", "start_d").agg(F.max("end_x").alias("day_reach"))
    by_day = Window.partitionBy("address").orderBy("start_d")
    reach = F.max("day_reach").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    days = days.withColumn("opens", (reach.isNull() | (F.col("start_d") >= reach)).cast("int"))
    days = days.withColumn("grp", F.sum("opens").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    edges = rows.join(days.select("address", "start_d", "grp"), ["address", "start_d"]).select("Id", "address", "grp").distinct()
    shared = edges.groupBy("address", "grp").agg(F.count(F.lit(1)).alias("ids")).where(F.col("ids") >= 2)
    return edges.join(shared.select("address", "grp"), ["address", "grp"]).select("Id", "address", "grp")


def connected_labels(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Smallest Id of each connected component of a bipartite (Id, group)
    graph, for every Id in it.

    Clients and groups become nodes of one graph, ordered so that every client
    sorts before every group; the smallest node of a component is then its
    smallest client Id.
    """
    client = F.struct(F.lit(0).alias("kind"), F.col("Id").alias("id"), F.lit(None).cast("string").alias("address"), F.lit(None).cast("int").alias("grp"))
    group = F.struct(F.lit(1).alias("kind"), F.lit(None).cast("bigint").alias("id"), F.col("address"), F.col("grp").cast("int").alias("grp"))
    graph = edges.select(client.alias("u"), group.alias("v"))
    roots = connected_components(graph)
    return roots.where(F.col("node.kind") == 0).select(F.col("node.id").alias("Id"), F.col("root.id").alias("label"))


def household_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each client linked to at least one other, with its household: the
    smallest Id of its connected group."""
    edges = overlap_groups(read_history(spark, base_dir))
    return connected_labels(spark, edges).select("Id", F.col("label").alias("household"))
