"""Addresses and towns over time: how full, how sought after, and since when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from versionline.functions.text import place_of
from versionline.operators.levels import level_changes
from versionline.operators.versions import dated_rows
from versionline.operators.walks import walk_shares
from versionline.plans.profiles import place_migration_flows
from versionline.sources import materialize, read_history


def peak_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per address: the most clients who lived there at once, the first day on which
    they did, and the first day after it with fewer (NULL: none yet).

    A client lives at an address on the days of any of its versions there, from the
    start to the day before the end; a version without a valid end goes on.
    """
    rows = dated_rows(read_history(spark, base_dir)).where("address IS NOT NULL AND (end_d IS NULL OR end_d > start_d)")
    ends = F.array(F.struct(F.col("start_d").alias("day"), F.lit(1).alias("step")), F.struct(F.col("end_d").alias("day"), F.lit(-1).alias("step")))
    # Versions that begin or end are summed per day first, so no window sees more
    # than a row per calendar day, however many rows a client or address has.
    days = rows.select("Id", "address", F.inline(ends)).where("day IS NOT NULL").groupBy("address", "Id", "day").agg(F.sum("step").alias("step"))
    of_client = Window.partitionBy("address", "Id").orderBy("day")
    versions = days.withColumn("open", F.sum("step").over(of_client))
    # Overlapping versions of a client count as one.
    here, before = (F.col("open") > 0).cast("int"), F.coalesce(F.lag("open").over(of_client) > 0, F.lit(False)).cast("int")
    moves = versions.select("address", "day", (here - before).alias("step"))
    changes = moves.groupBy("address", "day").agg(F.sum("step").alias("step")).where("step != 0")
    of_address = Window.partitionBy("address").orderBy("day")
    levels = changes.select("address", "day", F.sum("step").over(of_address).alias("clients"), F.lead("day").over(of_address).alias("until"))
    peak = levels.groupBy("address").agg(F.max(F.struct("clients", (-F.unix_date("day")).alias("earliest"), "day", "until")).alias("peak"))
    return peak.select("address", "peak.clients", F.col("peak.day").alias("since"), "peak.until")


def place_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Towns by where movers end up: the share of its time that a client would spend
    in each who moves on for ever as others did (see `walk_shares`)."""
    flows = place_migration_flows(spark, base_dir)
    links = flows.select(F.col("from_place").alias("source"), F.col("to_place").alias("target"), F.col("moves").alias("weight"))
    return walk_shares(links).withColumnRenamed("node", "place")


def inflow_change_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Months in which a town's arrivals change their level, with the mean arrivals
    per month before and after.  An arrival is a distinct client, town and date."""
    rows = dated_rows(read_history(spark, base_dir)).select("Id", place_of("address").alias("place"), "start_d").where("place IS NOT NULL")
    arrivals = rows.distinct().groupBy("place", F.trunc("start_d", "month").alias("month")).agg(F.count("*").alias("number"))
    monthly = materialize(arrivals)
    first, last = monthly.agg(F.min("month"), F.max("month")).first()
    if first is None:
        return spark.createDataFrame([], "place string, month date, before double, after double")
    return level_changes(monthly, first, last, "place")
