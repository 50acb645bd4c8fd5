"""Timelines of values per client, and their combination period by period.

A timeline is a DataFrame (Id, day, value): from that day on, the client has
that value, a struct, or none where it is NULL.  There is at most one row per
client and day.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from versionline.operators.asof import dated_versions, version_segments


def address_timeline(history: DataFrame) -> DataFrame:
    """Each client's address in force, as a struct: among the versions in force
    on a day, that with the latest start, then the greatest address."""
    segments = version_segments(dated_versions(history))
    return segments.select("Id", F.col("seg_day").alias("day"), F.when(F.col("w").isNotNull(), F.struct("w.address")).alias("value"))


def periods_of_all(timelines: dict[str, DataFrame]) -> DataFrame:
    """The longest periods in which a client has a value on every timeline and
    none of them changes: Id, one struct per timeline, valid_from and valid_to
    (the day after the last; NULL if the period never ends).

    The timelines are laid over one another, so no version of one is paired with
    the versions of another, and a client costs one sort of the days on which
    anything changes.
    """
    marked = [
        timeline.where("Id IS NOT NULL").select("Id", "day", F.struct(F.col("value").alias("now")).alias(name)) for name, timeline in timelines.items()
    ]
    changes = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), marked)
    days = changes.groupBy("Id", "day").agg(*[F.max(name).alias(name) for name in timelines])
    by_day = Window.partitionBy("Id").orderBy("day")
    held = days.select("Id", "day", *[F.last(name, ignorenulls=True).over(by_day)["now"].alias(name) for name in timelines])
    complete = reduce(lambda a, b: a & b, [F.col(name).isNotNull() for name in timelines])
    held = held.withColumn("state", F.when(complete, F.struct(*timelines)))
    changed = held.withColumn("same", F.col("state").eqNullSafe(F.lag("state").over(by_day))).where("NOT same")
    periods = changed.withColumn("valid_to", F.lead("day").over(by_day)).where("state IS NOT NULL")
    return periods.select("Id", *timelines, F.col("day").alias("valid_from"), "valid_to")
