"""Versions in force attached to fact tables keyed by client and time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionline.functions import utc_date
from versionline.operators.asof import winners_on_days
from versionline.sources import read_history
from versionline.sources.tables import read_events

VERSION_FIELDS = ("firstName", "lastName", "address", "movedIn", "movedOut")


def point_in_time_join(facts: DataFrame, history: DataFrame, client: str, time: str) -> DataFrame:
    """Every row of `facts` with the version of its client in force at its time.

    Versions start and end at midnight UTC, so the day decides.  Rows are neither
    lost nor multiplied; the version's fields are NULL where the client or time
    is NULL or no version is in force.
    """
    dated = facts.withColumns({"__vl_id": F.col(client), "__vl_day": utc_date(time)})
    points = dated.where(F.col("__vl_day").isNotNull()).select(F.col("__vl_id").alias("Id"), F.col("__vl_day").alias("day"))
    found = winners_on_days(history, points, VERSION_FIELDS).withColumnsRenamed({"Id": "__vl_id", "day": "__vl_day"})
    return dated.join(found, ["__vl_id", "__vl_day"], "left").select(*facts.columns, *VERSION_FIELDS)


def point_in_time_join_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each client event with the stored version in force at that instant."""
    return point_in_time_join(read_events(spark, base_dir), read_history(spark, base_dir), "client_id", "occurred_at")
