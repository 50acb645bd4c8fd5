"""Type 2 histories from full extracts, for sources that send no changes."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def history_from_extracts(extracts: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Versions (Id, address, movedIn, movedOut, status) from full client lists.

    `extracts` has one row per extract day (`taken_on`), Id and address; `days`
    names all extracts that were taken, so that an empty one counts too.  A
    version is an unbroken run of extracts that hold the client at one address
    (NULLs equal).  It ends on the day of the next extract, and stays open when
    the last extract holds it.  If an extract lists a client more than once, the
    greatest address counts.
    """
    taken = F.array(*[F.lit(day) for day in sorted(set(days))])
    listed = extracts.groupBy("Id", "taken_on").agg(F.max("address").alias("address"))
    placed = listed.withColumn("nth", F.array_position(taken, F.col("taken_on")).cast("int")).where("nth > 0")
    client = Window.partitionBy("Id").orderBy("nth")
    goes_on = (F.lag("nth").over(client) == F.col("nth") - 1) & F.lag("address").over(client).eqNullSafe(F.col("address"))
    runs = placed.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("run", F.sum("starts").over(client))
    versions = runs.groupBy("Id", "run").agg(F.first("address").alias("address"), F.min("taken_on").alias("start"), F.max("nth").alias("last"))
    end = F.get(taken, F.col("last"))
    text = lambda day: F.date_format(day, "dd-MM-yyyy")
    return versions.select("Id", "address", text(F.col("start")).alias("movedIn"), text(end).alias("movedOut"), end.isNull().alias("status"))
