"""Row-level views of a stored history used by the profiles and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versionline.functions.dates import day_first_date
from versionline.functions.text import place_of

HISTORY_COLUMNS = ["Id", "firstName", "lastName", "address", "movedIn", "movedOut", "status"]


def with_dates(history: DataFrame) -> DataFrame:
    """History rows with `start_d` and `end_d`: the parsed start and end, NULL
    when the text is not a valid day-first date."""
    return history.withColumn("start_d", day_first_date("movedIn")).withColumn("end_d", day_first_date("movedOut"))


def dated_rows(history: DataFrame) -> DataFrame:
    """History rows whose start is a valid date, with `start_d` and `end_d`."""
    return with_dates(history).where(F.col("start_d").isNotNull())


def stays(history: DataFrame) -> DataFrame:
    """Distinct (Id, address, movedIn, movedOut) with both dates valid and an
    end not before the start, with their length in `days` and `place`."""
    return (
        history.select("Id", "address", "movedIn", "movedOut")
        .dropDuplicates()
        .transform(with_dates)
        .where(F.col("start_d").isNotNull() & F.col("end_d").isNotNull() & (F.col("end_d") >= F.col("start_d")))
        .withColumn("days", F.datediff("end_d", "start_d"))
        .withColumn("place", place_of("address"))
    )


def client_days(history: DataFrame) -> DataFrame:
    """Distinct (Id, start_d) of rows with a valid start, flagged `first` on each
    client's earliest date.

    The window runs over at most one row per client and calendar day, so a
    client with very many rows still costs a bounded sort.
    """
    from pyspark.sql import Window

    days = dated_rows(history).select("Id", "start_d").dropDuplicates()
    first = F.min("start_d").over(Window.partitionBy("Id"))
    return days.withColumn("first", F.col("start_d") == first)
