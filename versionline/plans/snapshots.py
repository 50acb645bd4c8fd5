"""Snapshots of the stored history: current rows, as-of views, typed copies,
and the current-address table maintained by upserts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionline.functions.dates import day_first_date
from versionline.functions.text import place_of
from versionline.operators import merge as M
from versionline.operators.asof import in_force_on
from versionline.operators.skew import together
from versionline.operators.versions import with_dates
from versionline.sources import new_folder, read_history, read_updates, write_snapshot

CURRENT_COLUMNS = ["Id", "firstName", "lastName", "address", "movedIn"]


def current_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each client's current stored address: among rows flagged current with a
    valid start, the latest (ties: greatest address, then names)."""
    return current_rows(read_history(spark, base_dir))


def current_rows(history: DataFrame) -> DataFrame:
    """Per client, the latest validly dated row flagged current (ties: greatest
    address, then names), as a partial aggregation."""
    cur = history.where(F.col("status")).withColumn("d", day_first_date("movedIn")).where(F.col("d").isNotNull())
    best = cur.groupBy("Id").agg(F.max(F.struct("d", "address", "firstName", "lastName", "movedIn")).alias("w"))
    return best.select("Id", *[F.col(f"w.{c}").alias(c) for c in CURRENT_COLUMNS[1:]])


def address_as_of(spark: SparkSession, base_dir: str, day: dt.date = dt.date(2020, 1, 1)) -> DataFrame:
    """Where every client lived on `day` (default 1 January 2020)."""
    w = in_force_on(read_history(spark, base_dir), day)
    return w.select("Id", "address", "movedIn", "movedOut")


def addresses_at_year_ends(history: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """(Id, year, address) of every client on 31 December of each year in a
    range: the version in force that day, as `in_force_on` picks it."""
    # A version is in force on 31 December of year y when it started in or
    # before y and ends after that day, i.e. in year y + 1 or later.
    rows = with_dates(history).where(F.col("start_d").isNotNull())
    lo = F.greatest(F.year("start_d"), F.lit(first_year))
    hi = F.when(F.col("end_d").isNull(), F.lit(last_year)).otherwise(
        F.least(F.year("end_d") - 1, F.lit(last_year))
    )
    spans = rows.select("Id", lo.alias("lo"), hi.alias("hi"), F.struct("start_d", "address").alias("w")).where("hi >= lo")
    # A client keeps one version per pair of years, so its list is short, and
    # rows are repeated by year only after the last shuffle.
    best = spans.groupBy("Id", "lo", "hi").agg(F.max("w").alias("w"))
    clients = best.groupBy("Id").agg(F.collect_list(F.struct("lo", "hi", "w")).alias("spans"))
    in_force = "transform(filter(spans, s -> s.lo <= year AND s.hi >= year), s -> s.w)"
    years = clients.select("Id", "spans", F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("year"))
    found = years.select("Id", "year", F.expr(f"array_max({in_force})").alias("w"))
    return found.where(F.col("w").isNotNull()).select("Id", "year", F.col("w.address").alias("address"))


def yearly_place_population(
    spark: SparkSession, base_dir: str, first_year: int = 2000, last_year: int = 2025
) -> DataFrame:
    """Residents per town on 31 December of each year in a range: each client
    counts once, at the address in force that day."""
    residents = addresses_at_year_ends(read_history(spark, base_dir), first_year, last_year)
    return residents.groupBy("year", place_of("address").alias("place")).agg(F.count(F.lit(1)).alias("residents"))


def typed_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored history with native dates (raw texts kept), written as a
    Parquet snapshot partitioned by start year."""
    h = read_history(spark, base_dir)
    typed = h.select(
        "Id",
        "firstName",
        "lastName",
        "address",
        day_first_date("movedIn").alias("valid_from"),
        day_first_date("movedOut").alias("valid_to"),
        F.col("status").alias("is_current"),
        F.col("movedIn").alias("raw_movedIn"),
        F.col("movedOut").alias("raw_movedOut"),
    )
    out = typed.withColumn("valid_from_year", F.year("valid_from"))
    # One task per year, or several for a large one, so that files are few.
    out = out.hint("rebalance", "valid_from_year")
    written = write_snapshot(out, new_folder(spark, "typed_history"), partition_by=["valid_from_year"])
    return written.drop("valid_from_year")


def upsert_current_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current-address table after upserting the whole feed into the stored
    current rows; written to a new folder."""
    history, updates = read_history(spark, base_dir), read_updates(spark, base_dir)
    table = current_rows(history).withColumn("origin", F.lit(0))
    table = upsert_current(table, updates)
    return write_snapshot(table, new_folder(spark, "current_addresses")).select(*CURRENT_COLUMNS)


def upsert_current(table: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge accepted feed rows into a one-row-per-client current table.

    `table` has the current columns and `origin` (0 stored, 1 reported).  Per
    client the latest date wins; on equal dates a report beats a stored row,
    then the greatest address and names.  The rule is a maximum, so upserting
    batches in any order and grouping gives the same table.  The result keeps
    `origin` so that it can be upserted into again.
    """
    reported = M.accepted_updates(updates).select(*CURRENT_COLUMNS).withColumn("origin", F.lit(1))
    both = table.select(*CURRENT_COLUMNS, "origin").unionByName(reported).withColumn("d", day_first_date("movedIn"))
    best = both.groupBy("Id").agg(F.max(F.struct("d", "origin", "address", "firstName", "lastName", "movedIn")).alias("w"))
    return best.select("Id", *[F.col(f"w.{c}").alias(c) for c in CURRENT_COLUMNS[1:]], F.col("w.origin").alias("origin"))


def history_diff(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct rows the timeline merge of the whole feed adds to or removes
    from the stored history."""
    history, updates = read_history(spark, base_dir), read_updates(spark, base_dir)
    merged = M.scd2_merge_timeline(history, updates)
    cols = list(history.columns)
    tagged = history.withColumn("side", F.lit(-1)).unionByName(merged.select(*cols).withColumn("side", F.lit(1)))
    tagged = together(tagged, cols, 2 * history.count())
    sides = tagged.groupBy(*cols).agg(F.min("side").alias("lo"), F.max("side").alias("hi"))
    once = sides.where(F.col("lo") == F.col("hi"))
    return once.select(*cols, F.when(F.col("hi") == 1, "added").otherwise("removed").alias("change"))


def compat_loss_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """(client, address, start) kept by the timeline merge but dropped by the
    classic merge."""
    history, updates = read_history(spark, base_dir), read_updates(spark, base_dir)
    key = ["Id", "address", "movedIn"]
    t = M.scd2_merge_timeline(history, updates).select(*key).withColumn("side", F.lit(1))
    c = M.scd2_merge_compat(history, updates).select(*key).withColumn("side", F.lit(0))
    sides = t.unionByName(c).groupBy(*key).agg(F.min("side").alias("lo"))
    return sides.where(F.col("lo") == 1).select(*key, F.lit(True).alias("lost"))
