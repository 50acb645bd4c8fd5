"""Profiles of stored histories: moves, stays, places and their flows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from versionline.functions.text import place_of
from versionline.operators.ordering import neighbour_values
from versionline.operators.versions import client_days, dated_rows, stays
from versionline.sources import materialize, read_history


def moves_per_client(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client: first and last valid move-in date and the number of moves
    (distinct valid dates minus one)."""
    rows = dated_rows(read_history(spark, base_dir))
    return rows.groupBy("Id").agg(
        F.min("start_d").alias("first_moved_in"),
        F.max("start_d").alias("last_moved_in"),
        (F.countDistinct("start_d") - 1).alias("moves"),
    )


def moves_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per calendar year: arrivals (clients' earliest dates) and moves (later
    dates), counted over distinct (client, date)."""
    days = client_days(read_history(spark, base_dir))
    return days.groupBy(F.year("start_d").alias("year")).agg(
        F.sum(F.col("first").cast("long")).alias("arrivals"),
        F.sum((~F.col("first")).cast("long")).alias("moves"),
    )


def stay_length_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per client: number of stays and their mean, shortest and longest length
    in days."""
    s = stays(read_history(spark, base_dir))
    return s.groupBy("Id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.avg("days").alias("avg_days"),
        F.min("days").alias("min_days"),
        F.max("days").alias("max_days"),
    )


def place_stay_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per town (NULL for addresses without one): number of stays and mean length."""
    s = stays(read_history(spark, base_dir))
    return s.groupBy("place").agg(F.count(F.lit(1)).alias("stays"), F.avg("days").alias("avg_days"))


def stay_survival_by_place(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per town and length at which a stay there ended: the share of stays that
    last longer (Kaplan-Meier).  Stays that still go on count as long as they
    are known to have lasted."""
    rows = dated_rows(read_history(spark, base_dir).select("Id", "address", "movedIn", "movedOut").distinct())
    latest = rows.agg(F.max("start_d")).first()[0]
    ended = F.col("end_d").isNotNull()
    length = F.datediff(F.coalesce("end_d", F.lit(latest)), "start_d")
    # One row per town and length before any window, so a large town is a few
    # thousand rows.
    days = rows.groupBy(place_of("address").alias("place"), length.alias("days")).agg(F.count("*").alias("stays"), F.count_if(ended).alias("ended"))
    longest_first = Window.partitionBy("place").orderBy(F.desc("days"))
    steps = days.where("days >= 0").withColumn("at_risk", F.sum("stays").over(longest_first)).where("ended > 0")
    so_far = Window.partitionBy("place").orderBy("days")
    survival = F.product(1 - F.col("ended") / F.col("at_risk")).over(so_far)
    return steps.select("place", "days", "at_risk", "ended", survival.alias("survival"))


def top_places_by_inflow(spark: SparkSession, base_dir: str, top: int = 20) -> DataFrame:
    """The towns with the most arrivals (distinct client, town, date), ranked."""
    rows = dated_rows(read_history(spark, base_dir)).withColumn("place", place_of("address"))
    arrivals = (
        rows.where(F.col("place").isNotNull())
        .select("Id", "place", "start_d")
        .dropDuplicates()
        .groupBy("place")
        .agg(F.count(F.lit(1)).alias("arrivals"))
    )
    return _ranked(arrivals, [F.col("arrivals").desc(), F.col("place").asc()], top, ["place", "arrivals"])


def _ranked(df: DataFrame, order: list, top: int, cols: list[str]) -> DataFrame:
    # orderBy + limit plans a per-partition top-k followed by a merge of `top`
    # rows, so only `top` rows per partition ever move; the rank is then
    # numbered over those few rows.
    best = df.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *cols)


def most_frequent_movers(spark: SparkSession, base_dir: str, top: int = 100) -> DataFrame:
    """The clients with the most distinct valid move-in dates, ranked."""
    versions = (
        dated_rows(read_history(spark, base_dir))
        .groupBy("Id")
        .agg(F.countDistinct("start_d").alias("versions"))
    )
    return _ranked(versions, [F.col("versions").desc(), F.col("Id").asc()], top, ["Id", "versions"])


def _address_steps(history: DataFrame, drop_null_address: bool = False) -> DataFrame:
    """Distinct (Id, start_d, address) of rows with a valid start, each with the
    previous step's address (`prev_address`) and whether one exists."""
    steps = dated_rows(history).select("Id", "start_d", "address")
    if drop_null_address:
        steps = steps.where(F.col("address").isNotNull())
    steps = steps.dropDuplicates().withColumn("one", F.lit(1))
    return neighbour_values(
        steps, ["Id"], "start_d", ["address"], ["address", "one"], ["prev_address", "has_prev"], "previous"
    )


def place_migration_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves between towns: consecutive distinct (date, address) steps of a
    client whose towns differ (NULL towns equal), counted per (from, to)."""
    steps = _address_steps(read_history(spark, base_dir))
    steps = steps.withColumn("to_place", place_of("address")).withColumn("from_place", place_of("prev_address"))
    moves = steps.where(F.col("has_prev").isNotNull() & ~F.col("from_place").eqNullSafe(F.col("to_place")))
    return moves.groupBy("from_place", "to_place").agg(F.count(F.lit(1)).alias("moves"))


def returning_clients(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients who moved back to an address they had left: steps whose address
    appeared at an earlier step but not at the one just before."""
    steps = _address_steps(read_history(spark, base_dir), drop_null_address=True)
    first_seen = F.min("start_d").over(Window.partitionBy("Id", "address"))
    steps = steps.withColumn("first_seen", first_seen)
    returns = steps.where(
        (F.col("start_d") > F.col("first_seen"))
        & F.col("has_prev").isNotNull()
        & (F.col("prev_address") != F.col("address"))
    )
    return returns.groupBy("Id").agg(F.count(F.lit(1)).alias("returns"))


def clients_never_moved(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients whose validly dated rows form exactly one (address, movedIn)."""
    pairs = dated_rows(read_history(spark, base_dir)).select("Id", "address", "movedIn").dropDuplicates()
    one = pairs.groupBy("Id").agg(F.count(F.lit(1)).alias("n"), F.max(F.struct("address", "movedIn")).alias("p"))
    return one.where(F.col("n") == 1).select("Id", F.col("p.address").alias("address"), F.col("p.movedIn").alias("movedIn"))


def rolling_moves_12m(spark: SparkSession, base_dir: str) -> DataFrame:
    """Moves per calendar month (every month from the first to the last, zeros
    included) with the total over the trailing twelve months."""
    days = client_days(read_history(spark, base_dir)).where(~F.col("first"))
    per_month = days.groupBy(F.trunc("start_d", "month").alias("month")).agg(F.count(F.lit(1)).alias("moves"))
    # The calendar has one row per month between the first and the last: a
    # size bounded by the date range, not by the data.
    calendar = per_month.agg(F.min("month").alias("lo"), F.max("month").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )
    full = calendar.join(per_month, "month", "left").select("month", F.coalesce("moves", F.lit(0)).alias("moves"))
    trailing = Window.orderBy("month").rowsBetween(-11, 0)
    return full.withColumn("trailing_12m", F.sum("moves").over(trailing))


def address_occupancy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per exact address text: distinct clients who lived there and row count."""
    h = read_history(spark, base_dir).where(F.col("address").isNotNull())
    return h.groupBy("address").agg(F.countDistinct("Id").alias("clients"), F.count(F.lit(1)).alias("rows"))


def version_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored row with `version`, the dense rank of its valid start date
    among its client's valid dates (NULL for invalid dates).

    Ranks are numbered over distinct (client, date) — bounded per client by the
    calendar — and joined back on (client, date), which spreads a client with
    very many rows over many tasks.
    """
    from versionline.functions.dates import day_first_date

    history = read_history(spark, base_dir).withColumn("start_d", day_first_date("movedIn"))
    days = history.where(F.col("start_d").isNotNull()).select("Id", "start_d").dropDuplicates()
    ranks = days.withColumn("version", F.row_number().over(Window.partitionBy("Id").orderBy("start_d")))
    out = history.join(ranks, ["Id", "start_d"], "left")
    return out.select("Id", "firstName", "lastName", "address", "movedIn", "movedOut", "status", "version")


def change_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored history as move events: each distinct (date, address) step of
    a client whose address differs from the previous step's (NULLs equal),
    the first step included with no origin."""
    steps = _address_steps(read_history(spark, base_dir))
    events = steps.where(F.col("has_prev").isNull() | ~F.col("prev_address").eqNullSafe(F.col("address")))
    return events.select(
        "Id",
        F.col("start_d").alias("moved_on"),
        F.col("prev_address").alias("from_address"),
        F.col("address").alias("to_address"),
    )


def collapse_repeated_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of consecutive validly dated rows at the same address merged into
    one stay (first row's names and start, last row's end and flag); rows with
    an invalid start come back unchanged."""
    from versionline.operators.versions import with_dates

    history = with_dates(read_history(spark, base_dir))
    bad = history.where(F.col("start_d").isNull())
    good = history.where(F.col("start_d").isNotNull()).withColumn("one", F.lit(1))
    ties = ["address", "firstName", "lastName", "movedOut", "status"]
    marked = neighbour_values(
        good,
        ["Id"],
        "start_d",
        ties,
        ["address", "one"],
        ["next_address", "has_next"],
        "next",
        previous_names=["prev_address", "has_prev"],
    )
    starts = F.col("has_prev").isNull() | ~F.col("prev_address").eqNullSafe(F.col("address"))
    ends = F.col("has_next").isNull() | ~F.col("next_address").eqNullSafe(F.col("address"))
    edges = marked.withColumn("is_start", starts).withColumn("is_end", ends).where(F.col("is_start") | F.col("is_end"))
    # The second pass reads the run edges twice; materialise them once.
    edges = materialize(edges)
    # Among run edges, a run's last row is the start row itself or the edge right after it,
    # also where the two are exact copies.
    edges = neighbour_values(
        edges.drop("next_address", "has_next", "prev_address", "has_prev"),
        ["Id"],
        "start_d",
        [*ties, "is_end"],
        ["movedOut", "status"],
        ["run_out", "run_status"],
        "next",
    )
    runs = edges.where(F.col("is_start")).select(
        "Id",
        "firstName",
        "lastName",
        "address",
        "movedIn",
        F.when(F.col("is_end"), F.col("movedOut")).otherwise(F.col("run_out")).alias("movedOut"),
        F.when(F.col("is_end"), F.col("status")).otherwise(F.col("run_status")).alias("status"),
    )
    cols = ["Id", "firstName", "lastName", "address", "movedIn", "movedOut", "status"]
    return runs.unionByName(bad.select(*cols))


def name_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clients reported under two or more (firstName, lastName) pairs across the
    stored history and the feed."""
    from versionline.sources import read_updates

    names = (
        read_history(spark, base_dir)
        .select("Id", "firstName", "lastName")
        .unionByName(read_updates(spark, base_dir).select("Id", "firstName", "lastName"))
        .where(F.col("Id").isNotNull())
        .dropDuplicates()
    )
    counts = names.groupBy("Id").agg(F.count(F.lit(1)).alias("name_variants"))
    return counts.where(F.col("name_variants") >= 2)
