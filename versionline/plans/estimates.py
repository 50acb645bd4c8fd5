"""Approximate distinct counts and quantiles that scale without exact sets.

Distinct counts use Apache DataSketches HLL sketches (`hll_sketch_agg`), whose
small-cardinality list mode is exact in practice and whose large-cardinality
error is set by `lg_k`.  Quantiles use Spark's `percentile_approx`, whose rank
error is bounded by 1 / accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from versionline.functions.text import normalize_address, place_of
from versionline.functions.time import utc_date
from versionline.operators.versions import stays
from versionline.sources import read_history, read_updates


def approx_distinct(col: str, lg_k: int) -> F.Column:
    """Estimated distinct non-NULL values of `col` (relative standard error
    about 1.04 / sqrt(2 ** lg_k))."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, lg_k))


def approx_distinct_addresses_by_place(spark: SparkSession, base_dir: str, lg_k: int = 14) -> DataFrame:
    """Per town: estimated number of distinct addresses (case and spacing
    ignored) across the stored history and the feed."""
    addresses = (
        read_history(spark, base_dir)
        .select("address")
        .unionByName(read_updates(spark, base_dir).select("address"))
        .where(F.col("address").isNotNull())
    )
    keyed = addresses.select(place_of("address").alias("place"), normalize_address("address").alias("norm"))
    return keyed.groupBy("place").agg(approx_distinct("norm", lg_k).alias("addresses"))


def stay_length_quantiles(spark: SparkSession, base_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Number of stays and the approximate 50th, 90th and 99th percentile of
    their length in days."""
    s = stays(read_history(spark, base_dir))
    q = F.percentile_approx("days", [0.5, 0.9, 0.99], accuracy)
    out = s.agg(F.count(F.lit(1)).alias("stays"), q.alias("q"))
    return out.select(
        "stays",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_feed_clients_per_day(spark: SparkSession, base_dir: str, lg_k: int = 16) -> DataFrame:
    """Per UTC capture day: feed rows (exact) and estimated distinct clients."""
    u = read_updates(spark, base_dir)
    return u.groupBy(utc_date("captured_at").alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), approx_distinct("Id", lg_k).alias("clients")
    )
