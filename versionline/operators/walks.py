"""Where a random walk over weighted links ends up."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versionline.sources.sinks import materialize


def walk_shares(links: DataFrame, follow: float = 0.85, tolerance: float = 1e-9) -> DataFrame:
    """The share of its time that an endless random walk spends at each node.

    `links` has source, target and weight.  At each step the walk follows a link of
    its node with the chance `follow`, heavier links more often; otherwise, and at
    nodes without links onwards, it goes on from any node.  Links without a
    positive weight or with a NULL end are ignored.  Returns node and share, a part of 1.

    Steps are repeated until the shares change by less than `tolerance` in all.
    Each one shrinks the change at least by `follow`, so this ends.
    """
    links = links.where("weight > 0 AND source IS NOT NULL AND target IS NOT NULL")
    links = links.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
    onwards = links.groupBy("source").agg(F.sum("weight").alias("total"))
    chances = materialize(links.join(onwards, "source").select("source", "target", (follow * F.col("weight") / F.col("total")).alias("chance")))
    nodes = materialize(chances.select(F.col("source").alias("node")).union(chances.select("target")).distinct())
    count = nodes.count()
    shares = nodes.withColumn("share", F.lit(1.0 / max(count, 1)))
    change = 1.0 if count else 0.0
    while change >= tolerance:
        steps = shares.join(chances, F.col("node") == F.col("source")).groupBy(F.col("target").alias("node"))
        arrived = steps.agg(F.sum(F.col("share") * F.col("chance")).alias("arrived"))
        moved = materialize(shares.join(arrived, "node", "left").select("node", "share", F.coalesce("arrived", F.lit(0.0)).alias("arrived")))
        # What followed no link is spread evenly.
        elsewhere = (1.0 - moved.agg(F.sum("arrived")).first()[0]) / count
        now = F.col("arrived") + elsewhere
        change = moved.agg(F.sum(F.abs(now - F.col("share")))).first()[0]
        shares = moved.select("node", now.alias("share"))
    return shares
