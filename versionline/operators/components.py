"""Connected components of a large graph, with a bounded number of rounds.

Alternating large-star and small-star steps (Kiveris, Lattanzi, Mirrokni,
Rastogi and Vassilvitskii, "Connected Components in MapReduce and Beyond",
SoCC 2014).  Each step is one aggregation and one join; the number of rounds
grows with the logarithm of the component size rather than with its diameter,
so long chains do not need thousands of rounds the way label propagation
would.  Edges are never paired with one another, and every round is
checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from versionline.sources.sinks import materialize


def _normalised(edges: DataFrame) -> DataFrame:
    """Undirected edges as (hi, lo) with hi > lo; self loops dropped."""
    return (
        edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
        .where(F.col("u") != F.col("v"))
        .distinct()
    )


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _large_star(edges: DataFrame) -> DataFrame:
    # Every node links its larger neighbours to the smallest node it sees.
    both = _both_ways(edges)
    low = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("m", "u").alias("m"))
    return _normalised(both.where(F.col("v") > F.col("u")).join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(edges: DataFrame) -> DataFrame:
    # Every node links itself and its smaller neighbours to the smallest of them.
    down = _both_ways(edges).where(F.col("v") < F.col("u"))
    low = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(low, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _normalised(linked.unionByName(low.select("u", F.col("m").alias("v"))))


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every component is a star around its smallest node: no node is
    the smaller end of one edge and the larger end of another, and every
    larger end has a single edge."""
    centres_as_leaves = edges.select(F.col("v").alias("x")).join(edges.select(F.col("u").alias("x")), "x", "left_semi")
    if centres_as_leaves.limit(1).count() > 0:
        return False
    return edges.groupBy("u").count().where(F.col("count") > 1).limit(1).count() == 0


def connected_components(edges: DataFrame, max_rounds: int = 200) -> DataFrame:
    """Map every node of the undirected graph `edges` (columns u, v of one
    orderable type) to the smallest node of its component, as (node, root)."""
    current = materialize(_normalised(edges))
    for _ in range(max_rounds):
        if _is_star_forest(current):
            leaves = current.select(F.col("u").alias("node"), F.col("v").alias("root"))
            centres = current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            return leaves.unionByName(centres)
        current = materialize(_small_star(_large_star(current)))
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
