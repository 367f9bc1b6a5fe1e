"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from autoscope.session import materialize


def _lowest(edges: DataFrame) -> DataFrame:
    """``u, v, low``: every edge with the lowest neighbour of ``u``, or ``u`` itself."""
    low = edges.groupBy("u").agg(F.least("u", F.min("v")).alias("low"))
    return edges.join(low, "u")


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``id, component`` for every vertex of ``edges``; a component is named by its lowest id.

    Alternates between hanging larger and smaller neighbours on the lowest
    one, until every vertex hangs on one that hangs on itself only. That needs
    a number of rounds near the logarithm of the longest path. Each round is
    written to the shared folder, so lineage stays short and a lost executor
    costs no earlier round. ``edges`` are computed once.
    """
    first = now = materialize(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "components"
    )
    while True:
        links = now.where("u != v")
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _lowest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        smaller = _lowest(larger.distinct())
        # The lowest neighbour gets an edge to itself.
        star = smaller.select(F.col("v").alias("u"), F.col("low").alias("v")).unionByName(
            smaller.select("u", F.col("low").alias("v"))
        )
        now = materialize(star.distinct(), "components")
        if not now.groupBy("u").agg(F.min("v").alias("low"), F.max("v").alias("high")).where("low != high").limit(1).count():
            break
    alone = first.where("u = v")
    return now.unionByName(alone).groupBy(F.col("u").alias("id")).agg(F.min("v").alias("component"))
