"""Connected components of links between ids, by alternating large-star and small-star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest one around that node."""
    both = edges.union(edges.select("low", "high")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("near")).select("node", F.least("node", "near").alias("low"))
    return both.where("near > node").join(least, "node").select(F.col("near").alias("high"), "low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("high").agg(F.min("low").alias("least"))
    moved = edges.join(least, "high").where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.union(least)


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest id reachable, for every id that has a link to another.

    ``links`` has two columns of ids, in either direction and repeated at will; null ids and
    links of an id with itself say nothing and are left out. Every pass writes its edges to
    the checkpoint folder, so a lost executor costs no more than one pass. No node's
    neighbours are gathered: each pass is made of minima and joins. A table without links
    gives an empty result.
    """
    a, b = links.columns
    edges = (
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("high") != F.col("low")))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        edges = _small_star(_large_star(edges).distinct()).distinct().checkpoint()
        state = edges.agg(
            F.count("*").alias("n"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")).alias("digest")
        ).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        before = state
