"""Connected components of a graph given as edges, found by distributed union-find."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``node, component``.

    ``edges`` has two columns of comparable ids.  Nulls, loops and repeated
    edges are ignored, so a node without another edge has no row.

    Every round first hooks the larger neighbours of a node onto its smallest
    neighbour, then the smaller ones.  The edges shrink to stars around the
    smallest nodes; the number of rounds grows with the logarithm of the longest
    path.  All steps are joins and partial aggregates, so a node with very many
    edges is no single task's work.
    """
    left, right = edges.columns
    links = materialize(edges.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
                        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v"))).distinct())
    seen = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct())
        seen = state
        both = links.union(links.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        links = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = links.groupBy("u").agg(F.min("v").alias("m"))
        hooked = links.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(hooked.union(least).distinct())
