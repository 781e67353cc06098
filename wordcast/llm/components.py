"""Connected components of a graph that never leaves the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcast.session import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """``links (node, other)`` with ``least``, the smallest of a node and its others.

    The minima are written first: with a plain table on either side Spark can split the join at a node with very
    many links."""
    least = links.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return links.join(stored(least, "smallest-links"), "node")


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (a, b)``; the component is its smallest reachable node.

    Alternates two steps until nothing changes: each node hands its smallest neighbour to its larger neighbours,
    then to its smaller ones. Links shrink to stars around the smallest nodes in few rounds, each written to the
    shared folder. Rows with a null end are ignored; a node linked only to itself is its own component."""
    known = links.where("a is not null and b is not null").select("a", "b")
    edges = stored(
        known.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct(), "links"
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        down = _to_smallest(both).where("other >= node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        near = _to_smallest(down.distinct())
        edges = stored(
            near.select("node", F.col("least").alias("other"))
            .unionByName(near.select(F.col("other").alias("node"), F.col("least").alias("other")))
            .distinct(),
            "links",
        )
        digest = F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
        before, state = state, edges.agg(F.count(F.lit(1)), digest).first()
        if state == before:
            return edges.groupBy("node").agg(F.min("other").alias("component"))
