"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import materialize


def _hook(links: DataFrame) -> DataFrame:
    """Link all smaller neighbours of each node, and the node itself, to its smallest neighbour."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    moved = links.join(least, "node").select(F.col("other").alias("node"), F.col("least").alias("other"))
    return moved.union(least.select("node", F.col("least").alias("other"))).filter("node > other").distinct()


def _lift(links: DataFrame) -> DataFrame:
    """Link all larger neighbours of each node to the smallest node among it and its neighbours."""
    both = links.union(links.select("other", "node"))
    least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
    return (both.filter("other > node").join(least, "node")
            .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two long columns; direction, repeats and links of a node to itself
    don't matter.  Returns ``node`` and ``component`` for every node that has a link to
    a smaller component member; nodes that are their own component's smallest, or that
    have no link, are left out.

    Links are re-hung round by round to smaller nodes until each component is a star
    around its smallest node.  That takes a number of rounds logarithmic in the
    component's size.  Each round is stored, so a lost executor repeats one round at most.
    """
    a, b = (F.col(c) for c in links.columns)
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).filter("node > other").distinct()
    links, before = materialize(links, "links"), None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select("node", F.col("other").alias("component"))
        links, before = materialize(_hook(_lift(links)), "links"), now
