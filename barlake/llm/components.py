"""Connected components of a graph given as links, without gathering it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has columns ``a`` and ``b`` of one orderable type.  Returns
    ``node`` and ``component``, one row per node that has a link to another.

    Each round hangs the larger neighbours of a node on its smallest
    neighbour, then the node and its smaller neighbours on the smallest of
    them (large star, small star).  The links end as one star per component
    after a number of rounds that grows with the logarithm of its size.  A
    round is two grouped minima joined back to the links, checkpointed.
    """
    links = cut_lineage(_ordered(links))
    seen = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = _ordered(both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")))
        least = large.groupBy("b").agg(F.min("a").alias("m"))
        small = large.join(least, "b").select("m", F.explode(F.array("a", "b")).alias("n"))
        links = cut_lineage(_ordered(small.select(F.col("m").alias("a"), F.col("n").alias("b"))))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            return links.select(F.col("b").alias("node"), F.col("a").alias("component")).unionByName(
                links.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
            )
        seen = state


def _ordered(links: DataFrame) -> DataFrame:
    """Each link once, from its smaller node ``a`` to its larger node ``b``."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
