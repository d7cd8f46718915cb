"""Connected components of a graph that is larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickwise.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """For each node of the links (a, b): ``id`` and ``component``, the smallest node it reaches.

    Every round moves links toward the smallest neighbour, first those to larger
    nodes, then those to smaller ones, until only stars are left.  That takes a
    number of rounds that grows with the logarithm of the number of nodes.
    """
    high, low = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    links = written(links.filter("a != b").select(high, low).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = (
            both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        )
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        moved = written(
            smaller.select("a", F.col("least").alias("b"))
            .unionByName(smaller.filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct(),
            "links",
        )
        # A star's links stay as they are.
        state = [x.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 2**40)).first() for x in (links, moved)]
        links = moved
        if state[0] == state[1]:
            break
    leaves = links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return leaves.unionByName(links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
