"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; a component is
    named by its smallest node.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours.  The links
    shrink to stars in a number of rounds that grows with the logarithm of the
    nodes.  Each step only needs the minimum per node, which is partly
    aggregated before the shuffle, so a node with very many links does no harm."""
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct())
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = (large.join(least, "a").select("b", "least")
                 .where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
        links = stored(small.unionAll(least.select("a", F.col("least").alias("b"))).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    stars = links.groupBy("a").agg(F.min("b").alias("component")).withColumnRenamed("a", "node")
    centres = stars.select(F.col("component").alias("node"), "component").distinct()
    return stars.unionAll(centres)
