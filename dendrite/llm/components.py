"""Connected components of a large graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dendrite.session import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node each node is connected to: columns ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b`` of one type; nodes without a link are
    absent. Each round ties every node's larger neighbours to its smallest, then
    its smaller neighbours to the smallest, until only stars are left. The table
    never grows, a long chain halves each round, and a node with very many links
    is only ever aggregated or joined, never gathered.
    """
    links = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    before = None
    while True:
        both = links.union(links.select("b", "a"))
        smallest = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x"))
        links = saved(small.select("x.*").where("a != b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct().toDF("node", "component"))
