"""Connected components of links between 64-bit keys, as joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formulary.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest key that each linked key can reach: columns ``node`` and ``root``.

    ``links`` has long columns ``a`` and ``b``.  Each step points every node and its
    neighbours to the smallest of them, first towards larger, then towards smaller
    keys, until every link leads straight to a root.  The number of steps grows with
    the logarithm of the component size.  Minima are taken before the shuffle, so a
    node with very many links costs no task more than others, and the joins with the
    minima are left to adaptive execution, which splits the partitions of such nodes.
    Links of a node to itself and NULL keys are left out.
    """
    links = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links, before = stored(links, "links"), None
    while True:
        # Larger neighbours of a node move to its smallest neighbour.
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # The node itself and its smaller neighbours move to the smallest.
        large = large.distinct()
        small = large.groupBy("a").agg(F.min("b").alias("m"))
        links = large.join(small, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("l"))
        links = stored(links.select("l.*").where("a != b").distinct(), "links")
        now = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
