"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mixwell.session import state_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for links ``a``, ``b``.

    Alternates two steps until nothing changes: every larger neighbour of a
    node is linked to the node's smallest neighbour, then every smaller one.
    Both need only minima per node, which are combined before the shuffle, so
    a node with very many links is no burden, and the number of steps grows
    with the logarithm of the longest path.  Nodes without links don't appear.
    """
    spark = links.sparkSession
    state_root(spark)
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = edges.where("u <> v").distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        larger = larger.where("u <> v").distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = smaller.where("u <> v").distinct().checkpoint()
        # The links are stars when no step changes their number and their sum.
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("component")).union(
                edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        before = now
