"""Connected components of large link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltframe.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the links ``(a, b)``; a component is named by its smallest node.

    Each round points the larger neighbours of every node, then the node itself, at
    the smallest neighbour, until all nodes of a component point at its smallest one.
    Rounds grow with the logarithm of the longest chain. Only sums per node and the
    links themselves are shuffled, so a node may have any number of links.
    """
    edges = stored(links.where("a != b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u")).distinct(), "links")
    while True:
        both = edges.unionByName(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.min("u").alias("m")).withColumn("m", F.least("m", "v"))
        wide = both.join(least, "v").where("u > v").select(F.col("u").alias("v"), F.col("m").alias("u")).distinct()
        least = wide.groupBy("v").agg(F.min("u").alias("m"))
        near = wide.join(least, "v").where("u != m").select(F.col("u").alias("v"), F.col("m").alias("u"))
        edges = stored(near.unionByName(least.withColumnRenamed("m", "u")).where("u != v").distinct(), "links")
        parents = edges.select(F.col("v").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down"))
        children = edges.select(F.col("u").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down"))
        ends = parents.unionByName(children).groupBy("id").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
        if ends.where("up > 1 or (up = 1 and down = 1)").isEmpty():
            break
    named = edges.select(F.col("v").alias("node"), F.col("u").alias("component"))
    return named.unionByName(edges.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct())
