"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayline.llm.common import written


def _large_star(links: DataFrame) -> DataFrame:
    """Point each larger neighbour of a node at the node's smallest neighbour."""
    both = links.union(links.select(F.col("b"), F.col("a")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    joined = both.join(least, "a").filter("b > a")
    return joined.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Point each node and its smaller neighbours at the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    others = links.join(least, "a").filter("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return others.union(least).distinct()


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for each node of ``links`` (two columns of ids, in
    any order); the component is its smallest node.

    Alternates two steps that shorten paths (Kiveris and others, "Connected
    components in MapReduce and beyond", 2014). Each is an aggregation with
    map-side combine and a join that adaptive execution can split, so a node
    with very many links needs no task of its own. Rounds grow with the
    logarithm of the number of nodes.
    """
    a, b = (F.col(c) for c in links.columns)
    stars = written(links.filter(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    state = None
    while True:
        stars = written(_small_star(_large_star(stars)), "links")
        found = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                stars.select("b", "b").distinct())
        state = found
