"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake.llm.tables import written


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """Each node with its smallest neighbour, itself included."""
    return pairs.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("root"))


def components(edges: DataFrame) -> DataFrame:
    """Every node of ``edges`` (a, b: long) with the smallest node it can reach, as (node, root).

    Alternates two steps that move edges towards the smallest neighbour until
    every edge leads straight to a root: larger neighbours are linked to it, then
    the smaller ones.
    The number of passes grows with the logarithm of the longest chain, and a
    node with very many edges is never gathered in one place.
    """
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .filter("a > b").distinct(), "edges")
    while edges.join(edges.select(F.col("b").alias("a")), "a", "left_semi").union(
            edges.groupBy("a").agg(F.min("b").alias("b"), F.max("b").alias("c")).filter("b < c").select("a", "b")).take(1):
        both = edges.union(edges.select("b", "a"))
        large = (both.join(_to_smallest(both), "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.col("root").alias("b")).distinct())
        small = _to_smallest(large)
        edges = written(large.join(small, "a").filter("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
                        .union(small.select("a", F.col("root").alias("b"))).distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) \
        .union(edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
