"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.rows import written


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its least one."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    joined = both.join(least, "a").where("b > a")
    return joined.select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the least of them; a > b in every edge."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node that is not the smallest.

    ``edges`` has ``a`` and ``b`` of one orderable type; edges with a null or from a node
    to itself say nothing.  Large-star and small-star steps alternate until every node
    points to its component's smallest one.  The graph stays in tables throughout.
    """
    edges = edges.where("a is not null and b is not null and a != b")
    edges = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while True:
        # All nodes point to a smallest one if none has two targets and no target points on.
        targets = edges.select(F.col("b").alias("a")).distinct()
        twice = edges.groupBy("a").count().where("count > 1")
        if edges.join(targets, "a", "left_semi").isEmpty() and twice.isEmpty():
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        edges = written(_small_star(_large_star(edges)), "edges")
