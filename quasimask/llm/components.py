"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quasimask.llm.hot_keys import join_groups, run_number
from quasimask.session import materialize


def _towards_least(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node, and the node itself, to the least of its neighbourhood."""
    least = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    linked = join_groups(edges.withColumn("run", run_number("b")), least, ["a"])
    return linked.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a > b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node of its component, for edges ``a``, ``b``.

    Every round replaces edges by links to the least neighbour, first among all
    neighbours and then among the smaller ones, until only stars are left.  A
    round costs two aggregations over the edges; the number of rounds grows with
    the logarithm of the longest path.  Nodes whose only edges lead to
    themselves, and edges with a null end, are left out.
    """
    edges = materialize(edges.where("a != b").select("a", "b").distinct())
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smaller = _towards_least(both)
        edges = materialize(_towards_least(smaller))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return nodes.unionByName(nodes.select(F.col("root").alias("node"), "root").distinct())
