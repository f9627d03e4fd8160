"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattsweep.llm.repeats import written


def _point_to_least(edges: DataFrame) -> DataFrame:
    """``a, b, least``: every edge with the least neighbour of its first node.

    The aggregate is written before the join, so that Spark can split a node with very many edges.
    """
    least = written(edges.groupBy("a").agg(F.min("b").alias("least")), "least-neighbours")
    return edges.join(least, "a")


def components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``a, b``); a component is named by its least node.

    Nodes are tied to ever smaller neighbours, larger ones first and then smaller ones, until every node
    hangs on the least of its component.  Each pass is written to shared storage.
    """
    edges = written(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .union(edges.select("b", "b").distinct()))
        before = state
        both = edges.union(edges.select("b", "a"))
        large = (_point_to_least(both).filter("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())
        small = _point_to_least(written(large, "large-star"))
        edges = written(small.select("a", F.col("least").alias("b"))
                        .union(small.select("b", "least").filter("b > least")).distinct(), "small-star")
