"""Connected components of a graph that no single machine needs to hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfit.llm.shared import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Give every node of ``edges(a, b)`` the smallest node that it reaches.

    Alternates two star operations until every component is a star: every node
    hands its larger neighbours to its smallest one, then every node hands its
    smaller neighbours to the smallest of them.  The number of passes grows with
    the logarithm of a component's size; edges that are stars already take none.
    Returns ``id, component``, one row per node that has an edge; loops and
    repeated edges change nothing, null ends are ignored.
    """
    edge = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
    edge = scratch.save(edge.where("a is not null and b is not null and a != b").distinct())
    before = scratch.mark() - 1
    while not _all_stars(edge):
        both = edge.unionByName(edge.select(F.col("to").alias("node"), F.col("node").alias("to")))
        low = both.groupBy("node").agg(F.least(F.min("to"), F.first("node")).alias("low"))
        large = both.join(low, "node").where("to > node").select(F.col("to").alias("node"), F.col("low").alias("to"))
        large = scratch.save(large.distinct())
        low = large.groupBy("node").agg(F.min("to").alias("low"))
        small = (large.join(low, "node").where("to != low").select(F.col("to").alias("node"), F.col("low").alias("to"))
                 .unionByName(low.select("node", F.col("low").alias("to"))))
        edge = scratch.save(small.distinct())
        scratch.drop(before, scratch.mark() - 1)
        before = scratch.mark() - 1
    centres = edge.select("to").distinct().select(F.col("to").alias("id"), F.col("to").alias("component"))
    return edge.select(F.col("node").alias("id"), F.col("to").alias("component")).unionByName(centres)


def _all_stars(edge: DataFrame) -> bool:
    """Every node has one edge down, to a node that has none; as edges lead down, that is the component's smallest."""
    ends = edge.select(F.col("node").alias("id"), F.lit(1).alias("down"), F.lit(0).alias("up")).unionByName(
        edge.select(F.col("to").alias("id"), F.lit(0).alias("down"), F.lit(1).alias("up")))
    ends = ends.groupBy("id").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return ends.where("down > 1 or down = 1 and up = 1").agg(F.count("*")).first()[0] == 0
