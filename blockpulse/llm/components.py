"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blockpulse.llm.columns import join_summary
from blockpulse.session import materialize


def _stars(edges: DataFrame) -> DataFrame:
    """Point every larger neighbour of a node, then the node's smaller ones, at its least neighbour.

    Both steps keep the components.  Each is an aggregation and a join, so a
    node with very many neighbours never has them collected.
    """
    both = edges.select("high", "low").union(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    least = both.groupBy("high").agg(F.least(F.col("high"), F.min("low")).alias("least"))
    large = join_summary(both.where("low > high"), least, ["high"]).select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
    least = large.groupBy("high").agg(F.min("low").alias("least"))
    hung = join_summary(large, least, ["high"]).where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return hung.union(least.select("high", F.col("least").alias("low"))).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs on one root at most, and no root hangs on another."""
    ends = edges.select(F.col("high").alias("node"), F.lit(1).alias("hangs"), F.lit(0).alias("holds")).union(edges.select("low", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("hangs").alias("hangs"), F.max("holds").alias("holds")).where("hangs > 1 or (hangs = 1 and holds = 1)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows ``(node, root)`` for every node of ``edges(a, b)``; the root is the least node of its component.

    The edges shrink to one star per component within a few rounds (about the
    logarithm of the longest path).  Every round is written to the checkpoint
    folder.  Loops (``a = b``) only name a node.  No edges give no rows.
    """
    spark = edges.sparkSession
    names = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = materialize(spark, edges.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), "components")
    while not _settled(edges):
        edges = materialize(spark, _stars(edges), "components")
    return names.join(edges.select(F.col("high").alias("node"), F.col("low").alias("root")), "node", "left").select("node", F.coalesce("root", "node").alias("root"))
