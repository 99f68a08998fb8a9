"""Connected components of a large graph by alternating star operations.

Each step joins every node to the least node it can see, first among its
larger neighbours, then among its smaller ones. The edges end as one star per
component, after a number of steps that grows with the logarithm of its size.
An edge (a, b) always leads from the larger node to the smaller one. Nothing but
a count reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.frames import stored


def _least(edges: DataFrame, node: str) -> DataFrame:
    """The least smaller neighbour of every node that has one."""
    return edges.groupBy(F.col("a").alias(node)).agg(F.min("b").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Joins the larger neighbours of each node to the least it sees, which may be itself."""
    return edges.join(_least(edges, "b"), "b", "left").select("a", F.coalesce("least", "b").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Joins each node and its smaller neighbours to the least of these."""
    moved = F.when(F.col("b") > F.col("least"), F.col("b")).otherwise(F.col("a"))
    return edges.join(_least(edges, "a"), "a").select(moved.alias("a"), F.col("least").alias("b")).distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether every node has one root only, a root being its own."""
    ends = edges.select(F.explode(F.array("a", "b")).alias("node"), F.col("b").alias("root"))
    roots = ends.groupBy("node").agg(F.min("root").alias("low"), F.max("root").alias("high"))
    return roots.agg(F.count_if(F.col("low") < F.col("high"))).first()[0] == 0


def component_roots(edges: DataFrame) -> DataFrame:
    """(node, root) for every node but the least of each component.

    edges holds pairs (a, b) of longs in any order; loops and repeats are fine.
    """
    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    while not _are_stars(edges):
        edges = stored(_small_star(_large_star(edges)), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
