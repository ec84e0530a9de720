"""Connected components of a graph that is given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlens.llm.tables import written


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours (only those larger than the node, or all) to its smallest one."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    near = edges.where("b > a") if larger_only else edges
    moved = near.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger_only:
        moved = moved.union(smallest.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of the edges (a, b); the component is its smallest node.

    Alternates two steps until nothing changes: every node hands its larger neighbours, then its
    smaller ones, to the smallest node that it knows. Paths shorten by about half each time, so the
    number of rounds grows with the logarithm of the longest path. Self-links and repeated links are
    allowed; rows with a null end are left out.
    """
    edges = edges.select("a", "b").where("a is not null and b is not null")
    now = written(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct(), "edges")
    state = None
    while True:
        both = now.union(now.select(F.col("b").alias("a"), F.col("a").alias("b")))
        now = written(_to_smallest(_to_smallest(both, True), False), "edges")
        count = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if count == state:
            break
        state = count
    ends = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return ends.union(now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
