"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from driverlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node in ``links`` (``a``, ``b``) the smallest node it can reach: ``node``, ``component``.

    Distributed union-find in alternating star steps: first every node hands its
    larger neighbours to its smallest one, then its smaller neighbours.  Both
    steps keep what is connected, and in the end each component is one star around
    its smallest node.  No task holds a component, and the number of rounds grows
    with the logarithm of its length.  Links with a null end or to the node itself
    connect nothing, and repeated links count once.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state, before = _digest(edges), None
    while state != before:
        both = edges.union(edges.select("b", "a"))
        stars = both.join(both.groupBy("a").agg(F.min("b").alias("m")), "a").where("b > a")
        edges = stars.select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        stars = edges.join(edges.groupBy("a").agg(F.min("b").alias("m")), "a")
        edges = materialize(stars.select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b")).distinct())
        state, before = _digest(edges), state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())
