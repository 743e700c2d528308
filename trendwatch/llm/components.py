"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendwatch.llm.storage import stored


def _lowest_neighbour(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with the smallest of a and all its neighbours."""
    lowest = edges.groupBy("a").agg(F.min("b").alias("low"))
    return edges.join(lowest, "a").select("a", "b", F.least("a", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest reachable id of every node in ``links`` (long columns a, b).

    Alternates two local rules until nothing changes: every node connects its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    The number of rounds grows with the logarithm of the longest path, and
    every round only joins and aggregates pairs of ids. Returns (id, component).
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .distinct(), "links")
    state = None
    while True:
        summary = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if summary == state or not summary[0]:
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
                edges.select("b", "b").distinct())
        state = summary
        both = edges.union(edges.select("b", "a"))
        larger = _lowest_neighbour(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        smaller = _lowest_neighbour(larger.where("a > b").distinct())
        edges = stored(smaller.select("a", F.col("low").alias("b"))
                       .union(smaller.select("b", "low")).where("a > b").distinct(), "links")
