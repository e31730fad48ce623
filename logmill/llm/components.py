"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logmill.llm.tables import store


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(id, component) for every node of the (a, b) links; a component is its smallest id.

    Alternates two steps until nothing changes: every node links its larger neighbours,
    then its smaller ones, to the smallest of them.  The number of rounds grows with the
    logarithm of the longest chain, and no node's links are gathered in one row.
    """
    edges = store(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a <> b").distinct(), "links")
    state = _state(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        edges = store(smaller.where("a <> b").distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            nodes = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
            return nodes.union(edges.select("b", "b").distinct())
