"""Connected components of a graph given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topiclinks.llm.storage import stored


def _to_smallest(edges: DataFrame, larger: bool) -> DataFrame:
    """Link the neighbours of each node (the larger, or the smaller ones and itself) to the smallest of them."""
    if larger:
        near = edges.unionAll(edges.select(F.col("b"), F.col("a")))
    else:
        near = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    smallest = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")).withColumnRenamed("a", "_a")
    linked = near.join(smallest, F.col("a") == F.col("_a"))
    if larger:
        return linked.where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    return linked.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(smallest.select("_a", "m")).where("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the pairs ``a``, ``b``.

    In turn, each node links its larger and its smaller neighbours to the smallest one, until only stars are left. That
    takes a number of rounds that grows with the logarithm of a component's width. Each round is stored.
    """
    edges, before = stored(edges.where("a <> b").select("a", "b").distinct(), "links"), None
    while True:
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
        if not state[0]:
            break
        edges = stored(_to_smallest(_to_smallest(edges, True), False), "links")
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionAll(stars.select("component", "component").distinct())
