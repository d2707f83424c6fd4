"""Connected components of a graph that is held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wavelore.llm.lineage import checkpointed


def _least_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links``, whose columns are ``a`` and ``b``.

    ``component`` is the smallest node that can be reached.  Each round hangs
    larger neighbours, then smaller ones, onto the least neighbour of a node,
    until only stars remain; the number of rounds grows with the logarithm of
    the longest path.  Least neighbours are found by aggregation and joined
    back, so a node with very many links is dealt over several tasks.
    """
    links = checkpointed(links.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct())
    state = None
    while True:
        measured = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if measured == state or measured[0] == 0:
            return (
                links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                .unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("component")))
                .distinct()
            )
        state = measured
        both = links.unionByName(links.selectExpr("b AS a", "a AS b"))
        larger = (
            both.join(_least_neighbours(both), "a")
            .where("b > a")
            .selectExpr("b AS a", "least(a, least) AS b")
            .distinct()
        )
        smaller = larger.join(_least_neighbours(larger), "a")
        links = checkpointed(
            smaller.where("b <> least")
            .selectExpr("b AS a", "least AS b")
            .unionByName(smaller.selectExpr("a", "least AS b"))
            .distinct()
        )
