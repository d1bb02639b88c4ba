"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rechargeflow.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (a, b: long) with one node of their component.

    Returns node and root, one row per node that has an edge to another node.
    In each round every node moves to the neighbour, or itself, that comes first
    in a random order, and the edges follow. That removes a fixed share of the
    nodes on average, so even long chains take a logarithmic number of rounds.
    Hubs are harmless: minima combine before the shuffle, and the joins can be
    split where one key is frequent.
    """
    edges = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    roots, turn = None, 0
    while not edges.isEmpty():
        turn += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("order"), F.col(c).alias("to"))
        moves = stored(
            both.groupBy("a").agg(F.min(order("b")).alias("first"))
            .select(F.col("a").alias("node"), F.least(F.col("first"), order("a"))["to"].alias("to"))
        )
        if roots is None:
            roots = moves.select("node", F.col("to").alias("root"))
        else:
            roots = roots.join(moves.withColumnRenamed("node", "root"), "root", "left").select("node", F.coalesce("to", "root").alias("root"))
        for end in ("a", "b"):
            edges = edges.join(moves.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("to", end)
        edges = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else roots
