"""Connected components of a distributed graph by repeated contraction.

Every node moves to the neighbour (or itself) with the smallest hash, edges
are rewritten to the new nodes, and loops and repeats go. The graph shrinks by
a constant factor a round, a star by all but one node in two rounds. Each
round is joins and partial aggregates over staged tables: no node list, edge
list or component is gathered in one place, and adaptive execution can split
the joins at a node with very many edges.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.llm.staging import stage


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for each node of ``edges (a, b)``.

    ``component`` is the smallest node that links lead to, the node itself
    included. Loops, repeated and reversed edges change nothing, edges with a
    null end are ignored, and an empty table has no components.
    """
    live = stage(_tidy(edges.select("a", "b")), "edges")
    hops = []
    while not live.isEmpty():
        ends = live.unionByName(live.select(F.col("b").alias("a"), F.col("a").alias("b")))
        best = ends.groupBy("a").agg(F.min(F.struct(F.xxhash64("b").alias("h"), "b")).alias("best"))
        target = F.when(F.xxhash64("a") < F.col("best.h"), F.col("a")).otherwise(F.col("best.b"))
        hop = stage(best.select(F.col("a").alias("node"), target.alias("to")), "hops")
        hops.append(hop)
        live = stage(_tidy(live
                           .join(hop.select(F.col("node").alias("a"), F.col("to").alias("x")), "a")
                           .join(hop.select(F.col("node").alias("b"), F.col("to").alias("y")), "b")
                           .select(F.col("x").alias("a"), F.col("y").alias("b"))), "edges")
    if not hops:
        return live.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = stage(reduce(_follow, hops[1:], hops[0]), "roots")
    smallest = stage(roots.groupBy("to").agg(F.min("node").alias("component")), "smallest")
    return roots.join(smallest, "to").select("node", "component")


def _follow(moves: DataFrame, hop: DataFrame) -> DataFrame:
    """``moves`` carried on by one more round; nodes that the round lacks stay."""
    onward = hop.select(F.col("node").alias("to"), F.col("to").alias("next"))
    return moves.join(onward, "to", "left").select("node", F.coalesce("next", "to").alias("to"))


def _tidy(edges: DataFrame) -> DataFrame:
    """Each edge once, smaller end first, without loops."""
    return (edges.where(F.col("a") != F.col("b"))
            .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
