"""Connected components of a graph of links, found by distributed star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame) -> DataFrame:
    """``links`` (a, b) with the smallest neighbour of each a, or a itself if smaller, as ``least``."""
    smallest = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(smallest.select("a", F.least("a", "least").alias("least")), "a")


def connected_components(links: DataFrame, max_rounds: int = 50) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones,
    under the smallest node it knows. This needs few rounds even for long
    chains, and a node with very many links is only ever joined and
    aggregated, never held whole in a task. Links are checkpointed each round.
    """
    links = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    before = None
    for _ in range(max_rounds):
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = (_to_smallest(both).where(F.col("b") > F.col("a"))
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        downward = _to_smallest(links)
        links = (downward.select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(downward.select("a", F.col("least").alias("b")))
                 .where(F.col("a") != F.col("b")).distinct().checkpoint())
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before:
            roots = links.select(F.col("b").alias("node")).distinct()
            return (links.select(F.col("a").alias("node"), F.col("b").alias("component"))
                    .unionByName(roots.select("node", F.col("node").alias("component"))))
        before = state
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
