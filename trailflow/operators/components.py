"""Connected components of a large graph by rounds of star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailflow.runtime import cut_lineage

#: A path of n nodes takes about log2(n) rounds, so this many mean a fault.
MOST_ROUNDS = 60


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked with, for every linked node.

    Each round hangs every node's larger neighbours on its smallest one, then its smaller
    neighbours. Only smallest values are gathered for a node, never its neighbours, so a node
    with very many links needs no more memory than others. Links to null or to itself are ignored.
    """
    edges = links.select(
        F.greatest(left, right).alias("a"), F.least(left, right).alias("b")
    ).where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("a") != F.col("b")))
    edges = cut_lineage(edges.distinct(), "links")
    before = None
    for _ in range(MOST_ROUNDS):
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = (
            both.join(least, "a").where("b > a").select(F.col("b").alias("a"), "least").distinct()
        )
        least = large.groupBy("a").agg(F.min("least").alias("m"))
        small = large.join(least, "a").select(
            F.explode(F.array(F.struct("a", "m"), F.struct(F.col("least").alias("a"), "m"))).alias(
                "edge"
            )
        )
        edges = cut_lineage(
            small.select("edge.a", F.col("edge.m").alias("b")).where("a != b").distinct(), "stars"
        )
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
        after = state.first()
        if after == before:
            roots = edges.select(F.col("b").alias("node")).distinct()
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                roots.select("node", F.col("node").alias("component"))
            )
        before = after
    raise RuntimeError(f"the components did not settle in {MOST_ROUNDS} rounds")


def local_components(count: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For ``count`` rows with links between them, the first row that each is linked with."""
    labels = np.arange(count)
    while True:
        least = np.minimum(labels[left], labels[right])
        old = labels.copy()
        np.minimum.at(labels, left, least)
        np.minimum.at(labels, right, least)
        labels = labels[labels]
        if np.array_equal(labels, old):
            return labels
