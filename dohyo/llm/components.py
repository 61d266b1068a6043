"""Connected components, inside one array and across a whole cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dohyo.llm.batches import stored


def local_components(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``size`` nodes over the links."""
    label = np.arange(size)
    while len(left):
        low = np.minimum(label[left], label[right])
        before = label.copy()
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        label = label[label]
        if np.array_equal(before, label):
            break
    while not np.array_equal(label, label[label]):
        label = label[label]
    return label


def components(links: DataFrame, name: str) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b); root is the smallest
    node that can be reached.

    Alternating star contraction: each round every node hands its larger
    neighbours (then its smaller ones) to the smallest it knows, so paths
    shrink geometrically. A round is one pre-aggregated minimum and one join,
    written out before the next; a node with very many links is a skewed join
    key, which adaptive execution splits.
    """
    def stars(edges: DataFrame, larger: bool) -> DataFrame:
        # edges hold (a, b) with b < a; `larger` looks at neighbours on both sides
        around = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges
        low = around.groupBy("a").agg(F.min("b").alias("low"))
        met = around.join(low, "a").withColumn("low", F.least("a", "low"))
        if larger:
            moved = met.filter("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        else:
            moved = met.select(F.greatest("b", "low").alias("a"), F.col("low").alias("b")).union(met.select("a", F.col("low").alias("b")))
        return moved.filter("a != b").distinct()

    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .filter("a != b").distinct(), f"{name}/links")
    mark = None
    while True:
        seen = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        mark = seen
        if not seen[0]:
            continue
        edges = stored(stars(stars(edges, True), False), f"{name}/round")
