"""Connected components of links: within one task in numpy, over the whole corpus in Spark."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetlake.session import stash


class Forest:
    """Merges nodes 0..n-1 as links arrive; keeps one label a node, the smallest node of its group."""

    def __init__(self, n: int):
        self.label = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while len(a):
            x, y = self.label[a], self.label[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(self.label, np.maximum(x, y), np.minimum(x, y))
            while not np.array_equal(up := self.label[self.label], self.label):
                self.label = up

    def edges(self) -> tuple[np.ndarray, np.ndarray]:
        """A link from each node to the smallest of its group: at most n-1, however dense the links were."""
        child = np.flatnonzero(self.label != np.arange(len(self.label)))
        return child, self.label[child]


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b): the smallest node it is connected to.

    Alternates between linking each node's larger neighbours, then its smaller ones, to the
    smallest node around it, until only stars are left; that takes about as many rounds as the
    logarithm of the longest chain. Each round is written to the checkpoint folder.
    """
    links = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links, before = stash(links, "links"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        links = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = links.groupBy("a").agg(F.min("b").alias("low"))
        near = links.join(lowest, "a")
        links = near.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(lowest.toDF("a", "b"))
        links = stash(links.where("a > b").distinct(), "links")
