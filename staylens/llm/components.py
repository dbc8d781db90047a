"""Connected components of a link table, by alternating star contractions.

Every round replaces links by links to the smallest neighbour, first for
larger neighbours and then for smaller ones. The links shrink to one star per
component in a number of rounds that grows with the logarithm of the longest
chain. Minimums are combined before each shuffle, so a node with very many
links costs no task more than its share, and links never leave the executors.

Once the links that remain are few enough for one task, whatever the size of
the input was, a union-find in a single task finishes the work.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.session import shared_dir

# Links that one task finishes, about 200 MB in its memory.
LOCAL_LINKS = 1_000_000


def _fold(links: DataFrame, keep_larger: bool) -> DataFrame:
    """Point links at the smallest neighbour of their first node."""
    lowest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    joined = links.join(lowest, "a")
    if keep_larger:
        return joined.where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("low").alias("b"))
    hooks = lowest.select("a", F.col("low").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(hooks)


def _union_find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The smallest node of each node's component, for all links of one task."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := parent.setdefault(node, node)) != node:
            parent[node] = parent[up]
            node = up
        return node

    for batch in batches:
        for a, b in zip(batch["a"].tolist(), batch["b"].tolist(), strict=True):
            low, high = sorted((root(a), root(b)))
            parent[high] = low
    nodes = list(parent)
    yield pd.DataFrame({"node": nodes, "root": [root(n) for n in nodes]}, dtype="int64")


def connected_components(links: DataFrame, local_links: int = LOCAL_LINKS) -> DataFrame:
    """``node``, ``root`` for every node with a link, the root being its component's smallest node.

    ``links`` has two columns of longs. Null ends and links of a node to
    itself are ignored; an empty table gives an empty result. Each round's
    links are written to the shared checkpoint folder, so a lost executor
    repeats one round at most.
    """
    shared_dir(links.sparkSession)
    first, second = links.columns
    a, b = F.col(first), F.col(second)
    current = (
        links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint()
    )
    seen = None
    while (state := current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()) != seen:
        if state[0] <= local_links:
            return current.coalesce(1).mapInPandas(_union_find, "node long, root long")
        seen = state
        both = current.union(current.select("b", "a"))
        larger = _fold(both, keep_larger=True).where(F.col("a") != F.col("b")).distinct()
        current = _fold(larger, keep_larger=False).where(F.col("a") != F.col("b")).distinct().checkpoint()
    stars = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return stars.union(current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
