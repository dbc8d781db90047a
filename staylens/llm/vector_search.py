"""Nearest vectors by cosine with a forest of hash prefixes.

Every tree hashes each vector to a long string of bits, the sides of random
planes it lies on, and keeps the strings sorted. Vectors that share a long
prefix with a query stand together in the sorted array. A query descends in
every tree to its longest match and then ascends in all trees at once, one bit
at a time, until the prefixes hold enough candidates. Those are compared
exactly.

Vectors are dealt to shards by a hash of their id, each with a forest of its
own. A task reads one shard, builds its forest and then lets the queries stream
past it, so only the shard has to fit in memory. Queries are split into blocks
only to bound the time of a task. No value of a vector, however common, makes
one shard larger than others.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TREES = 16
BITS = 32
# Entries found in all trees before a query stops ascending, as a share of trees times shard size.
CANDIDATE_SHARE = 0.06
# Vectors of a shard. Every shard gets a copy of every query, so large tables get larger shards, up to the second number.
SHARD_ROWS, MAX_SHARD_ROWS = 10_000, 100_000
# Shards that a table has before they grow.
SHARDS = 1_000
# Queries that a task answers. Every block of queries needs a copy of every vector.
QUERY_ROWS = 500_000
SEED = 7


class PrefixForest:
    """Sorted hash strings of one shard's vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = SEED):
        self.ids, self.vectors = ids, vectors
        self.norms = np.sqrt((vectors * vectors).sum(axis=1))
        self.units = vectors / self.norms[:, None]
        self.bits = bits
        rnd = np.random.default_rng(seed)
        self.planes = [rnd.standard_normal((vectors.shape[1], bits)) for _ in range(trees)]
        self.order, self.sorted = [], []
        for planes in self.planes:
            codes = self.codes(self.units, planes)
            order = np.argsort(codes, kind="stable")
            self.order.append(order)
            self.sorted.append(codes[order])

    def codes(self, units: np.ndarray, planes: np.ndarray) -> np.ndarray:
        """Hash strings as numbers, first bit highest."""
        sides = (units @ planes > 0).astype(np.uint64)
        return sides @ (np.uint64(1) << np.arange(self.bits - 1, -1, -1, dtype=np.uint64))

    def runs(self, units: np.ndarray, wanted: int) -> tuple[np.ndarray, np.ndarray]:
        """Per query and tree, the run of sorted entries when the common ascent has found ``wanted`` entries."""
        codes = [self.codes(units, planes) for planes in self.planes]
        low = np.zeros((len(units), len(self.planes)), np.int64)
        high = np.zeros_like(low)
        open_queries = np.arange(len(units))
        for free in range(self.bits + 1):  # bits given up so far
            free_bits = np.uint64(free)
            for t, entries in enumerate(self.sorted):
                first = codes[t][open_queries] >> free_bits << free_bits
                low[open_queries, t] = np.searchsorted(entries, first)
                high[open_queries, t] = np.searchsorted(entries, first + ((np.uint64(1) << free_bits) - np.uint64(1)), side="right")
            found = (high[open_queries] - low[open_queries]).sum(axis=1)
            open_queries = open_queries[found < wanted]
            if not len(open_queries):
                break
        return low, high

    def nearest(self, ids: np.ndarray, vectors: np.ndarray, k: int, share: float = CANDIDATE_SHARE) -> list[tuple[int, int, float]]:
        """(query id, id, cosine) of the ``k`` nearest candidates of each query, ties to the smaller id."""
        norms = np.sqrt((vectors * vectors).sum(axis=1))
        units = vectors / norms[:, None]
        low, high = self.runs(units, max(50 * k, math.ceil(share * len(self.ids) * len(self.planes))))
        out = []
        for q in range(len(ids)):
            candidate = np.zeros(len(self.ids), bool)
            for t, order in enumerate(self.order):
                candidate[order[low[q, t] : high[q, t]]] = True
            candidate &= self.ids != ids[q]
            rows = np.flatnonzero(candidate)
            rough = self.units[rows] @ units[q]
            if len(rows) > k:  # equal vectors must stay together for the tie rule
                rows = rows[rough >= np.partition(rough, -k)[-k] - 1e-9]
            exact = (self.vectors[rows] * vectors[q]).sum(axis=1) / (self.norms[rows] * norms[q])
            for i in np.lexsort((self.ids[rows], -exact))[:k]:
                out.append((int(ids[q]), int(self.ids[rows[i]]), float(exact[i])))
        return out


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` as doubles, without rows that have no direction or an odd component."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.select(F.col("vec_id").cast("long"), vector.alias("embedding")).where(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite & F.exists("embedding", lambda x: x != 0)
    )


def first_of_each_id(rows: pd.DataFrame, previous: int | None) -> pd.DataFrame:
    """Rows in order of ``vec_id`` without repeated ids; ``previous`` is the last id of the rows before."""
    ids = rows["vec_id"].to_numpy()
    new = np.ones(len(ids), bool)
    new[1:] = ids[1:] != ids[:-1]
    new[0] = previous is None or ids[0] != previous
    return rows[new]


def search_cells(batches: Iterator[pd.DataFrame], k: int, share: float) -> Iterator[pd.DataFrame]:
    """Answer the queries of each cell; its vectors come first, then its queries, both in order of their ids."""
    current, own, forest, previous = None, [], None, None
    for batch in batches:
        for (cell, asks), rows in batch.groupby(["cell", "asks"], sort=False):
            if current is None or cell != current[0]:
                own, forest = [], None
            if (cell, asks) != current:
                current, previous = (cell, asks), None
            last = int(rows["vec_id"].iloc[-1])
            rows, previous = first_of_each_id(rows, previous), last
            if rows.empty:
                continue
            ids, vectors = rows["vec_id"].to_numpy(), np.stack(rows["embedding"].to_numpy())
            if not asks:
                own.append((ids, vectors))
                continue
            if forest is None and own:
                forest, own = PrefixForest(*map(np.concatenate, zip(*own))), []
            found = forest.nearest(ids, vectors, k, share) if forest else []
            yield pd.DataFrame(found, columns=["query_id", "vec_id", "score"]).astype(
                {"query_id": "int64", "vec_id": "int64", "score": "float64"}
            )


def nearest_vectors(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 5,
    shard_rows: int | None = None,
    query_rows: int = QUERY_ROWS,
    share: float = CANDIDATE_SHARE,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id``, ``score``: the ``k`` nearest vectors found for each query.

    Both tables need ``vec_id`` and ``embedding``, of one dimension; other
    columns are ignored. Null, empty and zero vectors, and those with null or
    non-finite components, take no part. Rows with the query's id are not its
    neighbours. Of rows that share an id, the one whose vector sorts first
    counts. With fewer than ``k`` candidates all are returned, and an empty
    table gives an empty result.
    """
    points, asked = usable_vectors(embeddings), usable_vectors(queries)
    rows = points.count()
    shards = max(1, math.ceil(rows / (shard_rows or min(MAX_SHARD_ROWS, max(SHARD_ROWS, rows // SHARDS)))))
    blocks = max(1, math.ceil(asked.count() / query_rows))
    deal = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n))
    everywhere = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # A cell is one shard with one block of queries.
    points = points.select("*", deal(shards, 1).alias("shard"), everywhere(blocks).alias("block"), F.lit(False).alias("asks"))
    asked = asked.select("*", everywhere(shards).alias("shard"), deal(blocks, 2).alias("block"), F.lit(True).alias("asks"))
    cells = points.unionByName(asked).select((F.col("shard") * blocks + F.col("block")).alias("cell"), "asks", "vec_id", "embedding")
    found = (
        cells.repartition("cell")
        .sortWithinPartitions("cell", "asks", "vec_id", "embedding")
        .mapInPandas(lambda batches: search_cells(batches, k, share), "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
