"""Packing tokenized documents into fixed-length sequences by minimum bin slack.

Only the number of documents of each length matters for the plan, and lengths
run from 1 to the capacity. The plan is therefore made from a histogram of
bounded size: the largest length left opens a sequence, and subset-sum dynamic
programming over a bitset finds the fullest combination of the other lengths
that fits beside it. The combination is used for as many sequences as the
counts allow and removed, until nothing is left.

A piece of full length has a sequence to itself and needs no plan. Spark numbers
the other pieces of each length, and every piece looks up the place of its
number in the plan. Numbers are given within buckets of each length, whose
starts follow from their sizes. A length has more buckets the more pieces share
it, so one that a third of all documents have is numbered by many tasks.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.bytebpe import Encoder
from staylens.llm.tokens import share_vocabulary
from staylens.session import shared_dir

CAPACITY = 1024
END_ID = 2
# Pieces of a length are numbered in up to this many buckets of a few thousand,
# and in more only when each would hold over a million. The driver holds a count
# for each bucket: at most CAPACITY * BUCKETS and one for each million pieces.
BUCKETS = 128
BUCKET_ROWS = 2_000
MOST_BUCKET_ROWS = 1_000_000
ID_BYTES = 4


@lru_cache(maxsize=2)
def encoder(spec: str) -> Encoder:
    """One encoder per worker process and vocabulary."""
    return Encoder(spec)


def token_pieces(
    documents: DataFrame, capacity: int = CAPACITY, end_id: int = END_ID, folder: str | None = None
) -> DataFrame:
    """Each document's ids with ``end_id`` after them, cut into pieces of ``capacity`` ids.

    Documents that fit are one piece. Of longer ones the first piece may be
    shorter and the others are full. Returns ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids_crc32``. A null or empty text is its ``end_id`` alone.
    """
    shared = share_vocabulary(documents.sparkSession, folder)
    end = end_id.to_bytes(ID_BYTES, "little")

    @F.pandas_udf("array<array<long>>")
    def cut(texts: pd.Series) -> pd.Series:
        bpe = encoder(shared.value)
        return pd.Series([cut_ids(bpe.encode(t or "") + end, capacity) for t in texts])

    return documents.select(
        F.col("doc_id").cast("long"), F.posexplode(cut(F.col("text").cast("string"))).alias("piece", "__cut")
    ).select("doc_id", "piece", *[F.get("__cut", i).alias(c) for i, c in enumerate(("start", "length", "ids_crc32"))])


def cut_ids(ids: bytes, capacity: int) -> list[list[int]]:
    """Start, length and checksum of each piece of one document."""
    view, total = memoryview(ids), len(ids) // ID_BYTES
    cuts = [0, *range((total - 1) % capacity + 1, total + 1, capacity)]
    return [[a, b - a, zlib.crc32(view[a * ID_BYTES : b * ID_BYTES])] for a, b in zip(cuts, cuts[1:], strict=False)]


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """How many of each length to take so that their sum is as near ``room`` as it can be, not above.

    ``counts`` has the available number of each length. Bit ``i`` of the
    bitset says that some choice sums to ``i``.
    """
    mask = (1 << (room + 1)) - 1
    reach = 1
    steps: list[tuple[int, int, int]] = []  # length, copies added, sums reached before
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, copies = min(counts[length], room // length), 1
        while left:
            take = min(copies, left)
            steps.append((length, take, reach))
            reach |= (reach << (take * length)) & mask
            left -= take
            copies *= 2
        if reach >> room:
            break
    total = reach.bit_length() - 1
    chosen: dict[int, int] = {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] = chosen.get(length, 0) + take
            total -= take * length
    return chosen


@dataclass(frozen=True)
class PackingPlan:
    """Where the pieces of each length go, by their number within the length.

    Entry ``i`` serves the numbers from ``first[i]`` of length ``length[i]``:
    ``each[i]`` of them per sequence, from sequence ``sequence[i]`` on, from
    ``offset[i]`` within it.
    """

    length: np.ndarray
    first: np.ndarray
    each: np.ndarray
    sequence: np.ndarray
    offset: np.ndarray
    sequences: int

    def place(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece."""
        sequence, offset = np.zeros(len(length), np.int64), np.zeros(len(length), np.int64)
        for value in np.unique(length):
            own = length == value
            lo, hi = np.searchsorted(self.length, [value, value + 1])
            at = lo + np.searchsorted(self.first[lo:hi], number[own], side="right") - 1
            k = number[own] - self.first[at]
            sequence[own] = self.sequence[at] + k // self.each[at]
            offset[own] = self.offset[at] + k % self.each[at] * value
        return sequence, offset


def packing_plan(counts: dict[int, int], capacity: int = CAPACITY) -> PackingPlan:
    """Minimum bin slack over a histogram of lengths."""
    left = {k: n for k, n in counts.items() if n}
    used = dict.fromkeys(left, 0)
    entries: list[tuple[int, int, int, int, int]] = []
    sequences = 0
    while left:
        opener = max(left)
        rest = {k: n - (k == opener) for k, n in left.items() if n > (k == opener)}
        chosen = fullest(rest, capacity - opener)
        chosen[opener] = chosen.get(opener, 0) + 1
        times = min(left[k] // n for k, n in chosen.items())
        offset = 0
        for k, n in sorted(chosen.items(), reverse=True):
            entries.append((k, used[k], n, sequences, offset))
            offset += k * n
            used[k] += n * times
            left[k] -= n * times
            if not left[k]:
                del left[k]
        sequences += times
    table = np.array(sorted(entries), dtype=np.int64).reshape(-1, 5)
    return PackingPlan(*table.T.copy(), sequences)


def buckets_for(counts: np.ndarray, rows: int = BUCKET_ROWS, most_rows: int = MOST_BUCKET_ROWS) -> np.ndarray:
    """How many buckets each length gets for its number of pieces."""
    return np.maximum(np.clip(-(-counts // rows), 1, BUCKETS), -(-counts // most_rows))


def pack(pieces: DataFrame, capacity: int = CAPACITY, rows: int = BUCKET_ROWS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: a place for each piece in as few sequences as found.

    ``pieces`` has the columns of :func:`token_pieces`, each ``length`` between 1
    and ``capacity``; columns named like the two results are replaced. An empty
    table gives an empty result. Equal rows get places of their own. The
    pieces are written to the shared checkpoint folder first, because they are
    read twice and both readings must agree.
    """
    shared_dir(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    names = pieces.columns
    stored = pieces.checkpoint()
    full, others = stored.where(F.col("length") == capacity), stored.where(F.col("length") < capacity)
    counts = np.zeros(capacity + 1, np.int64)
    for row in others.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    plan = packing_plan({k: int(n) for k, n in enumerate(counts) if n}, capacity)

    buckets = buckets_for(counts, rows)
    own_hash = F.xxhash64("doc_id", "piece", "start", "ids_crc32")
    dealt = others.withColumn("__bucket", F.pmod(own_hash, F.get(F.lit(buckets.tolist()), F.col("length").cast("int"))).cast("int"))
    first = np.cumsum(buckets) - buckets  # of each length's buckets among those of all lengths
    sizes = np.zeros(int(buckets.sum()), np.int64)
    for row in dealt.groupBy("length", "__bucket").count().toLocalIterator():
        sizes[first[row["length"]] + row["__bucket"]] = row["count"]
    starts = np.cumsum(sizes) - sizes
    starts -= np.repeat(starts[first], buckets)

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, bucket: pd.Series, number: pd.Series) -> pd.DataFrame:
        lengths = length.to_numpy(np.int64)
        numbers = starts[first[lengths] + bucket.to_numpy()] + number.to_numpy(np.int64) - 1
        return pd.DataFrame(dict(zip(("sequence_id", "offset"), plan.place(lengths, numbers), strict=True)))

    order = "row_number() over (partition by length, __bucket order by doc_id, piece, start, ids_crc32)"
    numbered = dealt.withColumn("__number", F.expr(order))
    shared = numbered.withColumn("__place", place("length", "__bucket", "__number")).select(*names, "__place.*")
    # Sequences of one full piece count down from -1, the others up from 0.
    alone = full.select(*names, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return shared.unionByName(alone)


def pack_documents(documents: DataFrame, capacity: int = CAPACITY, end_id: int = END_ID, folder: str | None = None) -> DataFrame:
    """Tokenize, cut and pack whole documents; one row per piece with its place."""
    return pack(token_pieces(documents, capacity, end_id, folder), capacity)
