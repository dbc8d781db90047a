"""Near-duplicate documents by SimHash fingerprints and multi-index hashing.

A fingerprint has one bit per bit position of the shingle hashes: set when
more than half of the hashes set it. Documents whose fingerprints differ in
few bits are near copies.

Finding those pairs uses the pigeonhole rule. The 64 bits are cut into
segments so few bits differ in all that, in at least one segment, two linked
fingerprints differ in at most one bit. Each fingerprint therefore looks up
the small Hamming ball around each of its segments in a table of segments and
the complete distance is checked for every match. A differing bit is set on
one side only, so it is enough to clear set bits: the pair is met from the
side that has the bit.

Only distinct fingerprints are compared, however many documents share one.
The number of fingerprints within a given distance of another is bounded by
the size of the Hamming ball, so links grow with the number of distinct
fingerprints and not with the square of a group's size.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.llm.components import connected_components
from staylens.llm.texts import WORDS
from staylens.session import shared_dir

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
LOWER_ASCII = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}
BYTE_LANES = np.uint64(0x0101010101010101)
BIT_IN_BYTE = np.arange(8, dtype=np.uint64)[:, None]


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint of one text, unsigned; 0 when it has no words."""
    words = WORDS.findall(text.translate(LOWER_ASCII)) if text else []
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [" ".join(words)]
    else:
        shingles = map(" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), dtype=np.uint64)
    # Eight one-byte counters per machine word; 255 hashes fit before one overflows.
    lanes = (hashes[None, :] >> BIT_IN_BYTE) & BYTE_LANES
    sums = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=1).astype("<u8")
    counts = sums.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)  # [bit in byte, byte]
    majority = (counts.T.ravel() * 2 > len(hashes)).astype(np.uint8)
    return int.from_bytes(np.packbits(majority, bitorder="little").tobytes(), "little")


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, *others: Column) -> DataFrame:
    """``doc_id``, ``fp`` (the fingerprint as a signed long) and the other columns asked for, of every row."""

    @F.pandas_udf("long")
    def run(texts: pd.Series) -> pd.Series:
        fps = np.fromiter((fingerprint(t, shingle_words) for t in texts), dtype=np.uint64, count=len(texts))
        return pd.Series(fps.view(np.int64))

    return documents.select(F.col("doc_id").cast("long"), run(F.col("text").cast("string")).alias("fp"), *others)


def near_links(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints (column ``fp``) at most ``max_distance`` bits apart.

    A pair may come more than once, from several segments.
    """
    segments = max_distance // 2 + 1  # then some segment differs in at most one bit
    edges = [64 * i // segments for i in range(segments + 1)]
    pieces = F.array(
        *[
            F.struct(
                F.lit(i).alias("segment"),
                F.shiftrightunsigned("fp", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1 if hi - lo < 64 else -1)).alias("value"),
            )
            for i, (lo, hi) in enumerate(zip(edges, edges[1:], strict=False))
        ]
    )
    table = distinct.select("fp", F.inline(pieces))
    ball = F.expr(
        "concat(array(value), transform(filter(sequence(0, 63), i -> (shiftrightunsigned(value, i) & 1L) = 1L),"
        " i -> value & ~shiftleft(1L, i)))"
    )
    probes = table.select(F.col("fp").alias("probe"), "segment", F.explode(ball).alias("value"))
    apart = F.bit_count(F.col("probe").bitwiseXOR(F.col("fp")))
    return (
        probes.join(table, ["segment", "value"])
        .where((F.col("probe") != F.col("fp")) & (apart <= max_distance))
        .select(F.col("probe").alias("a"), F.col("fp").alias("b"))
    )


def with_roots(distinct: DataFrame, max_distance: int) -> DataFrame:
    """Distinct fingerprints (column ``fp``) with ``root``, the same for all that are linked."""
    roots = connected_components(near_links(distinct.select("fp"), max_distance))
    return distinct.join(roots, distinct["fp"] == roots["node"], "left").select(
        *distinct.columns, F.coalesce("root", "fp").alias("root")
    )


def near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per document: ``doc_id``, ``fingerprint`` (16 hex digits), ``component_id``.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.
    Documents are linked when their fingerprints differ in at most
    ``max_distance`` bits, and ``component_id`` is the smallest ``doc_id``
    reachable over links, the document itself included. Null, empty and blank
    texts have fingerprint zero and are linked like any other. Repeated rows
    are returned as often as they come. A null ``doc_id`` never becomes a
    component id; a component of null ids only has a null one.
    """
    shared_dir(documents.sparkSession)
    own = fingerprints(documents, shingle_words).checkpoint()
    distinct = own.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    placed = with_roots(distinct, max_distance)
    lowest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = placed.join(lowest, "root").select("fp", "component_id")
    return own.join(classes, "fp", "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """The rows of ``documents`` that remain when each group of near copies keeps one document.

    The document with the smallest id stays, one without an id only if no
    other has one. Different texts under one id, or without any, are different
    documents. All columns are kept.
    """
    shared_dir(documents.sparkSession)
    text_hash = F.xxhash64(F.col("text").cast("string"))
    own = fingerprints(documents, shingle_words, text_hash.alias("text_hash")).checkpoint()
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    placed = with_roots(own.groupBy("fp").agg(F.min(row).alias("first")), max_distance)
    keep = placed.groupBy("root").agg(F.min("first").alias("first")).select(
        F.col("first.doc_id").alias("__keep_id"), F.col("first.text_hash").alias("__keep_hash")
    )
    hashed = documents.withColumn("__text_hash", text_hash)
    same = hashed["doc_id"].eqNullSafe(keep["__keep_id"]) & (hashed["__text_hash"] == keep["__keep_hash"])
    kept = hashed.join(keep, same, "left_semi")
    repeated = own.groupBy("doc_id", "text_hash").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return (kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "__text_hash"])).drop("__text_hash")
