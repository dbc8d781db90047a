"""Mixing sources to target weights by Pareto order sampling.

Each source gets a target number of words. A source whose target is ``f``
times its size takes every document ``floor(f)`` times for certain, and one
more copy of some documents with inclusion probability ``f - floor(f)``. Which
ones is decided by Pareto order sampling: documents are ranked by their random
odds divided by their inclusion odds, and the first ranks are taken until the
source's words come nearest its target.

The random numbers are hashes of the document ids, so reruns agree. Where the
ranking of a source is cut is found without sorting it: word sums per slice
of the ranking show the slice in which the target is met, sums of finer slices
narrow it down, and only the last slice, about a millionth of the source, is
sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.llm.texts import WORD_PATTERN
from staylens.session import shared_dir

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MIX_SHARE = 1.5
MAX_COPIES = 2
# The order is cut into so many slices, and the one that meets the target into finer ones.
SLICES = (1_024, 1_048_576)
# Per-source targets are broadcast up to this many sources (about 10 MB).
BROADCAST_SOURCES = 100_000
SEED = 20_011


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A source's name as a join key that also stands for null, which sorts last."""
    return F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source.cast("string")))


def mix_targets(
    sizes: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """``__source``, ``source_size``, ``target`` from the size of each source.

    Sources in code-point order take the ``weights`` in turn and divide
    ``share`` times all words in proportion. No target exceeds ``max_copies``
    times its source's size; what is cut off goes to the other sources by
    weight. With the sources in the order in which they reach that limit, the
    common words per weight follow from running sums. There is one row per
    source, so the two windows are small.
    """
    by_name = Window.orderBy("__source")
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "__source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    ranked = (
        sizes.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn))
        .withColumn("limit", (F.col("source_size") * max_copies).cast("double"))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(share))
        .withColumn("all_weights", F.sum("weight").over(everything))
        .withColumn("full", F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("full_weights", F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("level", (F.col("total") - F.col("full")) / (F.col("all_weights") - F.col("full_weights")))
    )
    # The first source that the level does not fill sets it for all after it.
    is_open = F.col("level") * F.col("weight") <= F.col("limit")
    level = F.min(F.when(is_open, F.struct("full_weights", "level"))).over(everything)["level"]
    target = F.least("limit", F.coalesce(level, F.lit(float("inf"))) * F.col("weight"))
    return ranked.select("__source", "source_size", target.alias("target"))


def _ranked(documents: DataFrame, targets: DataFrame) -> DataFrame:
    """Documents with their source's size and target, certain copies and place in the Pareto order, 0 to 1."""
    factor = F.when(F.col("__source_size") > 0, F.col("__target") / F.col("__source_size")).otherwise(F.lit(0.0))
    draw = F.pmod(F.xxhash64(F.lit(SEED), F.col("doc_id").cast("long"), "__source"), F.lit(1 << 52))
    uniform = (draw + F.lit(0.5)) / F.lit(float(1 << 52))
    inclusion = F.col("__inclusion")
    odds = (uniform / (1 - uniform)) / (inclusion / (1 - inclusion))
    named = targets.select(
        "__source", F.col("source_size").alias("__source_size"), F.col("target").alias("__target")
    )
    return (
        documents.join(F.broadcast(named) if targets.count() <= BROADCAST_SOURCES else named, "__source")
        .withColumn("__certain", F.floor(factor))
        .withColumn("__inclusion", factor - F.col("__certain"))
        .withColumn("__order", F.when((inclusion > 0) & (inclusion < 1), odds / (1 + odds)))
    )


def mix_copies(
    documents: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """``doc_id``, ``size``, ``source_size``, ``target``, ``copies``, ``taken`` for every document.

    ``documents`` needs ``doc_id``, ``text`` and ``source``; other columns are
    ignored. ``size`` counts words, ``copies`` says how often the document is
    taken (at most ``max_copies``) and ``taken`` is their product. A null
    source is a source of its own, a null or empty text has size 0. Rows that
    repeat an id within a source share their random number and are taken
    alike. An empty table gives an empty result.
    """
    sized = documents.select(
        F.col("doc_id").cast("long"), source_key(F.col("source")).alias("__source"), word_count(F.col("text")).alias("size")
    )
    shared_dir(documents.sparkSession)
    sized = sized.checkpoint()  # small, and read several times
    return _with_copies(sized, *_targets_and_cuts(sized, weights, share, max_copies)).select(
        "doc_id",
        "size",
        F.col("__source_size").alias("source_size"),
        F.col("__target").alias("target"),
        F.col("__copies").alias("copies"),
        (F.col("__copies") * F.col("size")).alias("taken"),
    )


def _targets_and_cuts(
    sized: DataFrame, weights: Sequence[float], share: float, max_copies: int
) -> tuple[DataFrame, DataFrame]:
    """The per-source targets, and the first place of each source's order that is not taken."""
    totals = sized.groupBy("__source").agg(F.sum("size").alias("source_size"))
    targets = mix_targets(totals, weights, share, max_copies).checkpoint()
    wanted = F.col("__target") - F.col("__certain") * F.col("__source_size")
    near = (
        _ranked(sized, targets)
        .where(F.col("__order").isNotNull())
        .select("__source", "doc_id", "size", "__order", wanted.alias("wanted"), F.lit(0).cast("long").alias("below"))
    )
    for slices in SLICES:
        near = _crossing_slice(near, slices)
    # A document is taken if at least half of it lies below the wanted words.
    inside = Window.partitionBy("__source").orderBy("__order", "doc_id")
    cuts = (
        near.withColumn("middle", F.col("below") + F.sum("size").over(inside) - F.col("size") / 2)
        .groupBy("__source", "slice")
        .agg(F.min(F.when(F.col("middle") > F.col("wanted"), F.col("__order"))).alias("first"))
        # Without one in the slice, the first document after it is left out.
        .select("__source", F.coalesce("first", (F.col("slice") + 1) / SLICES[-1]).alias("__cut"))
    )
    return targets, cuts.checkpoint()


def _crossing_slice(rows: DataFrame, slices: int) -> DataFrame:
    """The rows of each source in the slice of its order where ``wanted`` words are met.

    ``below`` counts the source's words before that slice. Sources that never
    reach their ``wanted`` words have no rows.
    """
    sliced = rows.withColumn("slice", F.floor(F.col("__order") * slices))
    sums = sliced.groupBy("__source", "slice").agg(
        F.sum("size").alias("words"), F.max("wanted").alias("wanted"), F.max("below").alias("below")
    )
    through = F.col("below") + F.sum("words").over(Window.partitionBy("__source").orderBy("slice"))
    first = (
        sums.withColumn("through", through)
        .where(F.col("through") >= F.col("wanted"))
        .groupBy("__source")
        .agg(F.min(F.struct("slice", (F.col("through") - F.col("words")).alias("below"))).alias("first"))
        .select("__source", "first.*")
    )
    return sliced.drop("below").join(first, ["__source", "slice"])


def _with_copies(documents: DataFrame, targets: DataFrame, cuts: DataFrame) -> DataFrame:
    """Documents with ``__copies``: the certain ones, and one more before the cut of the source's order."""
    extra = F.col("__order").isNotNull() & (F.col("__order") < F.coalesce("__cut", F.lit(2.0)))
    small = cuts.count() <= BROADCAST_SOURCES
    return (
        _ranked(documents, targets)
        .join(F.broadcast(cuts) if small else cuts, "__source", "left")
        .withColumn("__copies", F.col("__certain") + extra.cast("long"))
    )


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    share: float = MIX_SHARE,
    max_copies: int = MAX_COPIES,
) -> DataFrame:
    """The mixed corpus itself: every row of ``documents`` as often as the mix takes it, all columns kept.

    Needs the columns and treats odd rows as :func:`mix_copies` does. Sources
    are joined to the texts by broadcast, so the texts are not shuffled.
    """
    shared_dir(documents.sparkSession)
    key = source_key(documents["source"])
    sized = documents.select(F.col("doc_id").cast("long"), key.alias("__source"), word_count(F.col("text")).alias("size"))
    targets, cuts = _targets_and_cuts(sized.checkpoint(), weights, share, max_copies)
    mixed = _with_copies(documents.withColumn("__source", key), targets, cuts)
    copies = F.explode(F.array_repeat(F.lit(0), F.col("__copies").cast("int"))).alias("__copy")
    return mixed.select(*documents.columns, copies).drop("__copy")
