"""Words, label folds and bounded training samples shared by the text operators."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# A word is a run of characters other than space, tab, line feed, vertical
# tab, form feed and carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WORDS = re.compile(WORD_PATTERN)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table under a root folder that Spark can read."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the evaluation third, whose labels no model may learn."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def training_labels(labels: DataFrame, field: str, limit: int) -> DataFrame:
    """At most ``limit`` labelled ids per class outside the held-out third: ``doc_id``, ``label``.

    The rows are taken in the order of a hash of the id, so reruns agree and
    no range of ids is favoured. Rows without an id or a label are left out.
    """
    usable = labels.select("doc_id", F.col(field).cast("int").alias("label")).where(
        F.col("doc_id").isNotNull() & F.col("label").isin(0, 1) & ~held_out(F.col("doc_id"))
    )
    chosen = [
        usable.where(F.col("label") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit) for k in (0, 1)
    ]
    return chosen[0].unionByName(chosen[1])


def with_labels(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``label`` of a bounded set of labelled documents.

    ``chosen`` comes from :func:`training_labels`, whose limit bounds it, so
    it is broadcast and the texts are filtered while they are scanned.
    """
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
