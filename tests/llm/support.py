"""Made-up rows for the text operators: short invented texts with every odd case."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark: SparkSession, rows: list[tuple], parts: int = 3) -> DataFrame:
    """Rows of (doc_id, text[, source]) as a documents table in several partitions."""
    full = [(r[0], r[1], "en", r[2] if len(r) > 2 else "web", None if r[1] is None else len(r[1])) for r in rows]
    return spark.createDataFrame(full, DOCUMENTS).repartition(parts)


def prose(seed: int, words: int = 120) -> str:
    """Invented sentences from a small made-up vocabulary."""
    rnd = random.Random(seed)
    stock = [a + b for a in ("lo", "mi", "ta", "ser", "vun", "kel") for b in ("ra", "nen", "dis", "po", "ck", "mar")]
    out = []
    for i in range(words):
        word = rnd.choice(stock)
        out.append(word.capitalize() if i % 9 == 0 else word + ("." if i % 9 == 8 else ""))
    return " ".join(out)
