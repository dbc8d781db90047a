"""Token counts of texts and of every prefix, and the questions they answer.

:func:`token_counts` finds, for each text, how many tokens its first 1, 2, ...
characters make (see :mod:`staylens.llm.bytebpe`). Kept as an array these
counts tell how much of a text fits a token budget, or what a truncated text
costs, without encoding anything again.
"""

from __future__ import annotations

import os
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.bytebpe import PrefixCounter

VOCABULARY_FILE = "byte_bpe_50k.json"


def read_vocabulary(folder: str | None = None) -> str:
    """The text of the tokenizer file (about 1.5 MB) in ``folder``, by default that named by ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as f:
        return f.read()


def share_vocabulary(spark: SparkSession, folder: str | None = None):
    """The tokenizer file as a broadcast: read once on the driver, a fixed size whatever the data."""
    return spark.sparkContext.broadcast(read_vocabulary(folder))


@lru_cache(maxsize=2)
def counter(spec: str) -> PrefixCounter:
    """One counter per worker process and vocabulary, so that what it has worked out is used again."""
    return PrefixCounter(spec)


def token_counts(documents: DataFrame, folder: str | None = None, keep_prefixes: bool = False) -> DataFrame:
    """One row per document: ``doc_id``, ``n_bytes``, ``n_tokens`` and, if asked for, ``prefix_tokens``.

    ``prefix_tokens`` holds the exact token count of the first 1, 2, ...
    characters. ``documents`` needs ``doc_id`` and ``text``; other columns are
    ignored. Null and empty texts have no bytes, no tokens and an empty array.
    Repeated rows are returned as often as they come.
    """
    shared = share_vocabulary(documents.sparkSession, folder)

    @F.pandas_udf("n_tokens long, prefix_tokens array<int>" if keep_prefixes else "n_tokens long")
    def count(texts: pd.Series) -> pd.DataFrame:
        bpe = counter(shared.value)
        if not keep_prefixes:
            return pd.DataFrame({"n_tokens": [bpe.total(t or "") for t in texts]})
        prefixes = [bpe.prefixes(t or "") for t in texts]
        return pd.DataFrame({"n_tokens": [p[-1] if p else 0 for p in prefixes], "prefix_tokens": prefixes})

    text = F.col("text").cast("string")
    return documents.select(
        F.col("doc_id").cast("long"),
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        count(text).alias("__counts"),
    ).select("doc_id", "n_bytes", "__counts.*")


def tokens_of_prefix(prefix_tokens: Column, characters: Column | int) -> Column:
    """How many tokens the first ``characters`` characters make; the whole text's count beyond its end."""
    n = F.least(F.size(prefix_tokens), characters if isinstance(characters, Column) else F.lit(characters))
    return F.when(n <= 0, F.lit(0)).otherwise(F.get(prefix_tokens, n - 1))


def characters_within(prefix_tokens: Column, budget: int) -> Column:
    """The length of the longest prefix of at most ``budget`` tokens.

    A longer prefix can have fewer tokens than a shorter one, so the last
    count within the budget decides, not the first beyond it.
    """
    fits = F.transform(prefix_tokens, lambda n, i: F.when(n <= budget, i + 1).otherwise(0))
    return F.coalesce(F.array_max(fits), F.lit(0))
