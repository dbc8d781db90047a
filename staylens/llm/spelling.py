"""Spelling variants of words, found by looking up their one-letter edits.

A frequent word's misspellings differ from it by one letter and are much rarer.
For every word of the vocabulary the hashes of its edits are worked out from the
word's own hash and looked up in Bloom filters of the vocabulary, one per word
length. Only edits that may be words are written out and joined with the
vocabulary, which removes the false ones.

An inserted letter is a deleted one seen from the longer word, and a replaced
letter can be met from the word with the smaller one. So deletions and
replacements by larger letters find each pair of near words exactly once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.llm.bloom import SHARDS, BloomFilter, build_filter
from staylens.llm.rolling import BASES, mixed, powers
from staylens.session import shared_dir

MIN_LETTERS = 6
MIN_COUNT = 5
# A word's standard form is at least this many times as frequent.
FORM_RATIO = 5
WORD = re.compile(r"[A-Za-zÀ-ÿ]{%d,}" % MIN_LETTERS)
# The letters of words in lower case: a to z and U+00C0 to U+00FF.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)], np.uint64)
# Words whose edits are looked up together.
BLOCK_WORDS = 4_096


def word_counts(documents: DataFrame) -> DataFrame:
    """``word`` and ``n`` of the runs of six or more letters in all texts, A-Z as a-z."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[str] = Counter()
            for text in batch.column(0):
                counts.update(WORD.findall((text.as_py() or b"").lower().decode("utf-8", "replace")))
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    texts = documents.select(F.col("text").cast("string").cast("binary").alias("text"))  # bytes.lower() changes A-Z only
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def shard_of(length: int) -> int:
    """The filter for words of a length; very long words share one."""
    return min(length, SHARDS - 1)


def letters_of(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.array(words, f"<U{len(words[0])}").view(np.uint32).reshape(len(words), -1).astype(np.uint64)


def prefix_hashes(letters: np.ndarray) -> np.ndarray:
    """The polynomial of every prefix of each word, the empty one first."""
    up, _ = powers(BASES[0], 1 << max(10, letters.shape[1].bit_length()))
    prefix = np.zeros((len(letters), letters.shape[1] + 1), np.uint64)
    np.cumsum(letters * up[: letters.shape[1]], axis=1, out=prefix[:, 1:])
    return prefix


def word_keys(words: list[str]) -> np.ndarray:
    """The filter key of each word, as a signed long."""
    keys = np.zeros(len(words), np.uint64)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        keys[at] = mixed(prefix_hashes(letters_of([words[i] for i in at]))[:, -1])
    return keys.view(np.int64)


def possible_edits(words: list[str], vocabulary: BloomFilter) -> Iterator[tuple[int, str]]:
    """(number of the word, edit) for edits of words of one length that may be in the vocabulary."""
    letters, length = letters_of(words), len(words[0])
    prefix = prefix_hashes(letters)
    up, down = powers(BASES[0], 1 << max(10, length.bit_length()))
    whole = prefix[:, -1]
    for i in range(length):
        # Deleting either of two equal neighbours gives one word: the first of them does.
        new = letters[:, i] != letters[:, i - 1] if i else np.ones(len(words), bool)
        shorter = mixed(prefix[:, i] + (whole - prefix[:, i + 1]) * down[1])
        for w in np.flatnonzero(new & vocabulary.may_hold(shard_of(length - 1), shorter)):
            yield int(w), words[w][:i] + words[w][i + 1 :]
        other = mixed(whole[:, None] + (LETTERS - letters[:, i, None]) * up[i])
        held = (LETTERS > letters[:, i, None]) & vocabulary.may_hold(shard_of(length), other)
        for w, letter in zip(*np.nonzero(held), strict=True):
            yield int(w), words[w][:i] + chr(int(LETTERS[letter])) + words[w][i + 1 :]


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word``, ``n``, ``near``, ``near_n`` for every two words one edit apart, in both directions.

    ``vocabulary`` has distinct words and their counts.
    """

    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column("word").to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array([shard_of(len(w)) for w in words], pa.int32()), pa.array(word_keys(words))], names=["shard", "key"])

    filters = vocabulary.sparkSession.sparkContext.broadcast(build_filter(vocabulary.select("word").mapInArrow(key, "shard int, key long")))

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, counts = batch.column("word").to_pylist(), batch.column("n").to_pylist()
            order = sorted(range(len(words)), key=lambda i: len(words[i]))
            at = 0
            while at < len(order):
                block = [i for i in order[at : at + BLOCK_WORDS] if len(words[i]) == len(words[order[at]])]
                at += len(block)
                found = [(words[block[w]], counts[block[w]], edit) for w, edit in possible_edits([words[i] for i in block], filters.value)]
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=["word", "n", "near"])

    edits = vocabulary.mapInArrow(probe, "word string, n long, near string")
    pairs = edits.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select("word", "n", "near", "near_n")
    both = F.array(F.struct("word", "n", "near", "near_n"), F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(both))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` of words with a ``form``: the word at the end of the forms.

    Each round follows as many forms again as all rounds before. Forms grow at
    least fivefold in frequency, so a handful of rounds reaches every end.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("__word"), F.col("root").alias("__root"))
        joined = roots.join(ahead, roots["root"] == ahead["__word"], "left")
        followed = joined.select("word", F.coalesce("__root", "root").alias("root"), F.col("__root").isNotNull().alias("moved")).checkpoint()
        roots = followed.select("word", "root")
        if followed.where("moved").isEmpty():
            return roots


def spelling_groups(documents: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """The words of all texts with the standard form that each is a variant of.

    Words have six or more letters (A-Z and U+00C0 to U+00FF, with A-Z as a-z)
    and occur ``min_count`` times or more. Two are near if one inserted,
    deleted or replaced letter makes them equal. Returns ``word``; ``form``, its
    most frequent near word, if that is five times as frequent (the smallest of
    equally frequent ones), else null; ``root``, the last of the forms from
    there on, or the word itself; ``n``, ``n_near`` (its near words) and
    ``form_n``, counts.

    ``documents`` needs ``text``; other columns are ignored. Null and empty
    texts have no words, repeated rows count as often as they come, and an
    empty table gives an empty result.
    """
    shared_dir(documents.sparkSession)
    vocabulary = word_counts(documents).where(F.col("n") >= min_count).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    near = near_words(vocabulary).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    known = vocabulary.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), "best")
    common = -F.col("best.order") >= FORM_RATIO * F.col("n")
    known = known.select("word", "n", "n_near", F.when(common, F.col("best.near")).alias("form"), F.when(common, -F.col("best.order")).alias("form_n")).checkpoint()
    roots = last_forms(known.where(F.col("form").isNotNull()))
    return known.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
