"""Token counts against the tokenizers library on every prefix; packing by round trip and against bounds."""

from __future__ import annotations

import itertools
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from staylens.llm import packing, tokens
from staylens.llm.bytebpe import Encoder
from tests.llm.support import documents, prose

# Made-up texts that meet every alternative of the split pattern.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n  \t",
    "don't we'll they're I've  'rest 'll",
    "a  b   \n c\t\td ",
    "x<|endoftext|>y <|endoftext|>\n<|endoft",
    "\x1c\x1d a\x85b　c ​ d\xa0\xa0e",
    "日本語のテキスト 123４５ ½ 😀😀 é",
    "a" * 300 + "!" * 50,
]


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_str(tokens.read_vocabulary())


def ids(library, text):
    return library.encode(text or "", add_special_tokens=False).ids


def test_counts_of_every_prefix_match_the_library(spark, library):
    rnd = random.Random(1)
    texts = [*ODD_TEXTS, prose(3, 40)]
    texts += ["".join(rnd.choice(" \n\t'srelvdtm!?.,aA1é日<|>\x1f\xa0") for _ in range(25)) for _ in range(40)]
    got = tokens.token_counts(documents(spark, list(enumerate(texts))), keep_prefixes=True)
    got = got.withColumn("fits", tokens.characters_within(F.col("prefix_tokens"), 5)).withColumn(
        "first_ten", tokens.tokens_of_prefix(F.col("prefix_tokens"), 10)
    )
    rows = got.collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row["doc_id"]] or ""
        want = [len(ids(library, text[: i + 1])) for i in range(len(text))]
        assert list(row["prefix_tokens"]) == want
        assert row["n_tokens"] == (want[-1] if want else 0)
        assert row["n_bytes"] == len(text.encode())
        assert row["fits"] == max((i + 1 for i, n in enumerate(want) if n <= 5), default=0)
        assert row["first_ten"] == len(ids(library, text[:10]))


def test_very_long_runs_encode_like_the_library(library):
    encoder = Encoder(tokens.read_vocabulary())
    for text in (" " * 1_500_000 + "x", "ab" * 100_000, "!?" * 100_000):
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == ids(library, text)


def test_packed_documents_can_be_read_back(spark, library):
    texts = [*ODD_TEXTS, *(prose(i, 30 + 40 * i) for i in range(60)), prose(7, 6000)] + [prose(1, 50)] * 40
    table = documents(spark, list(enumerate(texts))).selectExpr("*", "1 as length", "2 as offset")
    rows = packing.pack_documents(table).collect()
    expected = {i: [*ids(library, t), 2] for i, t in enumerate(texts)}
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        part = expected[r["doc_id"]][r["start"] : r["start"] + r["length"]]
        assert r["ids_crc32"] == zlib.crc32(np.array(part, dtype="<u4").tobytes())
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, want in expected.items():
        own = sorted(pieces[i])
        assert [p for p, _, _ in own] == list(range(len(own)))
        assert [s for _, s, _ in own] == [sum(n for _, _, n in own[:k]) for k in range(len(own))]
        assert sum(n for _, _, n in own) == len(want) and all(n == 1024 for _, _, n in own[1:])
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    total = sum(map(len, expected.values()))
    assert len(sequences) <= -(-total // 1024) + 1


def test_fullest_combination_matches_brute_force():
    rnd = random.Random(2)
    for _ in range(60):
        counts = {rnd.randrange(1, 40): rnd.randrange(1, 4) for _ in range(5)}
        room = rnd.randrange(0, 90)
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        chosen = packing.fullest(counts, room)
        assert all(n <= counts[k] for k, n in chosen.items())
        assert sum(k * n for k, n in chosen.items()) == max(s for s in sums if s <= room)


def test_repeated_and_missing_rows(spark):
    table = documents(spark, [(1, "same"), (1, "same"), (None, None)])
    rows = packing.pack_documents(table).collect()
    assert len(rows) == 3 and len({(r["sequence_id"], r["offset"]) for r in rows}) == 3
    assert packing.pack_documents(table.limit(0)).count() == 0
    assert tokens.token_counts(table.limit(0)).count() == 0
    assert tokens.token_counts(table).count() == 3


def test_common_lengths_are_numbered_in_several_buckets(spark):
    lengths = [7] * 50 + [3] * 45 + [10] * 20 + [1, 2, 2]
    rows = [(i, 0, 0, n, i) for i, n in enumerate(lengths)]
    pieces = spark.createDataFrame(rows, "doc_id long, piece int, start long, length long, ids_crc32 long").repartition(4)
    for per_bucket in (3, 2_000):
        found = packing.pack(pieces, capacity=10, rows=per_bucket).collect()
        assert sorted(r["doc_id"] for r in found) == list(range(len(rows)))
        sequences = {}
        for r in found:
            sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        assert len(sequences) == 20 + 50
        for places in sequences.values():
            ends = [0, *itertools.accumulate(n for _, n in sorted(places))]
            assert [o for o, _ in sorted(places)] == ends[:-1] and ends[-1] <= 10
    assert packing.buckets_for(np.array([0, 1, 9_000, 10**6, 10**9])).tolist() == [1, 1, 5, 128, 1000]


def test_pair_table_is_bounded(spark, monkeypatch):
    monkeypatch.setattr("staylens.llm.bytebpe.KEPT_PAIRS", 50)
    rnd = random.Random(8)
    counter = tokens.counter(tokens.read_vocabulary())
    library = Tokenizer.from_str(tokens.read_vocabulary())
    for _ in range(20):  # made-up texts without blanks
        text = "".join(rnd.choice("abcdeé日ж") for _ in range(400))
        assert counter.total(text) == len(library.encode(text, add_special_tokens=False).ids)
    assert len(counter.stable) <= 50
