"""Collocations against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from staylens.llm import phrases
from staylens.llm.phrases import collocations

SCHEMA = "doc_id long, text string, lang string, source string"


def brute_force(rows, min_count, top):
    """The same report from counters over all phrases, whole texts at a time."""
    counts, sizes = defaultdict(Counter), Counter()
    lower = {i: i + 32 for i in range(65, 91)}
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            for n in range(1, 5):
                counts[lang].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        chosen = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        absorbed = {
            p[i : i + n]
            for p, b in chosen.items()
            for n in range(2, len(p))
            for i in range(len(p) - n + 1)
            if 100 * b >= 80 * f[p[i : i + n]]
        }
        scored = []
        for p, a in chosen.items():
            if p not in absorbed:
                cuts = [(2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p))]
                score, k = min(cuts)
                scored.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score))
    return sorted(out)


def made_up_rows(seed=5, texts=60):
    """Invented texts in three languages with repeated phrases, odd blanks, long pieces and null values."""
    rnd = random.Random(seed)
    stock = ["Red", "red", "tree", "ÉTÉ", "été", "house", "of", "the", "blue", "x", "日本", "naïve"]
    marks = [" "] * 12 + ["  ", "\t", ". ", ", ", "\n", "\r\n", "\x0b", "!", " "]
    rows = [(1, None, "en", "a"), (2, "", "en", "a"), (3, " \t\n.", None, "a"), (4, "red tree " * 50, None, None)]
    for i in range(5, texts):
        text = "".join(rnd.choice(stock) + rnd.choice(marks) for _ in range(rnd.randrange(1, 90)))
        rows.append((i, text, rnd.choice(["en", "fr", None]), "b"))
    return rows + rows[-3:]


@pytest.mark.parametrize(("bits", "top"), [(64, 2000), (64, 7), (5, 2000)])
def test_equals_counting_every_phrase(spark, bits, top):
    rows = made_up_rows()
    df = spark.createDataFrame([(*r, 9) for r in rows], SCHEMA + ", rank int").repartition(3)
    found = collocations(df, min_count=4, top=top, bits=bits)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 4, top)


def test_long_texts_are_cut_between_pieces(spark, monkeypatch):
    rows = [(1, "warm red stone, " * 40 + "cold " * 70, "en", "a"), (2, "warm red stone " * 9, "en", "a"), (3, "", "en", "a")]
    monkeypatch.setattr(phrases, "CHUNK_BYTES", 50)
    import pyarrow as pa

    texts = pa.array([r[1].encode() for r in rows], pa.binary())
    parts = list(phrases.chunks(texts))
    assert b"".join(p[2].tobytes() for p in parts) == b"".join(r[1].encode() for r in rows)
    assert all(row == 0 and data.tobytes()[-1:] in (b",", b" ") for row, _, data, _ in parts[:-1] if row == 0)
    for row, offset, data, edges in parts:
        assert rows[row][1].encode()[offset : offset + int(edges[1])] == data.tobytes()[: int(edges[1])]


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], SCHEMA)).collect() == []
