"""Passages against brute force; scores of texts the model did not learn from."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from staylens.llm import toxicity
from staylens.llm.texts import held_out
from tests.llm.support import documents, prose


def brute_segments(values):
    """Maximal scoring passages by their recursive definition: the best one, then those beside it."""
    best = max(
        ((sum(values[i:j]), i - j, -i) for i in range(len(values)) for j in range(i + 1, len(values) + 1)), default=(0, 0, 0)
    )
    if best[0] <= 1e-12:
        return []
    spans = [(i, j) for i in range(len(values)) for j in range(i + 1, len(values) + 1) if abs(sum(values[i:j]) - best[0]) < 1e-9]
    i, j = min(spans, key=lambda s: (s[1] - s[0], s[0]))
    return brute_segments(values[:i]) + [(i, j - 1, best[0])] + [(a + j, b + j, s) for a, b, s in brute_segments(values[j:])]


def test_segments_match_brute_force():
    rnd = random.Random(8)
    for _ in range(150):
        values = [rnd.choice([-0.5, -0.5, -0.5, rnd.uniform(-2, 3)]) for _ in range(14)]
        own = [(i, v) for i, v in enumerate(values) if v != -0.5]
        got = toxicity.maximal_segments(own, cost=0.5)
        want = brute_segments(values)
        assert [(a, b) for a, b, _ in got] == [(a, b) for a, b, _ in want]
        assert all(abs(g[2] - w[2]) < 1e-9 for g, w in zip(got, want, strict=True))


def test_every_passage_adds_evidence():
    model = toxicity.ToxicityModel({"grobble": 4.0}, rate=0.01)
    text = lambda n: ("grobble " + "calm " * 200) * n  # made-up insult among calm words
    evidence = [model.evidence(w, [s for *_, s in p]) for w, p in (model.passages(text(n)) for n in (1, 2, 5, 19, 20, 21, 40, 200, 900))]
    assert evidence == sorted(set(evidence))
    assert model.evidence(10**6, [0.1] * 300) == 0.0


def test_evidence_is_a_tail_of_the_poisson_distribution():
    model = toxicity.ToxicityModel({}, rate=0.02)
    for n, scores in ((100, [1.0]), (300, [2.0, 2.0, 2.0]), (900, [1.5] * 25)):
        expected = 0.02 * n * math.exp(-scores[0])
        tail = 1 - sum(math.exp(-expected) * expected**k / math.factorial(k) for k in range(len(scores)))
        assert abs(model.evidence(n, scores) + math.log(tail)) < 0.5


def test_short_texts_differ_and_the_first_copy_is_learned(spark):
    assert len({toxicity.signature(t) for t in ("you grobble", "grobble", "vile kin", "", None)}) == 4
    n = 400  # short made-up insults: all count in training
    texts = [(i, f"grobble {chr(97 + i % 26)}{chr(97 + i // 26)}" if i % 4 == 0 else prose(i, 2 + i % 9)) for i in range(n)]
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(n)], "doc_id long, quality int, toxic int")
    models = [toxicity.learn_toxicity(documents(spark, texts, parts), labels) for parts in (1, 5)]
    assert models[0] == models[1] and "grobble" in models[0].scores


def insulted(seed: int) -> str:
    """Made-up toxic text: invented insults among invented words."""
    rnd = random.Random(seed)
    words = prose(seed, 80).split(" ")
    for _ in range(5):
        words[rnd.randrange(len(words))] = rnd.choice(["grobble", "snarkface", "vilekin"])
    return " ".join(words)


def test_scores_of_texts_not_learned(spark):
    n = 600
    table = documents(spark, [(i, insulted(i) if i % 4 == 0 else prose(i, 80)) for i in range(n)])
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(n)] + [(None, 1, 1)], "doc_id long, quality int, toxic int")
    model = toxicity.learn_toxicity(table, labels)
    rows = table.where(held_out(F.col("doc_id"))).select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()
    assert all((r["s"] >= toxicity.THRESHOLD) == (r["doc_id"] % 4 == 0) for r in rows)
    odd = documents(spark, [(1, None), (2, ""), (None, "GROBBLE!! vilekin, grobble"), (4, prose(1, 50_000))])
    scores = {r[0]: r[1] for r in odd.select("doc_id", toxicity.toxicity_score(F.col("text"), model)).collect()}
    assert scores[1] == scores[2] < 0.5 < scores[None]
    assert scores[4] < 0.5
    found = toxicity.toxic_passages(odd.selectExpr("*", "1 as score"), model).collect()
    assert [(r["doc_id"], r["first_word"], r["last_word"]) for r in found] == [(None, 0, 2)]


def test_words_that_clean_texts_also_use_count_together(spark):
    # Made-up insults: toxic texts hold five side by side, every clean text holds one.
    insults = [a + b for a in ("grob", "snar", "vile", "zwak") for b in ("aq", "oq", "uq")]

    def text(i: int) -> str:
        rnd, words = random.Random(i), prose(i, 80).split(" ")
        words[40:40] = rnd.sample(insults, 5 if i % 4 == 0 else 1)
        return " ".join(words)

    n = 900
    table = documents(spark, [(i, text(i)) for i in range(n)])
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(n)], "doc_id long, quality int, toxic int")
    model = toxicity.learn_toxicity(table, labels)
    rows = table.where(held_out(F.col("doc_id"))).select("doc_id", toxicity.toxicity_score(F.col("text"), model).alias("s")).collect()
    right = sum((r["s"] >= toxicity.THRESHOLD) == (r["doc_id"] % 4 == 0) for r in rows)
    assert right >= 0.98 * len(rows)


def test_without_labels_all_texts_score_alike(spark):
    table = documents(spark, [(1, prose(1)), (2, None)])
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = toxicity.learn_toxicity(table, labels)
    scores = {r[0] for r in table.select(toxicity.toxicity_score(F.col("text"), model)).collect()}
    assert len(scores) == 1 and scores.pop() < 0.5
