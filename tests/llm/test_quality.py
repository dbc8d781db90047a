"""Quality rules and the quality classifier: exact counts, brute force and accuracy on texts not learned from."""

from __future__ import annotations

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from staylens.llm import quality_model, quality_rules
from staylens.llm.texts import held_out
from tests.llm.support import documents, prose

LABELS = "doc_id long, quality int, toxic int"


def junk(seed: int) -> str:
    """Made-up boilerplate: symbols after words, shouting, or table bars."""
    words = prose(seed, 60).split(" ")
    return [" ".join(w + "$$$" for w in words), " ".join(w.upper() + "!!" for w in words), " | ".join(words)][seed % 3]


def labelled(spark, n: int = 240):
    rows = [(i, prose(i, 60) if i % 3 else junk(i)) for i in range(n)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(n)] + [(None, 1, 0), (3, None, None)], LABELS)
    return documents(spark, rows), labels


def test_repeated_windows_match_brute_force():
    rnd = random.Random(3)
    for _ in range(200):
        codes = np.array([rnd.randrange(2) for _ in range(rnd.randrange(0, 60))], np.int64)
        windows = [tuple(codes[i : i + 8]) for i in range(len(codes) - 7)]
        covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
        assert quality_rules.repeated_window_words(codes) == len(covered)


def test_viterbi_matches_all_label_sequences():
    rnd = np.random.default_rng(4)
    for _ in range(40):
        labeller = quality_rules.LineLabeller(rnd.normal(size=3), rnd.normal(size=(2, 2)))
        features = rnd.normal(size=(7, 3))
        scores = features @ labeller.emission
        value = lambda s: sum(scores[i] for i in range(7) if s[i]) + sum(labeller.transition[a, b] for a, b in zip(s, s[1:]))
        best = max(itertools.product((0, 1), repeat=7), key=value)
        assert tuple(labeller.decode(features)) == best


def test_rules_count_and_keep(spark):
    table, labels = labelled(spark)
    labeller = quality_rules.learn_labeller(table, labels)
    repeated = "a b c d e f g h i j " * 12
    mixed = "\n".join([prose(900, 90), junk(0)[:60]])
    rows = [(1, None), (2, ""), (3, " \n "), (4, "too short"), (5, repeated), (6, prose(800)), (7, junk(801)), (8, mixed)]
    rows += [(9, "same line\nsame line\n\n\nsame line \n#x |"), (6, prose(800)), (10, prose(5, 40_000))]
    got = quality_rules.quality_report(documents(spark, rows).selectExpr("*", "1 as kept", "2 as n_words"), labeller).collect()
    assert len(got) == len(rows)
    by_id = {r["doc_id"]: r for r in got}
    assert {i for i, r in by_id.items() if r["kept"]} - {10} == {6, 8}
    assert {i for i, r in by_id.items() if r["base_failed"]} - {10} == {1, 2, 3, 4, 5, 9}
    nine = by_id[9]
    assert (nine["n_words"], nine["word_chars"], nine["n_symbols"], nine["n_dup_lines"]) == (8, 27, 2, 1)
    assert by_id[5]["n_repeat_words"] == 120 and by_id[1]["n_words"] == 0
    kept = quality_rules.keep_good_documents(documents(spark, rows), labeller)
    assert {r["doc_id"] for r in kept.collect()} - {10} == {6, 8}
    assert quality_rules.quality_report(table.limit(0), labeller).count() == 0


def test_rules_work_without_labels(spark):
    table, labels = labelled(spark, 30)
    labeller = quality_rules.learn_labeller(table, labels.limit(0))
    kept = {r["doc_id"] for r in quality_rules.keep_good_documents(table, labeller).collect()}
    assert kept == {i for i in range(30) if i % 3}


def test_classifier_on_texts_it_did_not_learn(spark):
    table, labels = labelled(spark, 400)
    model = quality_model.learn_quality(table, labels)
    assert abs(model.prior - 2 / 3) < 0.15
    scored = table.where(held_out(F.col("doc_id"))).select("doc_id", quality_model.quality_score(F.col("text"), model).alias("s"))
    rows = scored.collect()
    right = sum((r["s"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in rows)
    assert right >= 0.97 * len(rows) > 50
    odd = documents(spark, [(None, None), (1, ""), (1, "")]).selectExpr("*", "1 as score")
    assert quality_model.keep_good_documents(odd, model).columns == odd.columns
    assert all(0 <= r[0] <= 1 for r in odd.select(quality_model.quality_score(F.col("text"), model)).collect())


def test_classifier_without_labels_keeps_everything(spark):
    table, labels = labelled(spark, 12)
    model = quality_model.learn_quality(table, labels.limit(0))
    assert quality_model.keep_good_documents(table, model).count() == 12
    assert quality_model.keep_good_documents(table.limit(0), model).count() == 0


def test_long_texts_give_a_bounded_run_of_lines():
    short, long = ("\n".join(f"made up line {i}" for i in range(n)) for n in (30, 9_000))
    assert (quality_rules.training_run(short) == quality_rules.line_style(short).features).all()
    assert len(quality_rules.training_run(long)) == quality_rules.TRAINING_LINES
    assert len(quality_rules.training_run(None)) == len(quality_rules.line_style(None).features)
