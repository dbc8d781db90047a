"""Source targets against a direct computation; taken words near their targets."""

from __future__ import annotations

import pytest

from staylens.llm import mixing
from tests.llm.support import documents, prose


def plain_targets(sizes, weights=(5, 2, 1), share=1.5):
    """Raise one level for all sources until nothing is left to give, by bisection."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    low, high = 0.0, 1e12
    for _ in range(200):
        level = (low + high) / 2
        given = sum(min(2 * sizes[s], level * weight[s]) for s in names)
        low, high = (level, high) if given < share * sum(sizes.values()) else (low, level)
    return {s: min(2 * sizes[s], low * weight[s]) for s in names}


def test_targets_and_taken_words(spark):
    rows = []
    for k, source in enumerate(["b", "a", None, "", "é", "z", "hot"]):
        rows += [(1000 * k + i, prose(i, 5 + (i * 37) % 90), source) for i in range(400 if source == "hot" else 60)]
    rows += [(90_001, None, "empty"), (90_002, " \n", "empty")]
    table = documents(spark, rows).selectExpr("*", "1 as size", "2 as __target")
    source = {r[0]: r[2] for r in rows}
    got = mixing.mix_copies(table).collect()
    assert len(got) == len(rows)
    sizes, taken, target, largest = {}, {}, {}, {}
    for r in got:
        s = source[r["doc_id"]]
        sizes[s] = sizes.get(s, 0) + r["size"]
        taken[s] = taken.get(s, 0) + r["taken"]
        largest[s] = max(largest.get(s, 0), r["size"])
        target[s] = r["target"]
        assert r["taken"] in (0, r["size"], 2 * r["size"])
    assert target == pytest.approx(plain_targets(sizes), abs=1e-6)
    for s in sizes:
        assert abs(taken[s] - target[s]) <= largest[s] / 2 + 1e-6
    again = {r["doc_id"]: r["taken"] for r in mixing.mix_copies(table.repartition(7)).collect()}
    assert again == {r["doc_id"]: r["taken"] for r in got}


def test_mixed_corpus_repeats_whole_rows(spark):
    table = documents(spark, [(i, prose(i, 20), "ab"[i % 2]) for i in range(60)] + [(99, None, None)]).selectExpr(
        "*", "7 as __copies", "8 as target"
    )
    copies = {r["doc_id"]: r["copies"] for r in mixing.mix_copies(table).collect()}
    mixed = mixing.mix_sources(table)
    assert mixed.columns == table.columns
    counts = {r["doc_id"]: r["count"] for r in mixed.groupBy("doc_id").count().collect()}
    assert counts == {k: n for k, n in copies.items() if n}


def test_empty_table_and_single_blank_source(spark):
    table = documents(spark, [(1, None), (2, "")])
    assert [r["taken"] for r in mixing.mix_copies(table).collect()] == [0, 0]
    assert mixing.mix_copies(table.limit(0)).count() == 0
    assert mixing.mix_sources(table.limit(0)).count() == 0
