"""Repeated lines against a plain count of every line."""

from __future__ import annotations

import random
from collections import defaultdict

from staylens.llm.repeated_lines import LineRuns, drop_repeated_lines, line_key

SCHEMA = "doc_id long, text string, top long, n_lines string"
LOWER = {i: i + 32 for i in range(65, 91)}


def brute_force(rows):
    """(doc_id, text, lines, dropped lines) of every row."""
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(LOWER)
    order = lambda doc_id: -1 if doc_id is None else doc_id
    holders = defaultdict(list)
    for doc_id, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            if len(k) >= 20:
                holders[k].append(order(doc_id))
    out = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        gone = [len(h := holders.get(key(line), [])) >= 3 and order(doc_id) != max(h) for line in lines]
        out.append((doc_id, "\n".join(x for x, g in zip(lines, gone, strict=True) if not g), len(lines), sum(gone)))
    return sorted(out, key=repr)


def made_up_rows(seed=3, count=80):
    """Invented documents that share lines, some only after trimming, with short lines, nulls and repeated rows."""
    rnd = random.Random(seed)
    stock = [f"Made up line {i} about {w}" for i, w in enumerate(["Åland isles", "café", "wool", "日本の長い行のための文章です、二十", "mills"] * 4)]
    stock += ["short line", "", "exactly twenty chars", "nineteen characters"]
    pad = ["", " ", "\t", "\r", "\x0b ", " "]
    rows = [(None, stock[0] + "\n" + stock[1]), (0, None), (1, ""), (2, "\n\n"), (3, stock[3])]
    for i in range(4, count):
        lines = [rnd.choice(pad) + rnd.choice([str.upper, str])(rnd.choice(stock)) + rnd.choice(pad) for _ in range(rnd.randrange(0, 6))]
        rows.append((i, "\n".join(lines + [f"the only line of its kind, number {i}"] * (i % 3))))
    return rows + rows[-3:]


def test_equals_counting_every_line(spark):
    rows = made_up_rows()
    df = spark.createDataFrame([(*r, 7, "old") for r in rows], SCHEMA).repartition(3)
    found = drop_repeated_lines(df)
    assert found.columns == ["doc_id", "text", "top", "n_lines", "n_dropped"]
    got = [(r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in found.collect()]
    assert sorted(got, key=repr) == brute_force(rows)


def test_empty_table(spark):
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_runs_merge_in_levels_and_take_a_batch_once(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path / "runs"), fan_in=2)
    key = line_key(b"an invented line held by every batch")
    for batch in range(5):
        lines = spark.createDataFrame([(key, batch), (line_key(b"a line of batch number %d" % batch), batch)], "key binary, doc_id long")
        runs.add(batch, lines)
        runs.add(batch, lines)
    assert [(a, b) for a, b, _ in runs.runs()] == [(0, 3), (4, 4)]
    assert [(bytes(r["key"]), r["top"]) for r in runs.repeated().collect()] == [(key, 4)]


def test_settled_lines_are_not_stored_again_and_runs_are_not_shuffled(spark, tmp_path):
    runs = LineRuns(spark, str(tmp_path / "runs"), fan_in=9)
    key = line_key(b"an invented line of many documents")
    runs.add(0, spark.createDataFrame([(key, i) for i in (7, 8, 9)], "key binary, doc_id long"))
    runs.add(1, spark.createDataFrame([(key, i) for i in (1, 2)], "key binary, doc_id long"))
    assert runs.read(runs.runs()[1][2]).count() == 0
    joined = runs.read(runs.runs()[0][2]).hint("merge").join(runs.read(runs.runs()[1][2]), "key", "left_anti")
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
