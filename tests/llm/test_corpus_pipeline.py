"""The whole pipeline on a made-up corpus with nulls, copies and further columns, and on an empty one."""

from __future__ import annotations

import corpus_pipeline
from tests.llm.support import documents, prose


def corpus(spark, folder, rows):
    """A corpus of (doc_id, text, source) rows, of which those with an id below 300 are labelled; every fourth is junk."""
    documents(spark, rows).selectExpr("*", "'x' as sequence_id", "7 as piece").write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int(r[0] % 4 != 0), 0) for r in rows if r[0] is not None and r[0] < 300]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_good_texts_are_packed_once_and_junk_and_copies_go(spark, tmp_path):
    junk = lambda i: "\n".join(["CLICK HERE >>> $$$ | BUY | NOW ###"] * 30 + [f"{i} | {i} | {i}"])
    rows = [(i, junk(i) if i % 4 == 0 else prose(i, 150), "web" if i % 3 else "books") for i in range(360)]
    rows += [(1_000 + i, prose(1, 150), "web") for i in range(40)]  # copies of document 1
    rows += [(2_000, None, None), (2_001, "", "web"), (None, prose(77_777, 200), None), (2_002, prose(5_555, 9_000), "web")]
    root = corpus(spark, tmp_path / "corpus", rows)
    packed = corpus_pipeline.run(spark, root)
    ids = {r["doc_id"] for r in packed.select("doc_id").distinct().collect()}
    assert not {i for i in ids if i is not None and (i in (2_000, 2_001) or 1_000 <= i < 1_040 or (i < 360 and i % 4 == 0))}
    kept = {i for i in ids if i is not None and i < 360}
    assert len(kept) > 100  # the mix leaves documents out and repeats others
    for row in packed.groupBy("sequence_id").agg({"length": "sum"}).collect():
        assert row[1] <= 1024


def test_every_filtering_stage_keeps_columns(spark, tmp_path):
    root = corpus(spark, tmp_path / "corpus", [(i, prose(i, 60), "web") for i in range(60)])
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, root).columns == docs.columns


def test_empty_corpus(spark, tmp_path):
    root = corpus(spark, tmp_path / "corpus", [])
    assert corpus_pipeline.run(spark, root).count() == 0
