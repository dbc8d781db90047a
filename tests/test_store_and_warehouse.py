"""Stored tables: atomic replace, idempotent append, rebuilds, merges and readers."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from staylens.operators import  sentiment_model
from staylens.plans import jobs
from staylens.plans.dashboard import FILTERED_REPORTS, OPTION_REPORTS
from staylens.plans.warehouse import Warehouse
from staylens.sources.store import TableNotBuiltError, TableStore

from .support import rows_of


def test_missing_table_error_names_it(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    with pytest.raises(TableNotBuiltError, match="gold_full_moon_impact.*build it first"):
        store.read("gold_full_moon_impact")


def test_publish_replaces_and_keyed_append_is_idempotent(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.publish(spark.range(5), "t")
    store.publish(spark.range(3), "t")
    assert store.read("t").count() == 3
    assert store.append(spark.range(10, 12), "t", key="batch1")
    assert not store.append(spark.range(10, 12), "t", key="batch1")
    assert sorted(r.id for r in store.read("t").collect()) == [0, 1, 2, 10, 11]


def test_stored_keys_take_little_room(spark, tmp_path):
    keys = spark.range(20_000).select(F.sha2(F.col("id").cast("string"), 256).alias("review_id"))
    store = TableStore(spark, str(tmp_path / "store"))
    store.publish(keys, "published")
    store.append(keys, "appended")
    size = lambda name: sum(f.stat().st_size for f in (tmp_path / "store" / name).rglob("*.parquet"))
    for name in ("published", "appended"):
        assert store.read(name).count() == 20_000
        # A key holds 32 bytes of information in 64 characters.
        assert size(name) < 20_000 * 48


def test_unfinished_write_stays_invisible(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    store.publish(spark.range(2), "t")
    # A snapshot folder without a committed segment, as a crashed write leaves it.
    (tmp_path / "store" / "t" / "snap-9999999999999-crashed" / "seg-0000000000000-base").mkdir(parents=True)
    assert store.read("t").count() == 2


def test_open_gold_table_reads_the_stored_rows(spark, odd_dir):
    got = jobs.stored_full_moon_impact(spark, odd_dir)
    assert rows_of(got.collect()) == rows_of(jobs.full_moon_impact(spark, odd_dir).collect())


def test_dashboard_refresh_returns_every_report(spark, odd_dir):
    out = jobs.dashboard_refresh(spark, odd_dir)
    names = {r.report for r in out.select("report").distinct().collect()}
    assert names == {n for n, _ in OPTION_REPORTS + FILTERED_REPORTS}
    kpis = [json.loads(r.payload) for r in out.where(F.col("report") == "kpis").collect()]
    assert len(kpis) == 1
    assert kpis[0] == jobs.kpis(spark, odd_dir).first().asDict()


def test_sentiment_classifier_beats_the_majority_label(spark, data_root, tmp_path):
    import os

    root = os.path.join(data_root, "sf0.01")
    reviews = Warehouse(spark, root).table("stg_reviews")
    predictions = sentiment_model.held_out_predictions(reviews, str(tmp_path / "model"))
    held = sentiment_model.labelled_reviews(reviews).where(sentiment_model.is_held_out(F.col("review_id")))
    assert rows_of(predictions.select("review_id").collect()) == rows_of(held.select("review_id").collect())
    row = sentiment_model.accuracy(predictions).first()
    assert row.accuracy >= row.majority_share + 0.10
    assert os.path.isdir(tmp_path / "model")


def test_impute_sentiment_covers_missing_and_invalid_labels(spark, odd_dir, tmp_path):
    reviews = Warehouse(spark, odd_dir).table("stg_reviews")
    out = sentiment_model.impute_sentiment(reviews, str(tmp_path / "model"))
    wanted = reviews.where(F.col("sentiment").isNull() | ~F.col("sentiment").isin(*sentiment_model.LABELS))
    assert out.count() == wanted.count()
    for r in out.collect():
        assert r.sentiment is None or r.sentiment not in sentiment_model.LABELS
        assert r.predicted is None or r.predicted in sentiment_model.LABELS
