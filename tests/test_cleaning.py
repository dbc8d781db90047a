"""Cleaning and joins on small raw rows built here; all names and texts are made up."""

from __future__ import annotations

import contextlib
import datetime as dt
import io

from pyspark.sql import functions as F

from staylens.operators import enrichment, joins
from staylens.sources.raw import RAW_SCHEMAS

UTC = dt.timezone.utc


def raw_reviews(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMAS["reviews"])


def test_broadcast_only_under_both_the_row_and_the_byte_bound(spark):
    side = spark.createDataFrame([(i, "x" * 100) for i in range(10)], "k long, name string")
    assert joins.fits_broadcast(side, max_rows=10)
    # Eleven rows are one too many.
    assert not joins.fits_broadcast(side, max_rows=9)
    # Ten rows of eight bytes plus one hundred: 1080 bytes.
    assert joins.fits_broadcast(side, max_rows=10, max_bytes=1080)
    assert not joins.fits_broadcast(side, max_rows=10, max_bytes=1079)
    # Nulls count zero bytes; an empty side is always small.
    with_nulls = spark.createDataFrame([(1, None)], "k long, name string")
    assert joins.fits_broadcast(with_nulls, max_rows=1, max_bytes=8)
    assert joins.fits_broadcast(side.limit(0), max_rows=0, max_bytes=0)


def test_sized_join_broadcasts_a_small_side(spark):
    left = spark.range(100).withColumnRenamed("id", "k")
    right = spark.createDataFrame([(1, "one")], "rk long, name string")
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        joins.sized_join(left, right, "k", "rk").explain(mode="extended")
    assert "strategy=broadcast" in buf.getvalue()


def test_salted_join_equals_plain_left_join(spark):
    # Key 1 is hot (most left rows), key 2 repeats on the right, key 3 has no
    # right row, and a NULL key never matches.
    left_rows = [(1, f"r{i}") for i in range(40)] + [(1, "r0"), (2, "a"), (3, "b"), (None, "c")]
    left = spark.createDataFrame(left_rows, "k long, v string")
    right = spark.createDataFrame([(1, "one"), (2, "two"), (2, "deux"), (4, "four")], "rk long, name string")
    hot = joins.hot_keys(left, "k", rows_per_salt=6)
    assert [tuple(r) for r in hot.collect()] == [(1, 7)]
    salted = joins.salted_join(left, right, "k", "rk", hot)
    plain = left.join(right, left["k"] == right["rk"], "left")
    assert salted.columns == plain.columns
    assert sorted(salted.collect(), key=str) == sorted(plain.collect(), key=str)
    anti = joins.salted_join(left, right, "k", "rk", hot, how="left_anti")
    plain_anti = left.join(right, left["k"] == right["rk"], "left_anti")
    assert sorted(anti.collect(), key=str) == sorted(plain_anti.collect(), key=str)


def test_larger_keys_get_more_salts(spark):
    df = spark.createDataFrame([(k,) for k in [1] * 50 + [2] * 30 + list(range(3, 23))], "k long")
    assert sorted(tuple(r) for r in joins.hot_keys(df, "k", rows_per_salt=10).collect()) == [(1, 5), (2, 3)]
    assert joins.hot_keys(df, "k", rows_per_salt=50).count() == 0


def test_fact_by_salted_shuffle_equals_fact_by_broadcast(spark, small_dir):
    from staylens.plans.warehouse import Warehouse

    wh = Warehouse(spark, small_dir)
    flagged, listings, hosts = (wh.table(t) for t in ("stg_reviews_full_moon", "stg_listings", "stg_hosts"))
    by_broadcast = enrichment.enrich_reviews(flagged, listings, hosts)
    by_shuffle = enrichment.enrich_reviews(flagged, listings, hosts, broadcast_rows=0, rows_per_salt=2)
    assert by_shuffle.columns == by_broadcast.columns
    assert by_shuffle.exceptAll(by_broadcast).count() == 0
    assert by_broadcast.exceptAll(by_shuffle).count() == 0


def test_orphan_check_by_salted_shuffle_equals_broadcast(spark, small_dir):
    from staylens.operators import quality
    from staylens.plans.warehouse import Warehouse

    wh = Warehouse(spark, small_dir)
    reviews, listings = wh.table("stg_reviews"), wh.table("stg_listings")
    # An orphan listing id made up for the test, holding many reviews.
    extra = reviews.limit(50).withColumn("listing_id", F.lit(-1).cast("long"))
    child = reviews.unionByName(extra)
    by_broadcast = quality.check_relationship(child, "listing_id", listings, "listing_id")
    by_shuffle = quality.check_relationship(child, "listing_id", listings, "listing_id", broadcast_rows=0, rows_per_salt=2)
    assert by_broadcast.where(F.col("listing_id") == -1).count() == 50
    assert by_shuffle.exceptAll(by_broadcast).count() == 0
    assert by_broadcast.exceptAll(by_shuffle).count() == 0
