"""As-of prices, tables kept current by merges, and stored sketches, against plain recomputation.

All names, prices and comments are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from staylens.operators import quality, summaries
from staylens.operators.asof import latest_known
from staylens.plans import refresh
from staylens.plans.warehouse import WAREHOUSE_TABLES, Warehouse
from staylens.sources.store import TableStore

from .support import rows_of


def test_latest_known_equals_a_lookup(spark):
    # One key has most rows; times tie, events come before the first point, and keys or times are missing.
    rnd = random.Random(1)
    time = lambda: dt.datetime(2020, 1, 1) + dt.timedelta(hours=rnd.randrange(0, 24 * 40) // 3 * 3)
    key = lambda: rnd.choice([1, 1, 1, 2, 3, 4])
    points = {(key(), time()): i for i in range(60)}
    events = [(i, key(), time()) for i in range(400)] + [(1000, 9, time()), (1001, None, time()), (1002, 1, None)]
    events += events[:5]
    expected = []
    for i, k, t in events:
        known = [(at, v) for (pk, at), v in points.items() if pk == k and t is not None and at <= t]
        at, v = max(known) if known else (None, None)
        expected.append((i, k, t, at, v))
    found = latest_known(
        spark.createDataFrame(events, "event int, k long, t timestamp_ntz").repartition(3),
        spark.createDataFrame([(k, at, v) for (k, at), v in points.items()], "k long, at timestamp_ntz, v int"),
        "k", "t", "at",
    )
    assert found.columns == ["event", "k", "t", "at", "v"]
    assert rows_of(found.collect()) == rows_of(expected)


def test_latest_known_splits_keys_by_day(spark):
    events = spark.createDataFrame([(1, dt.datetime(2020, 1, 1))], "k long, t timestamp_ntz")
    points = spark.createDataFrame([(1, dt.datetime(2020, 1, 1), 2)], "k long, at timestamp_ntz, v int")
    plan = latest_known(events, points, "k", "t", "at")._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line]
    assert len(windows) == 2 and "_day" in windows[0].rsplit("ROWS", 1)[-1].split("], [")[1]


@pytest.fixture(scope="module")
def rebuilt(spark, odd_dir, tmp_path_factory):
    wh = Warehouse(spark, odd_dir, location=str(tmp_path_factory.mktemp("rebuilt")))
    wh.rebuild()
    return wh


def batches(reviews, count):
    cut = F.pmod(F.xxhash64(F.date_trunc("hour", "scraped_at")), F.lit(count))
    return [reviews.where(cut == i) for i in range(count)]


def test_merged_tables_equal_a_rebuild_even_after_stops(spark, rebuilt, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "store"))
    first, *later = batches(rebuilt.raw("reviews"), 3)
    refresh.store_tables(store, lambda name: first if name == "reviews" else rebuilt.raw(name))
    before = store.read("gold_reviews_analytics")

    # The first merge is stopped between two tables; the next one finishes it.
    publish = TableStore.publish
    def stopped(self, df, name, *args, **kwargs):
        if name == "gold_full_moon_impact":
            raise KeyboardInterrupt
        return publish(self, df, name, *args, **kwargs)
    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(TableStore, "publish", stopped)
        refresh.merge_reviews(store, later[0])
    refresh.merge_reviews(store, later[1])
    for name in WAREHOUSE_TABLES:
        assert rows_of(store.read(name).collect()) == rows_of(rebuilt.store.read(name).collect()), name
    assert rows_of(quality.quality_report({t: store.read(t) for t in WAREHOUSE_TABLES[:5]}).collect()) == rows_of(
        quality.quality_report({t: rebuilt.store.read(t) for t in WAREHOUSE_TABLES[:5]}).collect()
    )

    after = store.read("gold_reviews_analytics")
    refresh.merge_reviews(store, later[0])
    assert rows_of(after.collect()) == rows_of(store.read("gold_reviews_analytics").collect())
    assert refresh.changed_listings(after, store.read("gold_reviews_analytics")).isEmpty()
    old = {r["listing_id"]: r["total_reviews"] for r in before.collect()}
    grown = {(r["listing_id"], old.get(r["listing_id"], 0), r["total_reviews"]) for r in after.collect() if r["total_reviews"] != old.get(r["listing_id"], 0)}
    assert {tuple(r)[:3] for r in refresh.changed_listings(before, after).collect()} == grown and grown


def test_a_merge_does_not_broadcast_a_large_listing_table(spark, rebuilt, tmp_path, monkeypatch):
    store = TableStore(spark, str(tmp_path / "store"))
    first, later = batches(rebuilt.raw("reviews"), 2)
    refresh.store_tables(store, lambda name: first if name == "reviews" else rebuilt.raw(name))
    sent, broadcast = set(), F.broadcast
    monkeypatch.setattr(F, "broadcast", lambda df: sent.update(df.columns) or broadcast(df))
    monkeypatch.setattr(refresh, "BATCH_BROADCAST_ROWS", 10)
    refresh.merge_reviews(store, later)
    assert sent and "listing_name" not in sent
    fact = "gold_reviews_enriched"
    assert rows_of(store.read(fact).collect()) == rows_of(rebuilt.store.read(fact).collect())


def test_sketches_count_periods_without_double_counting(spark):
    rnd = random.Random(2)
    rows = [
        (dt.date(2019 + rnd.randrange(3), rnd.randrange(1, 13), 5), rnd.choice(["Room", None]), rnd.randrange(6000), rnd.choice([None, *range(50)]))
        for _ in range(40_000)
    ] + [(dt.date(2030, 1, 1), "Empty", None, None)]
    fact = spark.createDataFrame(rows, "review_day date, room_type string, listing_id long, host_id long")
    sketches = summaries.monthly_sketches(fact)
    span = spark.createDataFrame([("spring", dt.date(2019, 12, 1), dt.date(2020, 4, 1))], "label string, first date, last date")
    for found, of in (
        (summaries.period_distinct_counts(sketches), lambda d: d.year),
        (summaries.period_distinct_counts(sketches, span), lambda d: "spring" if dt.date(2019, 12, 1) <= d < dt.date(2020, 5, 1) else None),
    ):
        exact = defaultdict(lambda: [0, set(), set()])
        for d, room, listing, host in rows:
            group = exact[of(d), room]
            group[0] += 1
            group[1].add(listing)
            group[2].add(host)
        got = {(r[0], r["room_type"]): (r["n_reviews"], r["n_listings"], r["n_hosts"]) for r in found.collect()}
        assert set(got) == {k for k in exact if k[0] is not None}
        for k, (n, listings, hosts) in got.items():
            assert n == exact[k][0]
            for estimate, ids in ((listings, exact[k][1]), (hosts, exact[k][2])):
                true = len(ids - {None})
                assert abs(estimate - true) <= max(1 if true else 0, 0.05 * true)
