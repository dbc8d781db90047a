"""Bursts, alerts, waits, turning points and shared guests against plain recomputation.

All reviews are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import math
import random
from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from staylens.operators import episodes, guests
from staylens.plans import jobs
from staylens.plans.warehouse import WAREHOUSE_TABLES, Warehouse
from staylens.sources.raw import RAW_SCHEMAS
from staylens.streaming import reviews as streams

from .support import rows_of
from .test_histories import reviews

START = dt.date(2019, 1, 1)
after = lambda days: START + dt.timedelta(days=days)
MOODS = ["positive", "negative", "neutral", None]


def made_up_reviews(seed=6, count=700):
    rnd = random.Random(seed)
    return [(rnd.choice([1, 1, 1, 2, 3, 4, 5]), int(rnd.triangular(0, 1400, 200)), rnd.choice(MOODS)) for _ in range(count)]


def expected_bursts(rows):
    out = []
    for listing in {r[0] for r in rows}:
        own = sorted((day, mood == "positive") for k, day, mood in rows if k == listing)
        runs = [[own[0]]]
        for a, b in itertools.pairwise(own):
            if b[0] - a[0] > 7:
                runs.append([])
            runs[-1].append(b)
        out += [(listing, after(r[0][0]), after(r[-1][0]), len(r), sum(p for _, p in r)) for r in runs]
    return out


def expected_alerts(rows):
    last, out = max(r[1] for r in rows), []
    for listing in {r[0] for r in rows}:
        is_open = False
        for day in range(last):
            year = [mood == "positive" for k, d, mood in rows if k == listing and day - 365 < d <= day]
            if is_open:
                is_open = bool(year) and 2 * sum(year) < len(year)
            elif len(year) >= 10 and 100 * sum(year) < 40 * len(year):
                is_open = True
                out.append((listing, after(day), len(year), sum(year)))
    return out


def test_bursts_and_alerts(spark):
    rows = made_up_reviews()
    table = spark.createDataFrame([(k, after(d), m) for k, d, m in rows], "listing_id long, review_day date, sentiment string")
    days = table.groupBy("listing_id", "review_day").agg(
        F.count("*").alias("total_reviews"), F.count_if(F.col("sentiment") == "positive").alias("positive_reviews")
    )
    assert rows_of(episodes.review_bursts(days).collect()) == rows_of(expected_bursts(rows))
    alerts = episodes.decline_alerts(
        table.select("listing_id", F.coalesce(F.col("sentiment") == "positive", F.lit(False)).alias("is_positive"), F.col("review_day").alias("collected"))
    )
    assert rows_of(alerts.collect()) == rows_of(expected_alerts(rows)) != []


def test_streams_agree_with_batch_over_several_runs(spark, tmp_path):
    # Reviews arrive in order of collection, some days or years late, some twice; each file is a run of its own.
    rnd = random.Random(3)
    rows = sorted(((k, d, m, d + rnd.choice([0, 1, 2, 400])) for k, d, m in made_up_reviews(9)), key=lambda r: r[3])
    raw = [(k, after(d).isoformat(), "Ann", f"comment {i}", m, dt.datetime.combine(after(c), dt.time(23), dt.UTC)) for i, (k, d, m, c) in enumerate(rows)]
    copies = [(*r[:5], r[5] + dt.timedelta(days=3)) for r in raw[::9]]
    raw = sorted(raw + copies, key=lambda r: r[5])
    bursts, alerts = (streams.StreamLocation(str(tmp_path), n) for n in ("bursts", "alerts"))
    for i in range(3):
        part = raw[i * len(raw) // 3 : (i + 1) * len(raw) // 3]
        spark.createDataFrame(part, RAW_SCHEMAS["reviews"]).coalesce(1).write.mode("append").parquet(str(tmp_path / "landed"))
        for make, where in ((streams.listing_days_stream, bursts), (streams.first_collected_stream, alerts)):
            streams.start_changelog(spark, make(streams.review_stream(spark, str(tmp_path / "landed"), 1)), where).awaitTermination()
    found = episodes.review_bursts(streams.read_changelog(spark, bursts, ("listing_id", "review_day")))
    assert rows_of(found.collect()) == rows_of(expected_bursts([r[:3] for r in rows]))
    found = episodes.decline_alerts(streams.read_changelog(spark, alerts, ("review",)))
    assert rows_of(found.collect()) == rows_of(expected_alerts([(k, c, m) for k, _, m, c in rows]))


def test_waits_for_the_next_review(spark):
    rows = [(k, d // 9, m) for k, d, m in made_up_reviews(2, 300)]
    last, waits = max(r[1] for r in rows), defaultdict(list)
    for k, d, m in rows:
        later = [x for j, x, _ in rows if j == k and x > d]
        waits[m].append((min(later) - d, True) if later else (last - d, False))
    expected = []
    for mood in MOODS[:3]:
        still = 100.0
        for days in sorted({n for n, over in waits[mood] if over}):
            at_risk = sum(n >= days for n, _ in waits[mood])
            ended = waits[mood].count((days, True))
            still *= 1 - ended / at_risk
            expected.append((mood, days, at_risk, ended, still))
    found = episodes.next_review_wait(reviews(spark, [(k, after(d).isoformat(), m) for k, d, m in rows]))
    assert rows_of(found.collect()) == rows_of(expected)


def every_split(total, positive):
    n, best = len(total), None
    for count in range(n):
        for cuts in itertools.combinations(range(1, n), count):
            edges = [0, *cuts, n]
            cost = count * math.log(sum(total)) / 2
            for a, b in itertools.pairwise(edges):
                t, p = sum(total[a:b]), sum(positive[a:b])
                cost += p * (t - p) / t
            if best is None or cost < best[0] - 1e-9:
                best = (cost, edges[:-1])
    return best[1]


def test_spells_equal_trying_every_split(spark):
    rnd = random.Random(11)
    several = 0
    for _ in range(150):
        total = [rnd.choice([1, 2, 9, 20]) for _ in range(rnd.randrange(1, 9))]
        positive = [round(n * rnd.choice([0, 0.5, 1])) for n in total]
        found = episodes.best_spells(np.array(total), np.array(positive))
        assert found == every_split(total, positive)
        several += len(found) > 1
    assert several > 20
    rows = [(1, "2020-01-03", "positive")] * 9 + [(1, "2020-03-04", "negative")] * 8 + [(1, "2020-04-04", "positive")] + [(2, "2020-03-04", None)]
    found = episodes.rating_turning_points(reviews(spark, rows)).collect()
    assert [tuple(r) for r in found] == [(1, dt.date(2020, 3, 1), 9, 9, 100.0, 100 / 9)]


def test_listings_that_share_guests(spark, monkeypatch):
    monkeypatch.setattr(guests, "LISTINGS_PER_TASK", 10)  # so that the busiest account is split
    rnd = random.Random(7)
    visits = [(rnd.choice([1, 2, 3, *range(4, 40)]), rnd.randrange(30)) for _ in range(200)] + [(1, i) for i in range(30)]
    raw = [(g, k, "2020-01-01", "Ann", "positive") for g, k in visits] + [(5, None, "2020-01-01", "Ann", "positive")]
    of = defaultdict(set)
    for g, k in visits:
        of[k].add(g)
    accounts = len({g for g, _ in visits})
    expected = [
        (a, b, n, len(of[a]), 100 * n / len(of[a]), n * accounts / (len(of[a]) * len(of[b])))
        for a in of for b in of if a != b and (n := len(of[a] & of[b])) >= 2
    ]
    found = guests.also_reviewed_listings(spark.createDataFrame(raw, RAW_SCHEMAS["guest_reviews"]))
    assert rows_of(found.collect()) == rows_of(expected) != []


def test_very_active_guests_add_to_pairs_without_making_them(spark, monkeypatch):
    monkeypatch.setattr(guests, "LISTINGS_PER_TASK", 10)
    of = {1: range(30), 2: range(20, 40), 3: range(25, 45), 4: (0, 1, 44), 5: (0, 1, 26, 27), 6: (100, 101)}
    visits = [(account, k) for account, listings in of.items() for k in listings]
    raw = [(account, k, "2020-01-01", "Ann", "positive") for account, k in visits]
    expected = [
        (a, b, n) for a in range(102) for b in range(102)
        if a != b and (n := sum(a in listings and b in listings for listings in of.values())) >= 2
    ]
    found = guests.also_reviewed_listings(spark.createDataFrame(raw, RAW_SCHEMAS["guest_reviews"]))
    assert rows_of(found.select("listing_id", "other_listing_id", "common_guests").collect()) == rows_of(expected)
    # The 435 pairs of a single very active account would only be dropped again.
    lone = spark.createDataFrame([v for v in visits if v[0] in (1, 4)], "reviewer_id long, listing_id long")
    assert guests._shared_pairs(lone).count() == 3


def test_adjusted_scores_equal_a_direct_solution(spark):
    rnd = random.Random(12)
    visits = [(rnd.choice([1, 1, *range(2, 30)]), rnd.randrange(12), rnd.random() < 0.6, i) for i in range(300)]
    raw = [(g, k, f"2020-01-01 00:{i // 60:02}:{i % 60:02}", "Ann", "positive" if y else None) for g, k, y, i in visits]
    listings, accounts = sorted({v[1] for v in visits}), sorted({v[0] for v in visits})
    design = np.array([[k == x for x in listings] + [g == x for x in accounts] for g, k, _, _ in visits], float)
    y = np.array([v[2] for v in visits], float)
    effects = np.linalg.solve(design.T @ design + 5 * np.eye(design.shape[1]), design.T @ (y - y.mean()))
    expected = {k: 100 * (y.mean() + e) for k, e in zip(listings, effects, strict=False)}
    table = spark.createDataFrame(raw + raw[:20], RAW_SCHEMAS["guest_reviews"])
    found = {r["listing_id"]: r for r in guests.adjusted_listing_scores(table).collect()}
    assert set(found) == set(expected)
    for k, r in found.items():
        own = [v[2] for v in visits if v[1] == k]
        assert abs(r["adjusted_rate_pct"] - expected[k]) < 1e-3
        assert (r["total_reviews"], round(r["positive_rate_pct"], 6)) == (len(own), round(100 * sum(own) / len(own), 6))
    assert guests.adjusted_listing_scores(table.limit(0)).collect() == []


def test_every_model_answers_sql(spark, odd_dir):
    counts = Counter({r["model"]: r["row_count"] for r in jobs.model_views(spark, odd_dir).collect()})
    assert len(counts) == 14 and set(WAREHOUSE_TABLES) < set(counts)
    assert counts == {name: spark.sql(f"SELECT count(*) FROM {name}").first()[0] for name in counts}
    assert spark.table("src_reviews").columns == Warehouse(spark, odd_dir).raw("reviews").columns
