"""Periods that hold a day, and central accounts, against plain recomputation.

All reviews, periods and accounts are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

import numpy as np
import pytest

from staylens.operators import guests, ranges
from staylens.sources.raw import RAW_SCHEMAS

from .support import rows_of
from .test_histories import reviews

START = dt.date(1969, 12, 1)  # so that some days lie before 1970
after = lambda days: None if days is None else START + dt.timedelta(days=days)


@pytest.mark.parametrize(("bucket_days", "broadcast_rows", "rows_per_salt"), [(7, 1000, 1000), (1, 0, 30), (100, 0, 30)])
def test_days_meet_every_period_once(spark, bucket_days, broadcast_rows, rows_per_salt):
    rnd = random.Random(3)
    days = [(i, rnd.choice([20, 20, rnd.randrange(90), None])) for i in range(300)]
    periods = [(i, s, s + rnd.choice([-1, 0, 3, 40])) for i in range(25) for s in [rnd.randrange(-5, 95)]] + [(90, None, 5), (91, 5, None)]
    events = spark.createDataFrame([(i, after(d)) for i, d in days], "id long, day date")
    spans = spark.createDataFrame([(i, after(a), after(b)) for i, a, b in periods], "period long, start date, end date")
    found = ranges.within_periods(events, spans, "day", "start", "end", bucket_days, broadcast_rows, rows_per_salt)
    expected = [
        (i, after(d), p, after(a), after(b)) for i, d in days for p, a, b in periods if None not in (d, a, b) and a <= d <= b
    ]
    assert rows_of(found.collect()) == rows_of(expected) != []
    assert "NestedLoop" not in found._jdf.queryExecution().executedPlan().toString()
    assert ranges.within_periods(events, spans.limit(0), "day", "start", "end").count() == 0


def test_reviews_near_two_full_moons_have_two_rows(spark):
    table = reviews(spark, [(1, "2020-01-10", "positive"), (1, "2020-01-14", None), (2, "2020-02-20", "negative"), (2, "2020-01-09", "neutral")])
    moons = spark.createDataFrame([(dt.date(2020, 1, d),) for d in (10, 10, 16)] + [(None,)], "full_moon_date date")
    near = ranges.reviews_near_full_moon(table, moons, days=4).select("review_id", "full_moon_date", "days_after").collect()
    assert sorted((int(r[0]), r[1].day, r[2]) for r in near) == [(0, 10, 0), (1, 10, 4), (1, 16, -2), (3, 10, -1)]


def test_influence_equals_a_direct_solution(spark):
    rnd = random.Random(5)
    host_of = {k: rnd.choice([1, 1, 2, 3, 4]) for k in range(12)} | {12: 9, 13: None}  # host 9 has no reviews
    visits = [(rnd.choice([1, 1, *range(2, 25)]), rnd.choice([*range(12), 13]), i) for i in range(200)]
    visits += [(80, 13, 200), (81, 999, 201)]  # guests of unknown hosts only
    raw = [(g, k, f"2020-01-01 00:{i // 60:02}:{i % 60:02}", "Ann", "positive") for g, k, i in visits]
    links = Counter((("guest", g), ("host", h)) for g, k, _ in visits if (h := host_of.get(k)) is not None)
    nodes = sorted({("guest", g) for g, _, _ in visits} | {("host", h) for h in host_of.values() if h is not None})
    walk = np.zeros((len(nodes), len(nodes)))
    for (a, b), n in links.items():
        i, j = nodes.index(a), nodes.index(b)
        walk[i, j] = walk[j, i] = n
    total = walk.sum(axis=0)
    step = np.where(total > 0, walk / np.maximum(total, 1), 1 / len(nodes))  # from an account without links to any
    rank = np.linalg.solve(np.eye(len(nodes)) - 0.85 * step, np.full(len(nodes), 0.15 / len(nodes)))
    table = spark.createDataFrame(raw + raw[:9], RAW_SCHEMAS["guest_reviews"])
    listings = spark.createDataFrame(list(host_of.items()), "listing_id long, host_id long")
    found = {(r["kind"], r["account_id"]): r for r in guests.account_influence(table, listings).collect()}
    assert sorted(found) == nodes
    for node, r, n in zip(nodes, rank, total, strict=True):
        assert found[node]["total_reviews"] == n
        assert abs(found[node]["influence"] - r * len(nodes)) < 1e-3
    idle = guests.account_influence(table.limit(0), listings).collect()
    assert sorted(tuple(r) for r in idle) == [("host", h, 0, 1.0) for h in (1, 2, 3, 4, 9)]
    assert guests.account_influence(table.limit(0), listings.limit(0)).collect() == []
