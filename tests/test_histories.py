"""Prices, reviewers, listings and moon cycles over time, against hand-worked rows.

All names, prices and comments are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import pytest

from staylens.operators import histories
from staylens.operators.enrichment import enrich_reviews, flag_calendar_days
from staylens.sources.raw import RAW_SCHEMAS

REVIEW = (
    "review_id string, listing_id bigint, review_date timestamp_ntz, review_day date, "
    "reviewer_name string, comments string, sentiment string"
)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def reviews(spark, rows):
    """Silver reviews from (listing_id, day, sentiment, comments) rows."""
    full = [
        (str(i), r[0], dt.datetime.fromisoformat(r[1]), day(r[1]), "Ann", r[3] if len(r) > 3 else None, r[2])
        for i, r in enumerate(rows)
    ]
    return spark.createDataFrame(full, REVIEW)


def test_price_history_follows_prices_within_and_across_days(spark):
    rows = [
        (1, "$100.00", "2020-01-01T08:00:00Z"),
        (1, "$100.00", "2020-01-01T08:00:00Z"),
        (1, "$90.00", "2020-01-01T08:00:00Z"),
        (1, "$1,200.00", "2020-01-01 09:00:00"),
        (1, "$1,200.00", "2020-01-02T09:00:00Z"),
        (1, None, "2020-01-03T09:00:00Z"),
        (1, "$100.00", "2020-02-03T09:00:00Z"),
        (1, "$7.00", None),
        (2, "$50.00", "2020-01-01T08:00:00Z"),
        (2, "$50.00", "2021-01-01T08:00:00Z"),
    ]
    prices = histories.snapshot_prices(spark.createDataFrame(rows, RAW_SCHEMAS["listing_snapshots"]))
    got = sorted(tuple(r) for r in histories.listing_price_history(prices).collect())
    assert got == [
        (1, dt.datetime(2020, 1, 1, 9), Decimal("100.00"), Decimal("1200.00")),
        (1, dt.datetime(2020, 2, 3, 9), Decimal("1200.00"), Decimal("100.00")),
    ]


def test_reviewer_activity_counts_equal_reviews_once(spark):
    rows = [
        (7, 1, "2020-01-05", " Ann ", "Positive"),
        (7, 1, "2020-01-05T00:00:00Z", "Ann", " positive"),
        (7, 1, "2020-01-05", "Ann", "negative"),
        (7, 2, "2021-03-01", "Zoe", "mixed"),
        (7, None, "2019-01-01", "Ann", "positive"),
        (7, 2, None, "Ann", "positive"),
        (8, 2, "2021-03-01", " ", None),
    ]
    out = histories.reviewer_activity(spark.createDataFrame(rows, RAW_SCHEMAS["guest_reviews"]))
    assert sorted(tuple(r) for r in out.collect()) == [
        (7, "Zoe", 3, 1, 1, 0, day("2020-01-05"), day("2021-03-01")),
        (8, None, 1, 0, 0, 0, day("2021-03-01"), day("2021-03-01")),
    ]


def test_quality_change_compares_the_last_two_years(spark):
    rows = [
        (1, "2023-12-31", "positive"),
        (1, "2023-01-01", None),  # the 365th day, counted back from the last
        (1, "2022-12-31", "positive"),
        (1, "2022-01-01", "positive"),  # the 730th day
        (1, "2021-12-31", "negative"),
        (2, "2023-06-01", "positive"),
        (3, "2022-06-01", "positive"),
    ]
    out = histories.listing_quality_change(reviews(spark, rows)).collect()
    assert [tuple(r) for r in out] == [(1, 2, 2, 50.0, 100.0, -50.0)]
    assert histories.listing_quality_change(reviews(spark, [])).count() == 0


def test_lunar_profile_takes_the_latest_full_moon(spark):
    moons = [("2020-01-10",), ("2020-01-10",), ("2020-02-09",)]
    calendar = spark.createDataFrame([(day(m),) for (m,) in moons], "full_moon_date date")
    rows = [
        (1, "2020-01-09", "positive"),
        (1, "2020-01-10", "positive"),
        (1, "2020-02-09", None),
        (2, "2020-02-09", "negative"),
        (1, "2020-02-08", "positive"),
        (1, "2020-03-30", "neutral"),
    ]
    got = sorted(tuple(r) for r in histories.lunar_cycle_profile(reviews(spark, rows), calendar).collect())
    assert got == [(0, 3, 1, 33.33), (29, 1, 1, 100.0), (50, 1, 0, 0.0)]


def test_effect_within_listings_ignores_groups_of_one_kind(spark):
    calendar = spark.createDataFrame([(day("2020-01-10"),)], "full_moon_date date")
    rows = [
        (1, "2020-01-10", "positive"),
        (1, "2020-01-10", "positive"),
        (1, "2020-01-11", "positive"),
        (1, "2020-01-12", None),
        (2, "2020-01-10", "negative"),
        (2, "2020-01-20", "positive"),
        (3, "2020-01-10", "positive"),
        (1, "2020-02-10", "negative"),
    ]
    flagged = flag_calendar_days(reviews(spark, rows), calendar)
    got = histories.full_moon_effect_within_listings(flagged).first()
    assert tuple(got)[:3] == (2, 3, 3)
    # Listing 1: n1=2 p1=2 n0=2 p0=1; listing 2: n1=1 p1=0 n0=1 p0=1.
    assert got.diff_pct == pytest.approx(100 * (1.0 * 0.5 + 0.5 * -1.0) / 1.5)
    assert got.z == pytest.approx((2 - 1.5 + 0 - 0.5) / math.sqrt(2 * 2 * 3 * 1 / (16 * 3) + 1 / 4))
    none = histories.full_moon_effect_within_listings(flagged.where("listing_id = 3")).first()
    assert tuple(none) == (0, 0, 0, None, None)


def test_words_are_runs_of_letters_counted_once_a_review(spark):
    rows = [
        (1, "2020-01-01", "positive", "Check-in, CHECK-IN! Été 2nd"),
        (1, "2020-01-02", "negative", "check<br/>ete"),
        (1, "2020-01-03", "mixed", "check"),
        (1, "2020-01-04", "positive", None),
        (1, "2020-01-05", "positive", "12 !"),
    ]
    got = {r.word: tuple(r)[1:] for r in histories.sentiment_words(reviews(spark, rows)).collect()}
    assert got == {
        "check": (3, 1, 1, 0, 33.33, 33.33),
        "in": (1, 1, 0, 0, 100.0, 0.0),
        "été": (1, 1, 0, 0, 100.0, 0.0),
        "nd": (1, 1, 0, 0, 100.0, 0.0),
        "br": (1, 0, 1, 0, 0.0, 100.0),
        "ete": (1, 0, 1, 0, 0.0, 100.0),
    }
