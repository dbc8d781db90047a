"""Golden results on a small CSV set built here, read through the CSV source.

All names, texts and urls are made up for the test. The rows cover
namesakes, a host without name or status, thousands separators, NULL and
invalid room types, an unknown host, exact copies, a sentiment conflict, a
padding-only pair, a quoted multi-line comment, an afternoon review on the
last day, an invalid label, an orphan review and incomplete rows.
"""

from __future__ import annotations

import datetime as dt

import pytest

from staylens.operators import enrichment, quality
from staylens.plans.warehouse import Warehouse

HOSTS_CSV = """id,name,is_superhost,created_at,updated_at
1,Alex,t,2020-01-01T23:30:00Z,2021-01-01 08:00:00
2,Alex,f,2020-01-02T23:30:00Z,2021-01-01 08:00:00
3,,,2020-01-03T23:30:00Z,2021-01-01 08:00:00
4,Kim,yes,2020-01-04T23:30:00Z,
"""

LISTINGS_CSV = """id,listing_url,name,room_type,minimum_nights,host_id,price,created_at,updated_at
10,https://example.com/10,Loft,Entire home/apt,2,1,"$1,200.00",2020-06-01T21:00:00Z,
11,https://example.com/11,Loft,Private room,1,2,$50.00,2020-06-01T21:00:00Z,
12,https://example.com/12,Bunk,Shared room,1,3,$25.50,2020-06-01T21:00:00Z,
13,https://example.com/13,Suite,Hotel room,3,1,,2020-06-01T21:00:00Z,
14,https://example.com/14,Attic,,1,2,$70.00,2020-06-01T21:00:00Z,
15,https://example.com/15,Camp,Tent,1,99,$10.00,2020-06-01T21:00:00Z,
"""

S = "2021-03-01T00:00:00Z"
REVIEWS_CSV = f"""listing_id,date,reviewer_name,comments,sentiment,scraped_at
10,2021-01-28 00:00:00,Ana,Great,positive,{S}
10,2021-01-28 00:00:00,Ana,Great,positive,{S}
10,2021-01-28 00:00:00,Ana,Great,negative,{S}
10,2021-01-29 00:00:00," Bo ","Nice, ""quiet""
flat"," POSITIVE ",{S}
11,2021-02-27 13:30:00,Cy,"  ",neutral,{S}
11,2021-02-01 00:00:00,Di,Ok,,{S}
11,2021-02-01 00:00:00,Di,"Ok ",,{S}
12,2021-02-02 00:00:00,Ed,Meh,mixed,{S}
13,2021-02-03 00:00:00,Flo,Good,positive,{S}
14,2021-02-04 00:00:00,Gus,Bad,negative,{S}
77,2021-02-05 00:00:00,Hal,Lost,positive,{S}
,2021-02-06 00:00:00,Ida,No listing,positive,{S}
10,,Jo,No date,positive,{S}
"""

CALENDAR_CSV = """full_moon_date
2021-01-28
2021-02-27
"""


@pytest.fixture(scope="module")
def wh(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    for name, text in (
        ("hosts", HOSTS_CSV),
        ("listings", LISTINGS_CSV),
        ("reviews", REVIEWS_CSV),
        ("full_moon_dates", CALENDAR_CSV),
    ):
        (root / f"{name}.csv").write_text(text)
    return Warehouse(spark, str(root), location=str(root / "store"), fmt="csv")


@pytest.fixture(scope="module")
def fact(wh):
    return wh.fact()


def test_hosts_flags(wh):
    assert [r.is_superhost for r in wh.table("stg_hosts").orderBy("host_id").collect()] == [True, False, None, None]


def test_review_cleaning_counts(wh):
    assert wh.raw("reviews").count() == 13
    silver = wh.table("stg_reviews")
    assert silver.count() == 10
    assert silver.select("review_id").distinct().count() == 9
    multi = silver.where("reviewer_name = 'Bo'").first()
    assert multi.comments == 'Nice, "quiet"\nflat' and multi.sentiment == "positive"


def test_repeated_calendar_day_multiplies_rows(spark, wh):
    calendar = wh.table("stg_full_moon_dates")
    twice = calendar.unionByName(calendar.where("full_moon_date = DATE'2021-01-28'"))
    assert enrichment.flag_calendar_days(wh.table("stg_reviews"), twice).count() == 12


def test_quality_report(wh):
    tables = {t: wh.table(t) for t in {c.table for c in quality.DECLARED_CHECKS}}
    rows = quality.quality_report(tables).collect()
    assert len(rows) == 17
    failed = sorted((r.table_name, r.column_name, r.check_name, r.failures) for r in rows if not r.passed)
    assert failed == [
        ("stg_listings", "price_usd", "not_null", 1),
        ("stg_listings", "room_type", "accepted_values", 1),
        ("stg_reviews", "listing_id", "relationships", 1),
        ("stg_reviews", "review_id", "unique", 1),
        ("stg_reviews", "sentiment", "accepted_values", 1),
        ("stg_reviews_full_moon", "review_id", "unique", 1),
    ]
