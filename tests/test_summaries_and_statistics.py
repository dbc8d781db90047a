"""Approximate summaries and statistical tests against brute-force versions.

The brute-force side is computed with pandas from the same fact rows.
"""

from __future__ import annotations

import math

import numpy as np
import pytest

from staylens.operators import statistics, summaries
from staylens.plans import jobs
from staylens.plans.warehouse import Warehouse


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request, data_root):
    import os

    return os.path.join(data_root, request.param)


@pytest.fixture(scope="module")
def fact_pdf(spark, root):
    cols = ["listing_id", "host_id", "host_name", "price_usd", "is_positive", "is_full_moon"]
    return Warehouse(spark, root).fact().select(*cols).toPandas()


def test_approx_kpis_within_five_percent(spark, root, fact_pdf):
    row = jobs.approx_kpis(spark, root).first()
    assert row.n_reviews == len(fact_pdf)
    for col, exact in (("n_listings", fact_pdf.listing_id.nunique()), ("n_hosts", fact_pdf.host_id.nunique())):
        assert abs(row[col] - exact) <= 0.05 * exact
    exact_pos = round(100.0 * fact_pdf.is_positive.mean(), 1)
    assert row.positive_pct == pytest.approx(exact_pos, abs=0.051)


def test_price_quantiles_rank_within_one_percent(spark, root):
    listings = Warehouse(spark, root).table("stg_listings").select("room_type", "price_usd").toPandas()
    listings = listings[listings.price_usd.notna()]
    got = {r.room_type: r for r in jobs.price_quantiles_by_room_type(spark, root).collect()}
    groups = listings.groupby(listings.room_type.fillna("<null>"))
    assert len(got) == groups.ngroups
    for key, g in groups:
        r = got[None if key == "<null>" else key]
        prices = sorted(float(p) for p in g.price_usd)
        n = len(prices)
        assert r.n_listings == n
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, p in enumerate(prices) if p == float(value)]
            assert ranks, f"{value} is not a price of {key}"
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_approx_top_hosts_meets_error_bounds(spark, root, fact_pdf):
    counts = fact_pdf[fact_pdf.host_name.notna()].groupby("host_name").size().sort_values(ascending=False)
    n_total = int(counts.sum())
    c10 = int(counts.iloc[min(10, len(counts)) - 1])
    got = {r.host_name: r.n_reviews for r in jobs.approx_top_hosts(spark, root).collect()}
    assert len(got) == min(10, len(counts))
    slack = 0.001 * n_total
    for name, est in got.items():
        assert counts[name] >= c10 - slack
        assert abs(est - counts[name]) <= slack
    for name, c in counts.items():
        if c > c10 + slack:
            assert name in got


def test_significance_matches_formula(spark, root, fact_pdf):
    row = jobs.full_moon_significance(spark, root).first()
    full = fact_pdf[fact_pdf.is_full_moon]
    other = fact_pdf[~fact_pdf.is_full_moon]
    assert (row.n_full, row.pos_full) == (len(full), int(full.is_positive.sum()))
    assert (row.n_other, row.pos_other) == (len(other), int(other.is_positive.sum()))
    a, b = full.is_positive.mean(), other.is_positive.mean()
    p = fact_pdf.is_positive.mean()
    z = (a - b) / math.sqrt(p * (1 - p) * (1 / len(full) + 1 / len(other)))
    assert row.diff_pct == pytest.approx(100 * (a - b), rel=1e-9)
    assert row.z == pytest.approx(z, rel=1e-9)
    assert row.p_value == pytest.approx(2 * (1 - 0.5 * (1 + math.erf(abs(z) / math.sqrt(2)))), rel=1e-6)


def test_significance_of_empty_group_is_null(spark):
    fact = spark.createDataFrame([(True, 1), (True, 0)], "is_full_moon boolean, is_positive int")
    row = statistics.full_moon_significance(fact).first()
    assert row.n_other == 0 and row.diff_pct is None and row.z is None and row.p_value is None


def test_bootstrap_interval_near_normal_interval(spark, root, fact_pdf):
    row = jobs.full_moon_bootstrap(spark, root).first()
    full = fact_pdf[fact_pdf.is_full_moon].is_positive
    other = fact_pdf[~fact_pdf.is_full_moon].is_positive
    a, b = full.mean(), other.mean()
    h = 196 * math.sqrt(a * (1 - a) / len(full) + b * (1 - b) / len(other))
    assert row.n_resamples == 1000
    assert row.diff_pct == pytest.approx(100 * (a - b), rel=1e-9)
    assert abs(row.ci_low - (row.diff_pct - h)) <= 0.2 * h
    assert abs(row.ci_high - (row.diff_pct + h)) <= 0.2 * h


def test_bootstrap_draws_agree_with_row_resampling(spark):
    # Random 0/1 labels made up for the test; compare binomial draws with row resampling.
    rng = np.random.default_rng(7)
    values_full = rng.integers(0, 2, 400)
    values_other = rng.integers(0, 2, 1600)
    rows = [(True, int(v)) for v in values_full] + [(False, int(v)) for v in values_other]
    fact = spark.createDataFrame(rows, "is_full_moon boolean, is_positive int")
    got = statistics.full_moon_bootstrap(fact, n_resamples=2000).first()
    diffs = [
        100 * (rng.choice(values_full, 400).mean() - rng.choice(values_other, 1600).mean()) for _ in range(2000)
    ]
    lo, hi = np.percentile(diffs, [2.5, 97.5])
    width = hi - lo
    assert abs(got.ci_low - lo) <= 0.1 * width
    assert abs(got.ci_high - hi) <= 0.1 * width


def test_approx_summaries_on_built_rows(spark):
    fact = spark.createDataFrame(
        [(1, 10, "Ada", 1), (1, 10, "Ada", 0), (2, None, None, 1)],
        "listing_id long, host_id long, host_name string, is_positive int",
    ).selectExpr("*", "CAST(NULL AS DECIMAL(10,2)) AS price_usd")
    row = summaries.approx_kpis(fact).first()
    assert (row.n_reviews, row.n_listings, row.n_hosts) == (3, 2, 1)
    assert row.avg_price is None
    assert [tuple(r) for r in summaries.approx_top_hosts(fact).collect()] == [("Ada", 2)]
