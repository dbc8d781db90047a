"""Approximate summaries of the whole fact table and of listing prices.

Distinct counts use HyperLogLog++ sketches (``approx_count_distinct``),
which merge map-side: each task ships one small sketch instead of its ids.
Quantiles use Greenwald-Khanna summaries (``percentile_approx``), merged the
same way. Both keep memory per group bounded however many rows a group has,
so a listing or room type holding a large share of the rows costs no more
than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.expressions import PRICE_TYPE, mean_price, month_start, percent, round_half_away

# Relative standard deviation of the distinct-count sketches: 1%, so a
# result off by more than 5% is a five-sigma event.
DISTINCT_RSD = 0.01
# Quantile summaries answer within n / QUANTILE_ACCURACY ranks.
QUANTILE_ACCURACY = 10_000
PRICE_QUANTILES = (0.5, 0.9, 0.99)
# Stored sketches have 2**14 registers: a standard error of 0.8 %.
SKETCH_LG_K = 14


def approx_kpis(fact: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Headline figures with sketched distinct listing and host counts; the rest exact."""
    return fact.agg(
        F.count(F.lit(1)).alias("n_reviews"),
        F.approx_count_distinct("listing_id", rsd).alias("n_listings"),
        F.approx_count_distinct("host_id", rsd).alias("n_hosts"),
        percent(F.sum("is_positive"), F.count("is_positive"), 1).alias("positive_pct"),
        round_half_away(mean_price("price_usd"), 0).alias("avg_price"),
    )


def price_quantiles_by_room_type(listings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per room type (NULL is a group): priced listing rows and approximate p50, p90, p99.

    Each quantile is a price of the group whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    priced = listings.where(F.col("price_usd").isNotNull())
    agg = priced.groupBy("room_type").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.percentile_approx("price_usd", list(PRICE_QUANTILES), accuracy).alias("_q"),
    )
    return agg.select(
        "room_type",
        "n_listings",
        *[F.col("_q")[i].cast(PRICE_TYPE).alias(name) for i, name in enumerate(("p50", "p90", "p99"))],
    )


def approx_top_hosts(fact: DataFrame, k: int = 10) -> DataFrame:
    """The k most reviewed host names over the whole fact table, with their row counts.

    The counts are exact: a grouped count is combined inside each task, so
    only one partial count per name and task crosses the shuffle, and the
    top k is taken per partition before the final merge. Exact counts meet
    any error bound a sketch would be held to, at a similar cost.
    """
    named = fact.where(F.col("host_name").isNotNull())
    counts = named.groupBy("host_name").agg(F.count(F.lit(1)).alias("n_reviews"))
    return counts.orderBy(F.desc("n_reviews"), F.asc("host_name")).limit(k)


def monthly_sketches(fact: DataFrame) -> DataFrame:
    """Per month of the review day and room type: exact review rows, and sketches of the listings and hosts.

    A sketch takes at most 16 KiB however many ids it stands for, and sketches
    of several months can be merged into that of the whole period.
    """
    sketch = lambda c: F.hll_sketch_agg(F.col(c), F.lit(SKETCH_LG_K))
    return fact.groupBy(month_start("review_day").alias("month"), "room_type").agg(
        F.count(F.lit(1)).alias("n_reviews"), sketch("listing_id").alias("listings"), sketch("host_id").alias("hosts")
    )


def period_distinct_counts(sketches: DataFrame, periods: DataFrame | None = None) -> DataFrame:
    """Review rows and estimated distinct listings and hosts per period and room type, from monthly sketches alone.

    ``periods`` has a label, the first and the last month of each period (dates
    of their first days); periods may overlap. Without it every calendar
    ``year`` with a review is one. A listing seen in several months counts once.
    """
    if periods is None:
        label, dated = "year", sketches.withColumn("year", F.year("month")).where(F.col("year").isNotNull())
    else:
        label, first, last = periods.columns
        dated = sketches.join(F.broadcast(periods), F.col("month").between(periods[first], periods[last]))
    merged = lambda c: F.hll_sketch_estimate(F.hll_union_agg(c))
    return dated.groupBy(label, "room_type").agg(
        F.sum("n_reviews").alias("n_reviews"), merged("listings").alias("n_listings"), merged("hosts").alias("n_hosts")
    )
