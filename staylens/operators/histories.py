"""Developments over time: nightly prices, reviewers, listings, and the days after a full moon.

Hot groups. Counts are combined inside each task before their shuffle. Prices
are compared within a day first and across days second, so a listing with a
large share of all snapshots is spread over as many groups as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.expressions import (
    blank_to_null,
    month_start,
    normalize_label,
    parse_money,
    parse_timestamp,
    percent,
)
from staylens.operators.asof import latest_known
from staylens.operators.cleaning import require_fields
from staylens.operators.metrics import sentiment_counts

# Length of the two periods that listing_quality_change compares.
PERIOD_DAYS = 365


def is_positive() -> Column:
    """Whether the sentiment is exactly ``positive``; false for NULL."""
    return F.coalesce(F.col("sentiment") == "positive", F.lit(False))


def snapshot_prices(raw: DataFrame) -> DataFrame:
    """Raw listing rows or listing snapshots as ``listing_id``, ``price_usd`` and ``updated_at_ts``."""
    return raw.select(
        F.col("id").cast("long").alias("listing_id"),
        parse_money("price").alias("price_usd"),
        parse_timestamp("updated_at").alias("updated_at_ts"),
    )


def known_prices(prices: DataFrame) -> DataFrame:
    """One price per listing and time: rows without a price or time are left out, and the highest counts."""
    known = require_fields(prices, ["listing_id", "price_usd", "updated_at_ts"])
    return known.groupBy("listing_id", "updated_at_ts").agg(F.max("price_usd").alias("price_usd"))


def price_at_review(reviews: DataFrame, prices: DataFrame) -> DataFrame:
    """Each review with the listing's nightly price in force when it was written, and since when.

    Both are NULL for a review older than the first known price; later prices
    are never used. A review dated by day counts as written at midnight.
    """
    written = reviews.select("review_id", "listing_id", "review_date", "sentiment")
    priced = known_prices(prices).select("listing_id", "price_usd", F.col("updated_at_ts").alias("priced_at"))
    return latest_known(written, priced, "listing_id", "review_date", "priced_at")


def listing_price_history(prices: DataFrame) -> DataFrame:
    """Each change of a listing's nightly price: when, from what and to what.

    Prices are those of :func:`known_prices`. The first known price is no change.
    """
    points = known_prices(prices).select(
        "listing_id",
        F.col("updated_at_ts").alias("changed_at"),
        F.col("price_usd").alias("new_price_usd"),
        F.to_date("updated_at_ts").alias("_day"),
    )
    in_day = Window.partitionBy("listing_id", "_day").orderBy("changed_at")
    within = points.withColumn("old_price_usd", F.lag("new_price_usd").over(in_day))
    days = points.groupBy("listing_id", "_day").agg(
        F.min("changed_at").alias("changed_at"),
        F.min_by("new_price_usd", "changed_at").alias("new_price_usd"),
        F.max_by("new_price_usd", "changed_at").alias("_last"),
    )
    by_day = Window.partitionBy("listing_id").orderBy("_day")
    across = days.withColumn("old_price_usd", F.lag("_last").over(by_day))
    columns = ["listing_id", "changed_at", "old_price_usd", "new_price_usd"]
    # A missing old price compares as NULL and drops out with the equal ones.
    changes = within.select(*columns).unionByName(across.select(*columns))
    return changes.where(F.col("old_price_usd") != F.col("new_price_usd"))


def clean_guest_reviews(guest_reviews: DataFrame) -> DataFrame:
    """Raw reviews with a ``reviewer_id``, cleaned like all reviews, equal ones once."""
    when = parse_timestamp("date")
    reviews = require_fields(guest_reviews, ["reviewer_id", "listing_id", "date"]).select(
        "reviewer_id",
        "listing_id",
        when.alias("review_date"),
        blank_to_null("reviewer_name").alias("reviewer_name"),
        normalize_label("sentiment").alias("sentiment"),
    )
    return reviews.distinct()


def reviewer_activity(guest_reviews: DataFrame) -> DataFrame:
    """Per guest account: reviews by sentiment, and the first and last review day.

    Takes raw reviews with a ``reviewer_id``. Namesakes with different ids stay
    apart; an account with several names is one row and shows the last of them
    by alphabet.
    """
    day = F.to_date("review_date")
    return clean_guest_reviews(guest_reviews).groupBy("reviewer_id").agg(
        F.max("reviewer_name").alias("reviewer_name"),
        *sentiment_counts(),
        F.min(day).alias("first_review_day"),
        F.max(day).alias("last_review_day"),
    )


def listing_quality_change(reviews: DataFrame) -> DataFrame:
    """Positive share of each listing's last year against the year before.

    Both years end with the latest review day of the whole table. Only
    listings reviewed in both have a row; a negative change is a decline.
    """
    age = F.date_diff(reviews.agg(F.max("review_day")).scalar(), F.col("review_day"))
    recent, positive = F.col("_age") < PERIOD_DAYS, is_positive()
    counts = (
        reviews.select("listing_id", "sentiment", age.alias("_age"))
        .where(F.col("_age") < 2 * PERIOD_DAYS)
        .groupBy("listing_id")
        .agg(
            F.count_if(recent).alias("recent_reviews"),
            F.count_if(~recent).alias("earlier_reviews"),
            F.count_if(recent & positive).alias("_recent"),
            F.count_if(~recent & positive).alias("_earlier"),
        )
        .where((F.col("recent_reviews") > 0) & (F.col("earlier_reviews") > 0))
    )
    recent_pct = F.col("_recent") * F.lit(100.0) / F.col("recent_reviews")
    earlier_pct = F.col("_earlier") * F.lit(100.0) / F.col("earlier_reviews")
    return counts.select(
        "listing_id",
        "recent_reviews",
        "earlier_reviews",
        recent_pct.alias("recent_positive_pct"),
        earlier_pct.alias("earlier_positive_pct"),
        (recent_pct - earlier_pct).alias("change_pct"),
    )


def lunar_cycle_profile(reviews: DataFrame, calendar: DataFrame) -> DataFrame:
    """Positive share by days since the last full moon, as guests often write after their stay.

    Reviews are summed per day first. The calendar and those sums, one row per
    day each, are then put in order together, and every day takes the latest
    full moon up to it. Reviews before the first full moon are left out.
    """
    days = reviews.groupBy(F.col("review_day").alias("day")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(is_positive()).alias("_positive")
    )
    moons = calendar.select(F.col("full_moon_date").alias("day"), F.col("full_moon_date").alias("_moon")).distinct()
    # A range frame takes in a full moon on the day itself.
    until = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    dated = days.unionByName(moons, allowMissingColumns=True).withColumn("_last", F.max("_moon").over(until))
    counted = dated.where(F.col("_n").isNotNull() & F.col("_last").isNotNull())
    return (
        counted.groupBy(F.date_diff("day", "_last").alias("days_since"))
        .agg(F.sum("_n").alias("total_reviews"), F.sum("_positive").alias("positive_reviews"))
        .withColumn("positive_rate_pct", percent("positive_reviews", "total_reviews", 2))
    )


def full_moon_effect_within_listings(flagged: DataFrame) -> DataFrame:
    """Full-moon effect on the positive share, comparing only reviews of one listing and month.

    One row. Differences between listings or seasons cannot show up as an
    effect of the moon, because each listing and month is a group of its own:
    ``diff_pct`` is the Mantel-Haenszel weighted difference and ``z`` the
    signed Cochran-Mantel-Haenszel statistic without continuity correction.
    Groups without both kinds of days are left out.
    """
    full, positive = F.col("is_full_moon"), is_positive()
    groups = (
        flagged.groupBy("listing_id", month_start("review_day").alias("_month"))
        .agg(
            F.count_if(full).alias("n1"),
            F.count_if(~full).alias("n0"),
            F.count_if(full & positive).cast("double").alias("p1"),
            F.count_if(~full & positive).cast("double").alias("p0"),
        )
        .where("n1 > 0 and n0 > 0")
        .withColumns({"N": F.expr("cast(n1 + n0 as double)"), "m": F.expr("p1 + p0")})
    )
    sums = groups.agg(
        F.count(F.lit(1)).alias("n_groups"),
        F.coalesce(F.sum("n1"), F.lit(0).cast("long")).alias("n_full"),
        F.coalesce(F.sum("n0"), F.lit(0).cast("long")).alias("n_other"),
        F.expr("sum((p1 * n0 - p0 * n1) / N)").alias("_difference"),
        F.expr("sum(n1 * (n0 / N))").alias("_weight"),
        F.expr("sum(p1 - n1 * m / N)").alias("_excess"),
        F.expr("sum((n1 / N) * (n0 / N) * m * (N - m) / (N - 1))").alias("_variance"),
    )
    return sums.select(
        "n_groups",
        "n_full",
        "n_other",
        (F.col("_difference") * 100 / F.col("_weight")).alias("diff_pct"),
        F.try_divide("_excess", F.sqrt("_variance")).alias("z"),
    )


def sentiment_words(reviews: DataFrame) -> DataFrame:
    """Per word of the comments: the reviews that hold it, by sentiment, and their shares.

    A word is an unbroken run of letters in lower case and counts once a
    review. No word is left out for being short, common or rare.
    """
    found = F.regexp_extract_all("comments", F.lit(r"(\p{L}+)"), F.lit(1))
    words = F.array_distinct(F.transform(found, F.lower))
    counts = reviews.select("sentiment", F.explode(words).alias("word")).groupBy("word").agg(*sentiment_counts())
    return counts.withColumns(
        {f"{label}_rate_pct": percent(f"{label}_reviews", "total_reviews", 2) for label in ("positive", "negative")}
    )
