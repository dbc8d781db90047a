"""Joins of times with the periods that hold them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.joins import ROWS_PER_SALT, sized_join

# Days before and after a full moon that count as near it.
NEAR_DAYS = 3


def within_periods(
    events: DataFrame,
    periods: DataFrame,
    day: str,
    first_day: str,
    last_day: str,
    bucket_days: int = 7,
    broadcast_rows: int = 2_000_000,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Every event with every period whose days, both ends included, hold the event's ``day``.

    Days fall into buckets of ``bucket_days``. A period is repeated for each bucket
    that it touches, an event has only one, so each pair is found once, however
    periods overlap, and the join is one on equal buckets. Choose buckets about as
    long as a common period. Busy buckets are split over several tasks when the
    periods are too many to broadcast. Events and periods without a day, and
    periods that end before they begin, take no part. The two tables must not share
    column names.
    """
    bucket = lambda column: F.floor(F.unix_date(F.col(column)) / bucket_days)
    buckets = F.explode(F.sequence(bucket(first_day), bucket(last_day)))
    spread = periods.where(F.col(first_day) <= F.col(last_day)).select("*", buckets.alias("_period_bucket"))
    dated = events.where(F.col(day).isNotNull()).withColumn("_bucket", bucket(day))
    met = sized_join(dated, spread, "_bucket", "_period_bucket", "left", broadcast_rows, rows_per_salt)
    return met.where(F.col(day).between(F.col(first_day), F.col(last_day))).drop("_bucket", "_period_bucket")


def reviews_near_full_moon(reviews: DataFrame, calendar: DataFrame, days: int = NEAR_DAYS) -> DataFrame:
    """Each review with every full moon at most ``days`` away, and how many days after it (negative: before) it was written.

    A review near two full moons has two rows, one near none has none. Repeated
    calendar days count once.
    """
    moon = F.col("full_moon_date")
    periods = calendar.select("full_moon_date").distinct().select("*", F.date_sub(moon, days).alias("_from"), F.date_add(moon, days).alias("_to"))
    events = reviews.select("review_id", "listing_id", "review_day", "sentiment")
    near = within_periods(events, periods, "review_day", "_from", "_to", bucket_days=2 * days + 1)
    return near.select(*events.columns, "full_moon_date", F.date_diff("review_day", "full_moon_date").alias("days_after"))
