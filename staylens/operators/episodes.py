"""Episodes in a listing's life: bursts of reviews, declines, waits and lasting shifts of its positive share.

Reviews are first summed per listing and day or month. A listing then has at
most as many rows as the calendar has days, so even one with a large share of
all reviews is put in order quickly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from staylens.functions.expressions import month_start
from staylens.operators.histories import is_positive
from staylens.operators.metrics import SENTIMENTS

# Reviews at most this many days apart belong to one burst.
BURST_GAP = 7
# An alert looks back this many days, needs this many reviews and a positive share below the first limit. It stays open until the second.
LOOK_BACK = 365
LEAST_REVIEWS = 10
ALERT_PERCENT = 40
RECOVERED_PERCENT = 50
SAME_COST = 1e-9


def review_bursts(days: DataFrame, gap: int = BURST_GAP) -> DataFrame:
    """Unbroken runs of reviews per listing, from one row per listing and day with its counts."""
    by_day = Window.partitionBy("listing_id").orderBy("review_day")
    apart = F.date_diff("review_day", F.lag("review_day").over(by_day))
    numbered = days.withColumn("_new", F.when(apart <= gap, 0).otherwise(1)).withColumn("_burst", F.sum("_new").over(by_day))
    return numbered.groupBy("listing_id", "_burst").agg(
        F.min("review_day").alias("first_day"),
        F.max("review_day").alias("last_day"),
        F.sum("total_reviews").alias("total_reviews"),
        F.sum("positive_reviews").alias("positive_reviews"),
    ).drop("_burst")


def decline_alerts(reviews: DataFrame) -> DataFrame:
    """One row each time a listing's guests turn dissatisfied.

    ``reviews`` has ``listing_id``, ``is_positive`` and ``collected``, the day a
    review came in. At the end of each day but the last, the reviews of the past
    year are judged. An alert opens when there are ten and under 40 % are
    positive. It stays open until half are positive or none are left, and only
    then can the next one open.

    The sums of a listing change on the days its reviews come in and on those
    they drop out again, so only these days are looked at.
    """
    last_day = reviews.agg(F.max("collected")).scalar()
    daily = reviews.groupBy("listing_id", "collected").agg(F.count(F.lit(1)).alias("_n"), F.count_if("is_positive").alias("_p"))
    steps = F.array(
        F.struct(F.col("collected").alias("alert_day"), F.col("_n").alias("n"), F.col("_p").alias("p")),
        F.struct(F.date_add("collected", LOOK_BACK).alias("alert_day"), (-F.col("_n")).alias("n"), (-F.col("_p")).alias("p")),
    )
    changes = daily.select("listing_id", F.inline(steps)).groupBy("listing_id", "alert_day").agg(F.sum("n").alias("n"), F.sum("p").alias("p"))
    until = Window.partitionBy("listing_id").orderBy("alert_day")
    sums = changes.select("listing_id", "alert_day", F.sum("n").over(until).alias("total_reviews"), F.sum("p").over(until).alias("positive_reviews"))
    share = F.col("positive_reviews") * 100
    bad = (F.col("total_reviews") >= LEAST_REVIEWS) & (share < F.col("total_reviews") * ALERT_PERCENT)
    good = share >= F.col("total_reviews") * RECOVERED_PERCENT  # true as well when none are left
    # Other days change nothing, so the last marked day before tells whether an alert is open.
    marked = sums.withColumn("_bad", F.when(bad, True).when(good, False))
    open_before = F.last("_bad", ignorenulls=True).over(until.rowsBetween(Window.unboundedPreceding, -1))
    raised = marked.withColumn("_open", F.coalesce(open_before, F.lit(False))).where(F.col("_bad") & ~F.col("_open"))
    return raised.where(F.col("alert_day") < last_day).select("listing_id", "alert_day", "total_reviews", "positive_reviews")


def next_review_wait(reviews: DataFrame) -> DataFrame:
    """Kaplan-Meier curves of the days until a listing's next review, by the sentiment of the one before.

    A wait ends on the listing's next later review day. Without one it stays
    open until the latest review day of all and counts as at risk until then.
    One row per sentiment and number of days after which a wait ended.
    """
    counts = [F.count_if(F.col("sentiment") == s).alias(s) for s in SENTIMENTS]
    days = reviews.groupBy("listing_id", "review_day").agg(*counts)
    following = F.lead("review_day").over(Window.partitionBy("listing_id").orderBy("review_day"))
    last_day = reviews.agg(F.max("review_day")).scalar()
    waits = days.withColumn("_next", following).withColumn("days", F.date_diff(F.coalesce("_next", last_day), "review_day"))
    kinds = F.array(*[F.struct(F.lit(s).alias("sentiment"), F.col(s).alias("n")) for s in SENTIMENTS])
    lengths = waits.select("days", F.col("_next").isNotNull().alias("_over"), F.inline(kinds)).where("n > 0").groupBy("sentiment", "days").agg(
        F.sum("n").alias("_n"), F.coalesce(F.sum(F.when(F.col("_over"), F.col("n"))), F.lit(0).cast("long")).alias("ended")
    )
    # At most a row per day of the calendar and sentiment.
    longer = Window.partitionBy("sentiment").orderBy(F.desc("days"))
    at_risk = lengths.withColumn("at_risk", F.sum("_n").over(longer)).where("ended > 0")
    shorter = Window.partitionBy("sentiment").orderBy("days")
    still = F.product(1 - F.col("ended") / F.col("at_risk")).over(shorter) * 100
    return at_risk.select("sentiment", "days", "at_risk", "ended", still.alias("still_waiting_pct"))


def best_spells(total: np.ndarray, positive: np.ndarray) -> list[int]:
    """First months of the spells of the cheapest split of a series of monthly counts.

    A spell of T reviews with P positive ones costs P * (T - P) / T, and each
    after the first half the logarithm of all reviews. Works from the last month
    back: ``cost[i]`` is the least cost of the months from ``i`` on. Of equally
    cheap splits the one with fewer spells counts, then that with earlier ones.
    """
    n = len(total)
    t, p = np.concatenate([[0], np.cumsum(total)]), np.concatenate([[0], np.cumsum(positive)])
    penalty = math.log(t[-1]) / 2
    cost, spells, following = np.zeros(n + 1), np.zeros(n + 1, int), np.full(n + 1, n)
    for i in range(n - 1, -1, -1):
        ends = np.arange(i + 1, n + 1)
        size, good = t[ends] - t[i], p[ends] - p[i]
        costs = good * (size - good) / size + cost[ends] + np.where(ends < n, penalty, 0)
        equal = ends[costs <= costs.min() + SAME_COST]
        end = equal[np.lexsort((equal, spells[equal]))[0]]
        cost[i], spells[i], following[i] = costs.min(), spells[end] + 1, end
    starts = [0]
    while following[starts[-1]] < n:
        starts.append(int(following[starts[-1]]))
    return starts


def rating_turning_points(reviews: DataFrame) -> DataFrame:
    """Months in which a listing's positive share shifted lastingly, with the figures of the spells around each."""
    months = reviews.groupBy("listing_id", month_start("review_day").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(is_positive()).alias("p")
    )
    series = months.groupBy("listing_id").agg(F.array_sort(F.collect_list(F.struct("month", "n", "p"))).alias("s"))

    def split(totals: pd.Series, positives: pd.Series) -> pd.Series:
        return pd.Series([best_spells(np.array(n), np.array(p)) for n, p in zip(totals, positives, strict=True)])

    starts = F.pandas_udf(split, "array<int>")(F.col("s.n"), F.col("s.p"))
    several = series.where(F.size("s") > 1).withColumn("starts", starts).where(F.size("starts") > 1)
    sums = lambda field, first, end: F.aggregate(F.slice(F.col(f"s.{field}"), first + 1, end - first), F.lit(0).cast("long"), lambda a, b: a + b)
    bound = lambda k: F.coalesce(F.get("starts", k), F.size("s"))
    spells = several.select("listing_id", "s", "starts", F.explode(F.sequence(F.lit(1), F.size("starts") - 1)).alias("k"))
    k = F.col("k")
    before, after = (bound(k - 1), bound(k)), (bound(k), bound(k + 1))
    figures = spells.select(
        "listing_id",
        F.get(F.col("s.month"), bound(k)).alias("month"),
        sums("n", *before).alias("before_reviews"),
        sums("n", *after).alias("after_reviews"),
        (sums("p", *before) * F.lit(100.0)).alias("_before"),
        (sums("p", *after) * F.lit(100.0)).alias("_after"),
    )
    return figures.select(
        "listing_id", "month", "before_reviews", "after_reviews",
        (F.col("_before") / F.col("before_reviews")).alias("before_positive_pct"),
        (F.col("_after") / F.col("after_reviews")).alias("after_positive_pct"),
    )
