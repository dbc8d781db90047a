"""What guest accounts tell about listings: which of them share their guests, how they compare without lenient ones, and which accounts are central."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.operators.histories import clean_guest_reviews, is_positive
from staylens.operators.joins import hot_keys, salted_join, sized_join
from staylens.session import shared_dir

# Listings of one account that are paired with each other. Accounts with more only add to pairs that another account makes too.
LISTINGS_PER_TASK = 2_000
# Accounts that two listings must share.
COMMON_GUESTS = 2
# How strongly effects are held near zero: as by this many average reviews.
SHRINKAGE = 5.0
# Largest error of an adjusted share, as a fraction of one.
ACCURACY = 1e-6
# Chance that a reader of reviews follows one more instead of starting anew.
FOLLOW = 0.85
# Largest error of an influence, before it is multiplied by the square root of the account's reviews.
INFLUENCE_ACCURACY = 1e-4


def also_reviewed_listings(guest_reviews: DataFrame) -> DataFrame:
    """Ordered pairs of listings that at least two accounts both reviewed, with how closely they go together.

    Takes raw reviews with a ``reviewer_id``; an account counts once per
    listing. ``share_pct`` is the share of ``listing_id``'s guests that reviewed
    the other listing too, and ``lift`` how many times more there are than if
    guests chose by chance.

    Listings with a single guest can't share two and are left out before
    accounts are joined with themselves. Every other listing of every account
    takes part. Most pairs of a very active account are shared with nobody, so
    they are never made: each listing carries its very active guests, and these
    are counted where another account makes the pair.
    """
    shared_dir(guest_reviews.sparkSession)
    visits = clean_guest_reviews(guest_reviews).select("reviewer_id", "listing_id").distinct().checkpoint()
    accounts = visits.agg(F.count_distinct("reviewer_id")).scalar()
    guests = visits.groupBy("listing_id").agg(F.count(F.lit(1)).alias("guests"))
    popular = guests.where(F.col("guests") >= COMMON_GUESTS)
    known = sized_join(visits, popular.select(F.col("listing_id").alias("_id")), "listing_id", "_id").where(F.col("_id").isNotNull()).drop("_id")
    common = (
        _shared_pairs(known)
        .groupBy("listing_id", "other_listing_id")
        .agg((F.sum("_n") + F.max("_shared")).alias("common_guests"))
        .where(F.col("common_guests") >= COMMON_GUESTS)
    )
    # Each pair is counted once and then turned around.
    sizes = lambda key, n: popular.select(F.col("listing_id").alias(key), F.col("guests").alias(n))
    counted = common.join(sizes("listing_id", "_a"), "listing_id").join(sizes("other_listing_id", "_b"), "other_listing_id")
    row = lambda one, other, own, its: F.struct(
        F.col(one).alias("listing_id"), F.col(other).alias("other_listing_id"), "common_guests", F.col(own).alias("guests"), F.col(its).alias("_others")
    )
    both = counted.select(F.inline(F.array(row("listing_id", "other_listing_id", "_a", "_b"), row("other_listing_id", "listing_id", "_b", "_a"))))
    return both.select(
        "listing_id", "other_listing_id", "common_guests", "guests",
        (F.col("common_guests") * F.lit(100.0) / F.col("guests")).alias("share_pct"),
        (F.col("common_guests") * accounts.cast("double") / (F.col("guests").cast("double") * F.col("_others"))).alias("lift"),
    )


def _shared_pairs(known: DataFrame) -> DataFrame:
    """Pairs of listings, once for each account that reviewed both (``_n`` is 1).

    ``_shared`` is the number of very active accounts that did, too. These make
    no rows of their own, except one (``_n`` is 0) where two of them meet.
    """
    active = hot_keys(known, "reviewer_id", LISTINGS_PER_TASK).select("reviewer_id").checkpoint()
    regulars = known.join(F.broadcast(active), "reviewer_id", "left_semi").groupBy("listing_id").agg(
        F.sort_array(F.collect_set("reviewer_id")).alias("_regulars")
    ).checkpoint()
    seldom = known.join(F.broadcast(active), "reviewer_id", "left_anti")
    seldom = sized_join(seldom, regulars.withColumnRenamed("listing_id", "_id"), "listing_id", "_id").drop("_id")
    shared = F.coalesce(F.array_size(F.array_intersect("_regulars", "_others")), F.lit(0)).alias("_shared")
    other = lambda df, key: df.select(F.col(key).alias("_key"), F.col("listing_id").alias("other_listing_id"), F.col("_regulars").alias("_others"))
    made = seldom.join(other(seldom, "reviewer_id"), (F.col("reviewer_id") == F.col("_key")) & (F.col("listing_id") < F.col("other_listing_id")))
    return (
        made.select("listing_id", "other_listing_id", F.lit(1).alias("_n"), shared)
        .unionByName(_pairs_of_regulars(regulars, other).select("listing_id", "other_listing_id", F.lit(0).alias("_n"), shared))
    )


def _pairs_of_regulars(regulars: DataFrame, other: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Each pair of listings that share at least two very active guests, once.

    Listings meet under every two of their very active guests; a pair is kept
    under the first two that it shares.
    """
    twos = F.flatten(F.transform("_regulars", lambda a: F.transform(F.filter("_regulars", lambda b: a < b), lambda b: F.array(a, b))))
    met = regulars.where(F.size("_regulars") >= COMMON_GUESTS).withColumn("_two", F.explode(twos))
    pairs = salted_join(met, other(met, "_two"), "_two", "_key", hot_keys(met, "_two", LISTINGS_PER_TASK))
    first = F.slice(F.array_intersect("_regulars", "_others"), 1, COMMON_GUESTS) == F.col("_two")
    return pairs.where((F.col("listing_id") < F.col("other_listing_id")) & first)


def _through_accounts(counts: DataFrame, values: DataFrame) -> DataFrame:
    """Per item, the sum over its reviews of ``v``, a value of the account that wrote them."""
    return counts.join(values, "account").groupBy(F.col("item").alias("_id")).agg(F.sum(F.col("n") * F.col("v")).alias("taken"))


def _solve(counts: DataFrame, items: DataFrame, weight: Callable[[Column], Column], residual: float) -> DataFrame:
    """``items`` with ``x``, the solution of a linear system that couples items through the accounts they share.

    ``counts`` holds the reviews ``n`` per ``item`` and ``account``. Every item
    has a ``diagonal`` and a right side ``r``. Its equation is ``diagonal * x``
    less, for each of its reviews, the reviewer's sum of ``n * x`` times
    ``weight`` of all the reviewer's reviews, equals ``r``.

    Conjugate gradients solve it until the length of what is left of the right
    sides falls to ``residual``. A step joins the counts with one number per item
    and one per account; only sums reach the driver.
    """
    scaled = F.col("r") / F.col("diagonal")
    state = items.withColumns({"x": F.lit(0.0), "p": scaled}).checkpoint()
    length, fit = state.agg(F.sum(F.col("r") ** 2), F.sum(F.col("r") * scaled)).first()
    while (length or 0.0) > residual**2:
        accounts = counts.join(state.select("item", "p"), "item").groupBy("account")
        taken = _through_accounts(counts, accounts.agg((F.sum(F.col("n") * F.col("p")) * weight(F.sum("n"))).alias("v")))
        q = (F.col("diagonal") * F.col("p") - F.col("taken")).alias("q")
        moved = state.join(taken, state["item"] == taken["_id"]).select(*state.columns, q).checkpoint()
        alpha = fit / moved.agg(F.sum(F.col("p") * F.col("q"))).first()[0]
        moved = moved.withColumns({"x": F.col("x") + alpha * F.col("p"), "r": F.col("r") - alpha * F.col("q")})
        length, next_fit = moved.agg(F.sum(F.col("r") ** 2), F.sum(F.col("r") * scaled)).first()
        state, fit = moved.withColumn("p", scaled + next_fit / fit * F.col("p")).drop("q"), next_fit
    return state.drop("r", "p", "diagonal")


def adjusted_listing_scores(guest_reviews: DataFrame, shrinkage: float = SHRINKAGE, accuracy: float = ACCURACY) -> DataFrame:
    """Each listing's positive share with the leniency of its guests taken out.

    Whether a review is positive is explained by the overall share, an effect of
    the listing and one of the guest account, with both kinds of effects held
    near zero (ridge regression). ``adjusted_rate_pct`` is the overall share
    plus the listing's effect, and may lie outside 0 to 100.

    With the guests' effects eliminated, a linear system over the listings
    remains. None of its eigenvalues is below ``shrinkage``, so the length of the
    residual proves the accuracy.
    """
    shared_dir(guest_reviews.sparkSession)
    reviews = clean_guest_reviews(guest_reviews).select(
        F.col("listing_id").alias("item"), F.col("reviewer_id").alias("account"), is_positive().cast("int").alias("y")
    )
    counts = reviews.groupBy("item", "account").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("y")).checkpoint()
    overall = counts.agg(F.sum("y") / F.sum("n")).first()[0] or 0.0
    weight = lambda total: 1 / (total + F.lit(shrinkage))
    excess = F.sum("y") - overall * F.sum("n")
    taken = _through_accounts(counts, counts.groupBy("account").agg((excess * weight(F.sum("n"))).alias("v")))
    own = counts.groupBy("item").agg(F.sum("n").alias("total"), F.sum("y").alias("positive"), excess.alias("excess"))
    items = own.join(taken, own["item"] == taken["_id"]).select(
        "item", "total", "positive", (F.col("total") + F.lit(shrinkage)).alias("diagonal"), (F.col("excess") - F.col("taken")).alias("r")
    )
    return _solve(counts, items, weight, accuracy * shrinkage).select(
        F.col("item").alias("listing_id"),
        F.col("total").alias("total_reviews"),
        (F.col("positive") * F.lit(100.0) / F.col("total")).alias("positive_rate_pct"),
        ((F.col("x") + overall) * 100).alias("adjusted_rate_pct"),
    )


def account_influence(guest_reviews: DataFrame, listings: DataFrame, follow: float = FOLLOW, accuracy: float = INFLUENCE_ACCURACY) -> DataFrame:
    """How central each guest and host is among all accounts that reviews connect; 1 is the average.

    Takes raw reviews with a ``reviewer_id`` and current listings with a
    ``host_id``, one row per listing. A reader follows reviews at random, from a
    guest to a host and back, and with probability ``1 - follow`` starts again at
    any account (PageRank). ``influence`` is how often the reader meets the
    account, against the average. So a guest counts for more when few others
    reviewed the same hosts. ``total_reviews`` counts the reviews between known
    hosts and guests; accounts without any are only met at a start.

    With the guests eliminated, a linear system over the hosts remains. The error
    of a result is at most ``accuracy`` times the square root of its reviews.
    """
    shared_dir(guest_reviews.sparkSession)
    reviews = clean_guest_reviews(guest_reviews).select("reviewer_id", "listing_id")
    owners = listings.where(F.col("host_id").isNotNull()).select(F.col("listing_id").alias("_listing"), F.col("host_id").alias("item"))
    visits = reviews.groupBy("reviewer_id", "listing_id").agg(F.count(F.lit(1)).alias("n"))
    links = sized_join(visits, owners, "listing_id", "_listing")
    # Reviews of unknown hosts stay, with a null host, for the sake of the guests who wrote them.
    every = links.groupBy("item", F.col("reviewer_id").alias("account")).agg(F.sum("n").alias("n")).checkpoint()
    counts = every.where(F.col("item").isNotNull())
    weight = lambda total: follow**2 / total
    starts = _through_accounts(counts, counts.groupBy("account").agg((follow / F.sum("n")).alias("v")))
    own = counts.groupBy("item").agg(F.sum("n").alias("total"))
    items = own.join(starts, own["item"] == starts["_id"]).select(
        "item", "total", F.col("total").cast("double").alias("diagonal"), (F.col("taken") + 1).alias("r")
    )
    solved = _solve(counts, items, weight, accuracy * (1 - follow**2))
    row = lambda kind, account, total, met: [F.lit(kind).alias("kind"), account.alias("account_id"), total.alias("total_reviews"), met.alias("_met")]
    none, known = F.lit(0).cast("long"), F.col("total").isNotNull()
    hosts = owners.select(F.col("item").alias("_host")).distinct().join(solved, F.col("_host") == F.col("item"), "left")
    hosts = hosts.select(*row("host", F.col("_host"), F.coalesce("total", none), F.when(known, F.col("total") * F.col("x")).otherwise(1.0)))
    guests = every.join(solved.select("item", "x"), "item", "left").groupBy("account").agg(
        F.coalesce(F.sum(F.when(F.col("x").isNotNull(), F.col("n"))), none).alias("total"),
        (F.coalesce(F.sum(F.col("n") * F.col("x")), F.lit(0.0)) * follow + 1).alias("met"),
    )
    both = hosts.unionByName(guests.select(*row("guest", F.col("account"), F.col("total"), F.col("met")))).checkpoint()
    return both.select("kind", "account_id", "total_reviews", (F.col("_met") / both.agg(F.avg("_met")).scalar()).alias("influence"))
