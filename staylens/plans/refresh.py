"""Stored tables kept current from batches of new reviews, without rebuilding them.

A merge first stores the cleaned rows that the silver reviews do not hold yet.
They alone are then carried through: the review-level tables get them appended,
with their full-moon flag, listing and host, and the stored counts of the
listings and moon periods they belong to are raised. Counts of other listings
are copied as they are.

Every step leaves the name of its batch on the table it wrote. A merge that was
stopped is finished from there by the next one, so no row is lost or counted
twice. One merge runs at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.expressions import percent
from staylens.operators.cleaning import new_review_rows
from staylens.operators.enrichment import enrich_reviews, flag_calendar_days
from staylens.operators.joins import sized_join
from staylens.operators.metrics import full_moon_impact, listing_sentiment
from staylens.plans.warehouse import MODELS, RAW_PREFIX, WAREHOUSE_TABLES
from staylens.sources.store import TableStore

CHANGES = "review_changes"
MERGED = "merged_changes"
# Largest listing or host table broadcast to a batch; with a larger one the batch's rows are shuffled, which are few.
BATCH_BROADCAST_ROWS = 200_000
COUNTS = ("total_reviews", "positive_reviews", "negative_reviews", "neutral_reviews")


def store_tables(store: TableStore, raw: Callable[[str], DataFrame], names: Sequence[str] = WAREHOUSE_TABLES) -> None:
    """Build and store tables in dependency order from the raw tables that ``raw`` returns by name."""
    built: dict[str, DataFrame] = {}
    for model in (m for m in MODELS if m.name in names):
        inputs = [raw(ref.removeprefix(RAW_PREFIX)) if ref.startswith(RAW_PREFIX) else built[ref] for ref in model.inputs]
        built[model.name] = store.publish(model.output(*inputs), model.name, model.partition_by)


def merge_reviews(store: TableStore, batch_raw: DataFrame) -> None:
    """Bring all stored tables up to date with a batch of raw reviews.

    Afterwards they hold the rows of a full rebuild from all reviews so far,
    however those were cut into batches. Rows stored before change nothing.
    """
    finish_merge(store)
    store.publish(new_review_rows(store.read("stg_reviews"), batch_raw), CHANGES, signature=uuid.uuid4().hex)
    finish_merge(store)


def finish_merge(store: TableStore) -> None:
    """Carry the stored changes through to every table that lacks them."""
    batch = store.signature(CHANGES)
    if batch is None or batch == store.signature(MERGED):
        return
    new = store.read(CHANGES)
    if not new.isEmpty():
        flagged = flag_calendar_days(new, store.read("stg_full_moon_dates"))
        fact = enrich_reviews(flagged, store.read("stg_listings"), store.read("stg_hosts"), BATCH_BROADCAST_ROWS)
        store.append(new, "stg_reviews", key=batch)
        store.append(flagged, "stg_reviews_full_moon", key=batch)
        store.append(fact.sortWithinPartitions("review_date"), "gold_reviews_enriched", key=batch)
        for name, added, key in (
            ("gold_reviews_analytics", listing_sentiment(new), "listing_id"),
            ("gold_full_moon_impact", full_moon_impact(flagged), "is_full_moon"),
        ):
            if store.signature(name) != batch:
                store.publish(raised_counts(store.read(name), added, key), name, signature=batch)
    store.publish(new.groupBy().agg(F.count(F.lit(1)).alias("new_reviews")), MERGED, signature=batch)


def raised_counts(stored: DataFrame, added: DataFrame, key: str) -> DataFrame:
    """Stored counts per ``key`` with those of new rows added, and the shares that follow from them.

    Keys without new rows keep their stored row. While the new keys are few,
    the stored table is only read and not shuffled.
    """
    new = added.select(F.col(key).alias("_key"), *[F.col(c).alias(f"_{c}") for c in COUNTS])
    same = sized_join(stored, new.select("_key"), key, "_key", "left_anti")
    touched = stored.join(added.select(key), key, "left_semi").unionByName(added)
    labels = [F.first(c).alias(c) for c in stored.columns if c not in (key, *COUNTS) and not c.endswith("_pct")]
    sums = touched.groupBy(key).agg(*[F.sum(c).alias(c) for c in COUNTS], *labels)
    shares = {c: percent(f"{c.removesuffix('_rate_pct')}_reviews", "total_reviews", 2) for c in stored.columns if c.endswith("_pct")}
    return same.unionByName(sums.withColumns(shares).select(*stored.columns))


def changed_listings(before: DataFrame, after: DataFrame) -> DataFrame:
    """Listings that gained reviews between two states of the per-listing counts, with old and new figures."""
    old = before.select(F.col("listing_id").alias("_id"), F.col("total_reviews").alias("_total"), F.col("positive_rate_pct").alias("_pct"))
    total = F.coalesce("_total", F.lit(0).cast("long"))
    return after.join(old, after["listing_id"] == old["_id"], "left").where(F.col("total_reviews") > total).select(
        "listing_id",
        total.alias("old_total_reviews"),
        F.col("total_reviews").alias("new_total_reviews"),
        F.col("_pct").alias("old_positive_rate_pct"),
        F.col("positive_rate_pct").alias("new_positive_rate_pct"),
    )
