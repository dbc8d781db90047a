"""Jobs: each one takes a session and the location of the raw inputs.

They are the entry points a scheduler or a notebook calls. Table jobs rebuild
and store their table and return the stored rows; report jobs read the stored
fact table (building it once if it is missing) and return a small result.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.operators import episodes, filters, guests, histories, quality, ranges, reports, sentiment_model, statistics, summaries
from staylens.operators.cleaning import clean_reviews as _clean_reviews
from staylens.operators.cleaning import new_review_rows
from staylens.operators.metrics import (
    full_moon_comparison_by_room_type as _moon_by_room_type,
    full_moon_effect_by_month as _full_moon_effect_by_month,
    kpi_cube as _kpi_cube,
    listing_metrics as _listing_metrics,
)
from staylens.plans import refresh
from staylens.plans.dashboard import dashboard_refresh as _dashboard_refresh
from staylens.plans.warehouse import WAREHOUSE_TABLES, Warehouse
from staylens.sources import raw
from staylens.sources.store import TableStore, publish_view
from staylens.streaming import reviews as streams


# The tables that a source delivers as CSV files.
CSV_EXPORTS = ("full_moon_dates", "hosts", "listings", "reviews")


def _wh(spark: SparkSession, root: str) -> Warehouse:
    return Warehouse(spark, root)


def _opened(spark: SparkSession, root: str) -> DataFrame:
    """The fact rows the dashboard shows when it opens."""
    wh = _wh(spark, root)
    return filters.apply_filter(wh.fact(), filters.opening_state(reports.offered_bounds(wh.options()).first()))


# -- bronze ------------------------------------------------------------------


def read_raw_listings(spark: SparkSession, root: str) -> DataFrame:
    return raw.raw_listings(spark, root)


def read_raw_hosts(spark: SparkSession, root: str) -> DataFrame:
    return raw.raw_hosts(spark, root)


def read_raw_reviews(spark: SparkSession, root: str) -> DataFrame:
    return raw.raw_reviews(spark, root)


def read_raw_calendar(spark: SparkSession, root: str) -> DataFrame:
    return raw.raw_calendar(spark, root)


def load_csv_exports(spark: SparkSession, root: str) -> DataFrame:
    """Load a source's four CSV exports into stored tables and return the reviews.

    Quoted line breaks keep Spark from splitting a CSV file, so each export is
    read once; later jobs read the stored Parquet copy in parallel.
    """
    wh = Warehouse(spark, root, fmt="csv")
    tables = {name: wh.store.publish(wh.raw(name), f"raw_{name}") for name in CSV_EXPORTS}
    return tables["reviews"]


# -- silver and gold tables ------------------------------------------------------


def clean_calendar(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).build("stg_full_moon_dates")


def clean_listings(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).build("stg_listings")


def clean_hosts(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).build("stg_hosts")


def clean_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).build("stg_reviews")


def flag_full_moon_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).build("stg_reviews_full_moon")


def listing_catalog(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).build("gold_listings_analytics")


def host_portfolio(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).build("gold_hosts_analytics")


def listing_sentiment(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).build("gold_reviews_analytics")


def host_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Store, per host, its listings with their review counts and positive share."""
    return _wh(spark, root).build("gold_host_metrics")


def full_moon_effect_by_month(spark: SparkSession, root: str) -> DataFrame:
    """The full-moon difference in positive share for each month."""
    return _full_moon_effect_by_month(_wh(spark, root).table("stg_reviews_full_moon"))


def full_moon_effect_within_listings(spark: SparkSession, root: str) -> DataFrame:
    """The full-moon effect among reviews of the same listing and month."""
    return histories.full_moon_effect_within_listings(_wh(spark, root).table("stg_reviews_full_moon"))


def lunar_cycle_profile(spark: SparkSession, root: str) -> DataFrame:
    """The positive share by days since the last full moon."""
    wh = _wh(spark, root)
    return histories.lunar_cycle_profile(wh.table("stg_reviews"), wh.table("stg_full_moon_dates"))


def also_reviewed_listings(spark: SparkSession, root: str) -> DataFrame:
    """For each listing, the others that its guests reviewed too."""
    return guests.also_reviewed_listings(_wh(spark, root).raw("guest_reviews"))


def adjusted_listing_scores(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's positive share with the leniency of its guests taken out."""
    return guests.adjusted_listing_scores(_wh(spark, root).raw("guest_reviews"))


def account_influence(spark: SparkSession, root: str) -> DataFrame:
    """How central each guest and host is among the accounts that reviews connect."""
    wh = _wh(spark, root)
    return guests.account_influence(wh.raw("guest_reviews"), wh.table("stg_listings_current"))


def reviews_near_full_moon(spark: SparkSession, root: str) -> DataFrame:
    """Reviews written within three days of a full moon, since guests don't write on the day they stay."""
    wh = _wh(spark, root)
    return ranges.reviews_near_full_moon(wh.table("stg_reviews"), wh.table("stg_full_moon_dates"))


def next_review_wait(spark: SparkSession, root: str) -> DataFrame:
    """How long listings wait for their next review, by the sentiment of the one before."""
    return episodes.next_review_wait(_wh(spark, root).table("stg_reviews"))


def rating_turning_points(spark: SparkSession, root: str) -> DataFrame:
    """The months in which a listing's positive share shifted lastingly."""
    return episodes.rating_turning_points(_wh(spark, root).table("stg_reviews"))


def listing_quality_change(spark: SparkSession, root: str) -> DataFrame:
    """Listings whose positive share rose or fell over the last year."""
    return histories.listing_quality_change(_wh(spark, root).table("stg_reviews"))


def sentiment_words(spark: SparkSession, root: str) -> DataFrame:
    """What guests praise and complain about: each word's reviews by sentiment."""
    return histories.sentiment_words(_wh(spark, root).table("stg_reviews"))


def _all_prices(wh: Warehouse) -> DataFrame:
    """Prices from earlier listing snapshots and the current listings."""
    prices = [histories.snapshot_prices(wh.raw(name)) for name in ("listing_snapshots", "listings")]
    return prices[0].unionByName(prices[1])


def listing_price_history(spark: SparkSession, root: str) -> DataFrame:
    """Every change of a nightly price, from earlier snapshots and the current listings."""
    return histories.listing_price_history(_all_prices(_wh(spark, root)))


def price_at_review(spark: SparkSession, root: str) -> DataFrame:
    """The nightly price in force at each review, since today's price says little about old reviews."""
    wh = _wh(spark, root)
    return histories.price_at_review(wh.table("stg_reviews"), _all_prices(wh))


def period_distinct_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reviewed listings and hosts per year and room type, estimated from stored monthly sketches."""
    return summaries.period_distinct_counts(_wh(spark, root).table("gold_monthly_sketches"))


def reviewer_activity(spark: SparkSession, root: str) -> DataFrame:
    """Reviews per guest account, to find heavy reviewers who skew the sentiment shares."""
    return histories.reviewer_activity(_wh(spark, root).raw("guest_reviews"))


def full_moon_impact(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).build("gold_full_moon_impact")


def build_review_fact(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).build("gold_reviews_enriched")


def review_trends(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).build("gold_review_trends")


def latest_listings(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).build("stg_listings_current")


def reject_raw_reviews(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).build("quarantine_reviews")


def build_warehouse(spark: SparkSession, root: str) -> DataFrame:
    return _wh(spark, root).rebuild()


def model_views(spark: SparkSession, root: str) -> DataFrame:
    """Make every raw and stored table available to SQL by name; one row per name with its row count."""
    wh = _wh(spark, root)
    views = {f"src_{name}": wh.raw(name) for name in CSV_EXPORTS} | {name: wh.table(name) for name in WAREHOUSE_TABLES}
    layer = {"src": "bronze", "stg": "silver", "gold": "gold"}
    counts = []
    for name, table in views.items():
        publish_view(table, name)
        labels = [F.lit(name).alias("model"), F.lit(layer[name.split("_")[0]]).alias("layer")]
        counts.append(spark.table(name).agg(F.count(F.lit(1)).alias("row_count")).select(*labels, "row_count"))
    return reduce(DataFrame.unionByName, counts)


def listing_metrics(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return _listing_metrics(wh.table("gold_listings_analytics"), wh.table("gold_reviews_analytics"))


# -- filter options and filters ---------------------------------------------------


def room_type_options(spark: SparkSession, root: str) -> DataFrame:
    return reports.offered_room_types(_wh(spark, root).options())


def host_options(spark: SparkSession, root: str) -> DataFrame:
    return reports.offered_hosts(_wh(spark, root).options())


def filter_bounds(spark: SparkSession, root: str) -> DataFrame:
    return reports.offered_bounds(_wh(spark, root).options())


def default_filter(spark: SparkSession, root: str) -> DataFrame:
    return _opened(spark, root)


def filter_price(spark: SparkSession, root: str) -> DataFrame:
    state = filters.ReviewFilter(price=filters.NARROW_STATE.price)
    return filters.apply_filter(_wh(spark, root).fact(), state)


def filter_room_types(spark: SparkSession, root: str) -> DataFrame:
    state = filters.ReviewFilter(room_types=filters.NARROW_STATE.room_types)
    return filters.apply_filter(_wh(spark, root).fact(), state)


def filter_superhost(spark: SparkSession, root: str) -> DataFrame:
    return filters.apply_filter(_wh(spark, root).fact(), filters.ReviewFilter(superhost=False))


def filter_full_moon(spark: SparkSession, root: str) -> DataFrame:
    return filters.apply_filter(_wh(spark, root).fact(), filters.ReviewFilter(full_moon=False))


def filter_hosts(spark: SparkSession, root: str) -> DataFrame:
    state = filters.ReviewFilter(host_names=("Stayhaven Homes", "No Such Host"))
    return filters.apply_filter(_wh(spark, root).fact(), state)


def filter_period(spark: SparkSession, root: str) -> DataFrame:
    state = filters.ReviewFilter(period=filters.NARROW_STATE.period)
    return filters.apply_filter(_wh(spark, root).fact(), state)


def apply_filter(spark: SparkSession, root: str) -> DataFrame:
    return filters.apply_filter(_wh(spark, root).fact(), filters.NARROW_STATE)


# -- reports ------------------------------------------------------------------------


def kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpis(_opened(spark, root))


def kpis_unfiltered(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpis(_wh(spark, root).fact())


def narrow_filter_kpis(spark: SparkSession, root: str) -> DataFrame:
    return reports.kpis(apply_filter(spark, root))


def price_by_room_type(spark: SparkSession, root: str) -> DataFrame:
    return reports.price_by_room_type(_opened(spark, root))


def top_listings(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_listings(_opened(spark, root))


def top_hosts(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_hosts(_opened(spark, root))


def monthly_reviews(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_reviews(_opened(spark, root))


def sentiment_distribution(spark: SparkSession, root: str) -> DataFrame:
    return reports.sentiment_distribution(_opened(spark, root))


def full_moon_comparison(spark: SparkSession, root: str) -> DataFrame:
    return reports.full_moon_comparison(_opened(spark, root))


def full_moon_comparison_by_room_type(spark: SparkSession, root: str) -> DataFrame:
    return _moon_by_room_type(_wh(spark, root).fact())


def kpi_cube(spark: SparkSession, root: str) -> DataFrame:
    return _kpi_cube(_wh(spark, root).fact())


# -- data quality ---------------------------------------------------------------------


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    tables = {t: wh.table(t) for t in {c.table for c in quality.DECLARED_CHECKS}}
    return quality.quality_report(tables)


def duplicate_listing_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(_wh(spark, root).table("stg_listings"), "listing_id")


def duplicate_host_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(_wh(spark, root).table("stg_hosts"), "host_id")


def duplicate_review_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(_wh(spark, root).table("stg_reviews"), "review_id")


def duplicate_calendar_dates(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_unique(_wh(spark, root).table("stg_full_moon_dates"), "full_moon_date")


def listings_missing_price(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_not_null(_wh(spark, root).table("stg_listings"), "price_usd")


def invalid_room_types(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_accepted_values(_wh(spark, root).table("stg_listings"), "room_type", quality.ROOM_TYPES)


def invalid_sentiments(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_accepted_values(
        _wh(spark, root).table("stg_reviews"), "sentiment", quality.SENTIMENT_LABELS
    )


def orphan_reviews(spark: SparkSession, root: str) -> DataFrame:
    wh = _wh(spark, root)
    return quality.check_relationship(wh.table("stg_reviews"), "listing_id", wh.table("stg_listings"), "listing_id")


def reconcile_review_rows(spark: SparkSession, root: str) -> DataFrame:
    """Account for every raw review row: dropped, merged or multiplied."""
    wh = _wh(spark, root)
    names = ("stg_reviews", "stg_reviews_full_moon", "stg_listings", "gold_reviews_enriched")
    return quality.reconcile_review_rows(wh.raw("reviews"), *map(wh.table, names))


# -- approximate and statistical summaries ------------------------------------------------


def approx_kpis(spark: SparkSession, root: str) -> DataFrame:
    return summaries.approx_kpis(_wh(spark, root).fact())


def price_quantiles_by_room_type(spark: SparkSession, root: str) -> DataFrame:
    return summaries.price_quantiles_by_room_type(_wh(spark, root).table("stg_listings"))


def approx_top_hosts(spark: SparkSession, root: str) -> DataFrame:
    return summaries.approx_top_hosts(_wh(spark, root).fact())


def full_moon_significance(spark: SparkSession, root: str) -> DataFrame:
    return statistics.full_moon_significance(_wh(spark, root).fact())


def full_moon_bootstrap(spark: SparkSession, root: str) -> DataFrame:
    return statistics.full_moon_bootstrap(_wh(spark, root).fact())


# -- sentiment model -------------------------------------------------------------------------


def sentiment_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Held-out predictions of a model trained on the other labelled reviews; the model is stored."""
    wh = _wh(spark, root)
    return sentiment_model.held_out_predictions(wh.table("stg_reviews"), wh.fresh_area("models", "sentiment"))


def impute_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Predicted labels for reviews whose label is missing or invalid; the model is stored."""
    wh = _wh(spark, root)
    return sentiment_model.impute_sentiment(wh.table("stg_reviews"), wh.fresh_area("models", "sentiment-all"))


# -- readers and the dashboard -----------------------------------------------------------------


def open_gold_table(spark: SparkSession, root: str, name: str = "gold_full_moon_impact") -> DataFrame:
    """Open a stored table by name, without writing; an error names a table that is not built yet."""
    return _wh(spark, root).store.read(name)


def stored_full_moon_impact(spark: SparkSession, root: str) -> DataFrame:
    """The stored full-moon table as a reader opens it, built beforehand if it is missing or outdated."""
    _wh(spark, root).table("gold_full_moon_impact")
    return open_gold_table(spark, root)


def dashboard_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Options, the KPI row and six reports for the opening filter state."""
    wh = _wh(spark, root)
    return _dashboard_refresh(wh.fact(), wh.options())


# -- incremental loads ---------------------------------------------------------------------------

# Raw reviews collected before this instant form the first load.
FIRST_LOAD_END = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def merge_reviews(store: TableStore, name: str, batch_raw: DataFrame) -> DataFrame:
    """Merge a raw review batch into a stored silver reviews table; returns the stored rows.

    Only cleaned rows the table does not hold yet are appended, so a merge
    run twice adds nothing the second time.
    """
    store.append(new_review_rows(store.read(name), batch_raw), name)
    return store.read(name)


def merge_new_reviews(spark: SparkSession, root: str) -> DataFrame:
    """Store silver reviews of the first load, then merge everything collected later, twice."""
    wh = _wh(spark, root)
    store = TableStore(spark, wh.fresh_area("incremental"))
    collected = wh.raw("reviews")
    first = collected.where(F.col("scraped_at") < F.lit(FIRST_LOAD_END))
    later = collected.where(F.col("scraped_at") >= F.lit(FIRST_LOAD_END))
    store.publish(_clean_reviews(first), "stg_reviews")
    merge_reviews(store, "stg_reviews", later)
    return merge_reviews(store, "stg_reviews", later)


# Later reviews arrive in two batches, cut here.
SECOND_BATCH_START = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)


def refresh_gold_tables(spark: SparkSession, root: str) -> DataFrame:
    """Store all tables for the first load, carry later reviews through to them, and return the listings that changed.

    The second batch is merged twice; the repetition changes nothing.
    """
    wh = _wh(spark, root)
    store = TableStore(spark, wh.fresh_area("refresh"))
    collected, at = wh.raw("reviews"), F.col("scraped_at")
    first = collected.where(at < F.lit(FIRST_LOAD_END))
    second = collected.where((at >= F.lit(FIRST_LOAD_END)) & (at < F.lit(SECOND_BATCH_START)))
    third = collected.where(at >= F.lit(SECOND_BATCH_START))
    refresh.store_tables(store, lambda name: first if name == "reviews" else wh.raw(name))
    before = store.read("gold_reviews_analytics")
    for batch in (second, third, third):
        refresh.merge_reviews(store, batch)
    return refresh.changed_listings(before, store.read("gold_reviews_analytics"))


# -- streams -----------------------------------------------------------------------------------------


def _stream_inputs(spark: SparkSession, root: str):
    wh = _wh(spark, root)
    source = raw.source_path(root, "reviews")
    return wh, streams.review_stream(spark, source)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_review_fact(spark: SparkSession, root: str) -> DataFrame:
    """Consume the raw review stream into the stored fact table; returns the stored rows."""
    wh, stream = _stream_inputs(spark, root)
    where = streams.StreamLocation(wh.area("streams"), "review_fact")
    fact = streams.review_fact_stream(
        stream, wh.table("stg_listings"), wh.table("stg_hosts"), wh.table("stg_full_moon_dates"), wh.raw("reviews")
    )
    _run(streams.start_append(fact, where))
    return streams.read_appended(spark, where)


def stream_full_moon_impact(spark: SparkSession, root: str) -> DataFrame:
    wh, stream = _stream_inputs(spark, root)
    where = streams.StreamLocation(wh.area("streams"), "full_moon_impact")
    counts = streams.full_moon_counts_stream(stream, wh.table("stg_full_moon_dates"))
    _run(streams.start_changelog(spark, counts, where))
    return streams.full_moon_impact_table(streams.read_changelog(spark, where, ("is_full_moon",)))


def stream_monthly_reviews(spark: SparkSession, root: str) -> DataFrame:
    wh, stream = _stream_inputs(spark, root)
    where = streams.StreamLocation(wh.area("streams"), "monthly_reviews")
    counts = streams.monthly_counts_stream(
        stream, wh.table("stg_listings"), wh.table("stg_hosts"), wh.table("stg_full_moon_dates"), wh.raw("reviews")
    )
    _run(streams.start_changelog(spark, counts, where))
    return streams.read_changelog(spark, where, ("month",))


def stream_listing_sentiment(spark: SparkSession, root: str) -> DataFrame:
    wh, stream = _stream_inputs(spark, root)
    where = streams.StreamLocation(wh.area("streams"), "listing_sentiment")
    _run(streams.start_changelog(spark, streams.listing_sentiment_stream(stream), where))
    return streams.listing_sentiment_table(streams.read_changelog(spark, where, ("listing_id",)))


def stream_review_bursts(spark: SparkSession, root: str) -> DataFrame:
    """Each listing's bursts of reviews, from daily counts that the stream keeps."""
    wh, stream = _stream_inputs(spark, root)
    where = streams.StreamLocation(wh.area("streams"), "review_bursts")
    _run(streams.start_changelog(spark, streams.listing_days_stream(stream), where))
    return episodes.review_bursts(streams.read_changelog(spark, where, ("listing_id", "review_day")))


def stream_decline_alerts(spark: SparkSession, root: str) -> DataFrame:
    """One alert whenever a listing's guests turn dissatisfied."""
    wh, stream = _stream_inputs(spark, root)
    where = streams.StreamLocation(wh.area("streams"), "decline_alerts")
    _run(streams.start_changelog(spark, streams.first_collected_stream(stream), where))
    return episodes.decline_alerts(streams.read_changelog(spark, where, ("review",)))
