"""Joins: the full-moon flag on each review and the review fact table.

Join strategy. The calendar holds one row per full-moon day, so it is
broadcast once its size has been checked against a bound. Listings and hosts
grow with the data: they are broadcast only when a counted row and byte bound
says they are small. Otherwise the review join is a shuffle join on
listing_id, and since one listing may hold a large share of all reviews, the
listings above a set share are found first (a count per listing, combined
map-side) and their reviews are salted over several partitions, with their
few dimension rows repeated once per salt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.functions.expressions import indicator
from staylens.operators.cleaning import REVIEW_COLUMNS
from staylens.operators.joins import ROWS_PER_SALT, sized_join

# Largest calendar broadcast without question: one row per day for 50 years.
CALENDAR_BROADCAST_ROWS = 20_000
# Largest listing or host dimension shipped to every task.
DIMENSION_BROADCAST_ROWS = 2_000_000

FACT_COLUMNS = (
    *REVIEW_COLUMNS,
    "is_full_moon",
    "listing_name",
    "room_type",
    "price_usd",
    "host_id",
    "host_name",
    "is_superhost",
    "is_positive",
)


def flag_calendar_days(reviews: DataFrame, calendar: DataFrame) -> DataFrame:
    """Each review with ``is_full_moon``: a left join of review_day to full_moon_date.

    The same calendar day matches, with no offset. A date listed twice in the
    calendar gives two rows, both flagged; a review with no matching day
    gives one row flagged false. The flag is never NULL.
    """
    cal = calendar.select(F.col("full_moon_date"))
    # Past its bound the calendar joins by shuffle, with busy days salted.
    joined = sized_join(reviews, cal, "review_day", "full_moon_date", "left", CALENDAR_BROADCAST_ROWS)
    return joined.select(
        *[reviews[c] for c in REVIEW_COLUMNS],
        F.col("full_moon_date").isNotNull().alias("is_full_moon"),
    )


def listing_dimension(
    listings: DataFrame,
    hosts: DataFrame,
    broadcast_rows: int = DIMENSION_BROADCAST_ROWS,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Listing columns of the fact table with their host's name and status.

    Every listing row meets every host row with its host_id; a listing with
    no host keeps NULL host columns. Joining the two dimensions first keeps
    the review-sized join to a single key and gives the same rows as joining
    reviews to listings and then to hosts.
    """
    lst = listings.select("listing_id", "listing_name", "room_type", "price_usd", "host_id")
    hst = hosts.select(F.col("host_id").alias("_host_id"), "host_name", "is_superhost")
    dim = sized_join(lst, hst, "host_id", "_host_id", "left", broadcast_rows, rows_per_salt)
    return dim.drop("_host_id")


def enrich_reviews(
    flagged: DataFrame,
    listings: DataFrame,
    hosts: DataFrame,
    broadcast_rows: int = DIMENSION_BROADCAST_ROWS,
    rows_per_salt: int = ROWS_PER_SALT,
    counted: DataFrame | None = None,
) -> DataFrame:
    """The review fact table: flagged reviews with listing and host columns.

    Both joins go through :func:`~staylens.operators.joins.sized_join`: a
    side too large to broadcast is joined by shuffle, and the rows of hot
    listings (or of hosts owning many listings) are spread over several tasks.
    For a stream the hot listings are those of ``counted``, a table with a
    ``listing_id`` column.

    Left joins, so a review without a listing (or a listing without a host)
    is kept once with NULLs; repeated listing or host ids multiply rows.
    ``is_positive`` is 1 when the sentiment is exactly ``positive``, else 0.
    """
    dim = listing_dimension(listings, hosts, broadcast_rows, rows_per_salt)
    dim = dim.withColumnRenamed("listing_id", "_listing_id")
    joined = sized_join(flagged, dim, "listing_id", "_listing_id", "left", broadcast_rows, rows_per_salt, counted)
    return joined.select(
        *[flagged[c] for c in (*REVIEW_COLUMNS, "is_full_moon")],
        "listing_name",
        "room_type",
        "price_usd",
        "host_id",
        "host_name",
        "is_superhost",
        indicator(F.col("sentiment") == "positive").alias("is_positive"),
    )
