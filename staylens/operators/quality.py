"""Data-quality checks on the silver tables.

A check returns the rows that violate it, so an empty result means it
passes. :func:`quality_report` runs the seventeen declared checks and returns
one row per check with its failure count. Not-null and accepted-value checks
of one table share a single aggregation (one scan); uniqueness is a grouped
count combined map-side; the relationship check is an anti-join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators.joins import ROWS_PER_SALT, sized_join

ROOM_TYPES = ("Entire home/apt", "Private room", "Shared room", "Hotel room")
SENTIMENT_LABELS = ("positive", "negative", "neutral")
FLAG_VALUES = (True, False)
# Largest set of distinct parent keys broadcast to every task.
PARENT_BROADCAST_ROWS = 10_000_000


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """One row per non-NULL value found on more than one row, with ``n_rows``."""
    counted = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
    return counted.where(F.col("n_rows") > 1)


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows where the column is NULL, all columns unchanged."""
    return df.where(F.col(col).isNull())


def check_accepted_values(df: DataFrame, col: str, values: Sequence[Any]) -> DataFrame:
    """One row per non-NULL value outside ``values`` (compared exactly), with ``n_rows``."""
    bad = df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
    return bad.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))


def check_relationship(
    child: DataFrame,
    col: str,
    parent: DataFrame,
    key: str,
    broadcast_rows: int = PARENT_BROADCAST_ROWS,
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no parent ``key``; each child row once.

    The parent keys are deduplicated (combined map-side) and broadcast when a
    measured bound says they are small. Otherwise the anti join shuffles,
    with the child rows of keys holding a large share of the child table
    salted over several partitions.
    """
    keys = parent.where(F.col(key).isNotNull()).select(F.col(key).alias("_parent_key")).distinct()
    kept = child.where(F.col(col).isNotNull())
    return sized_join(kept, keys, col, "_parent_key", "left_anti", broadcast_rows, rows_per_salt=rows_per_salt)


def reconcile_review_rows(
    raw: DataFrame, reviews: DataFrame, flagged: DataFrame, listings: DataFrame, fact: DataFrame
) -> DataFrame:
    """What becomes of every raw review row on its way to the fact table: seven stages.

    ``row_count`` is negative where rows are lost; the first six values add up
    to the last. Joins that multiply rows are not repeated: reviews and
    listing rows are counted per listing, and the two counts multiplied.
    """
    total = F.count(F.lit(1))
    per_listing = flagged.groupBy("listing_id").agg(total.alias("_reviews"))
    copies = listings.groupBy(F.col("listing_id").alias("_id")).agg(total.alias("_rows"))
    matched = per_listing.join(copies, F.col("listing_id") == F.col("_id"), "left")
    listed = F.coalesce(F.sum(F.col("_reviews") * F.coalesce("_rows", F.lit(1))), F.lit(0))
    missing = F.count_if(F.col("listing_id").isNull() | F.col("date").isNull())
    counts = raw.agg(total.alias("raw"), missing.alias("missing")).select(
        "*",
        reviews.agg(total).scalar().alias("clean"),
        flagged.agg(total).scalar().alias("flagged"),
        matched.agg(listed).scalar().alias("listed"),
        fact.agg(total).scalar().alias("fact"),
    )
    stages = {
        "raw": F.col("raw"),
        "missing_key": -F.col("missing"),
        "duplicates": F.col("clean") - F.col("raw") + F.col("missing"),
        "calendar_repeats": F.col("flagged") - F.col("clean"),
        "listing_repeats": F.col("listed") - F.col("flagged"),
        "host_repeats": F.col("fact") - F.col("listed"),
        "fact": F.col("fact"),
    }
    rows = [F.struct(F.lit(name).alias("stage"), n.alias("row_count")) for name, n in stages.items()]
    return counts.select(F.inline(F.array(*rows)))


@dataclass(frozen=True)
class Check:
    table: str
    column: str
    kind: str
    values: tuple[Any, ...] = ()
    parent: tuple[str, str] | None = None


DECLARED_CHECKS: tuple[Check, ...] = (
    Check("stg_listings", "listing_id", "unique"),
    Check("stg_listings", "listing_id", "not_null"),
    Check("stg_listings", "price_usd", "not_null"),
    Check("stg_listings", "room_type", "accepted_values", ROOM_TYPES),
    Check("stg_hosts", "host_id", "unique"),
    Check("stg_hosts", "host_id", "not_null"),
    Check("stg_reviews", "review_id", "unique"),
    Check("stg_reviews", "review_id", "not_null"),
    Check("stg_reviews", "listing_id", "not_null"),
    Check("stg_reviews", "listing_id", "relationships", parent=("stg_listings", "listing_id")),
    Check("stg_reviews", "review_date", "not_null"),
    Check("stg_reviews", "sentiment", "accepted_values", SENTIMENT_LABELS),
    Check("stg_full_moon_dates", "full_moon_date", "unique"),
    Check("stg_full_moon_dates", "full_moon_date", "not_null"),
    Check("stg_reviews_full_moon", "review_id", "unique"),
    Check("stg_reviews_full_moon", "review_id", "not_null"),
    Check("stg_reviews_full_moon", "is_full_moon", "accepted_values", FLAG_VALUES),
)


def _row(check: Check, failures) -> list:
    return [
        F.lit(check.table).alias("table_name"),
        F.lit(check.column).alias("column_name"),
        F.lit(check.kind).alias("check_name"),
        failures.cast("long").alias("failures"),
    ]


def _scan_checks(df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Not-null and accepted-value failure counts of one table in one aggregation."""
    aggs = []
    for i, c in enumerate(checks):
        col = F.col(c.column)
        if c.kind == "not_null":
            aggs.append(F.count_if(col.isNull()).alias(f"_f{i}"))
        else:
            invalid = F.when(col.isNotNull() & ~col.isin(list(c.values)), col)
            aggs.append(F.count_distinct(invalid).alias(f"_f{i}"))
    rows = [F.struct(*_row(c, F.col(f"_f{i}"))) for i, c in enumerate(checks)]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def quality_report(tables: Mapping[str, DataFrame], checks: Sequence[Check] = DECLARED_CHECKS) -> DataFrame:
    """One row per check: table, column, check name, failures and whether it passed."""
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        if c.kind in ("not_null", "accepted_values"):
            by_table.setdefault(c.table, []).append(c)
    for table, group in by_table.items():
        parts.append(_scan_checks(tables[table], group))
    for c in checks:
        if c.kind == "unique":
            n = check_unique(tables[c.table], c.column).agg(F.count(F.lit(1)).alias("_n"))
            parts.append(n.select(*_row(c, F.col("_n"))))
        elif c.kind == "relationships":
            parent, key = c.parent
            orphans = check_relationship(tables[c.table], c.column, tables[parent], key)
            n = orphans.agg(F.count(F.lit(1)).alias("_n"))
            parts.append(n.select(*_row(c, F.col("_n"))))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("passed", F.col("failures") == 0)
