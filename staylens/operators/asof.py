"""As-of joins: each event with the latest value known at its time.

Rows of one key are split by calendar day, so that a key with a large share of
all rows is spread over as many groups as it has days. What a day starts with is
worked out on one row per key and day and carried into the day's group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_known(events: DataFrame, points: DataFrame, key: str, event_time: str, point_time: str) -> DataFrame:
    """``events`` with the columns of the latest of their key's ``points`` at or before their time.

    ``points`` has at most one row per key and time; its columns other than the
    key are added, its time included, and must not be columns of ``events``. An
    event before its key's first point gets NULLs, and so does one without key
    or time. No event is dropped or repeated.

    The events are shuffled once, by key and day. The carried values need one
    more reading of the events' key and time, combined before its shuffle.
    """
    values = [c for c in points.columns if c != key]
    placed = F.col(key).isNotNull() & F.col(event_time).isNotNull()
    unplaced = events.where(~placed)
    events = events.where(placed)
    known = F.struct(*[F.col(c) for c in values])
    dated = points.where(F.col(key).isNotNull() & F.col(point_time).isNotNull()).select(
        F.col(key).alias("_key"), F.to_date(point_time).alias("_day"), F.col(point_time).alias("_at"), known.alias("_known")
    )
    asked = events.select(F.col(key).alias("_key"), F.to_date(event_time).alias("_day")).distinct()

    last = dated.groupBy("_key", "_day").agg(F.max_by("_known", "_at").alias("_known"))
    days = last.unionByName(asked, allowMissingColumns=True).groupBy("_key", "_day").agg(F.first("_known", ignorenulls=True).alias("_known"))
    before = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.withColumn("_known", F.last("_known", ignorenulls=True).over(before)).where(F.col("_known").isNotNull())

    # Within a day the carried value comes first, and a point comes before the events of its very moment.
    rows = events.select(
        F.col(key).alias("_key"),
        F.to_date(event_time).alias("_day"),
        F.col(event_time).alias("_at"),
        F.struct(*[F.col(c) for c in events.columns]).alias("_event"),
    )
    together = rows.unionByName(dated, allowMissingColumns=True).unionByName(carried, allowMissingColumns=True)
    until = (
        Window.partitionBy("_key", "_day")
        .orderBy(F.col("_at").asc_nulls_first(), F.col("_event").isNotNull())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    found = together.withColumn("_latest", F.last("_known", ignorenulls=True).over(until)).where(F.col("_event").isNotNull())
    dated_events = found.select("_event.*", *[F.col(f"_latest.{c}").alias(c) for c in values])
    return dated_events.unionByName(unplaced, allowMissingColumns=True)
