"""One dashboard refresh as one Spark job.

A refresh first loads the filter options (room types, host names and the
slider bounds) of the whole fact table, then computes the KPI row and six
reports over the rows that pass one filter state. The ten results are
returned together in a long layout, one row per result row:

- ``report``: which result the row belongs to;
- ``payload``: the result row as a JSON record, with the report's columns.

Every report is a separate aggregation over a scan of the stored fact table
that reads only the columns it needs, with the filter pushed into the scan;
the union runs them in one job. The options come from the small table stored
beside the fact table. Only the single row of slider bounds reaches the driver,
and only when no filter state is given.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.operators import reports
from staylens.operators.filters import ReviewFilter, apply_filter, opening_state

OPTION_REPORTS: tuple[tuple[str, Callable[[DataFrame], DataFrame]], ...] = (
    ("room_type_options", reports.offered_room_types),
    ("host_options", reports.offered_hosts),
    ("filter_bounds", reports.offered_bounds),
)

FILTERED_REPORTS: tuple[tuple[str, Callable[[DataFrame], DataFrame]], ...] = (
    ("kpis", reports.kpis),
    ("price_by_room_type", reports.price_by_room_type),
    ("top_listings", reports.top_listings),
    ("top_hosts", reports.top_hosts),
    ("monthly_reviews", reports.monthly_reviews),
    ("sentiment_distribution", reports.sentiment_distribution),
    ("full_moon_comparison", reports.full_moon_comparison),
)


def as_records(name: str, result: DataFrame) -> DataFrame:
    """A report's rows as (report, payload) with the row encoded as JSON."""
    record = F.to_json(F.struct(*[F.col(c) for c in result.columns]), {"ignoreNullFields": "false"})
    return result.select(F.lit(name).alias("report"), record.alias("payload"))


def dashboard_refresh(fact: DataFrame, options: DataFrame, state: ReviewFilter | None = None) -> DataFrame:
    """The stored ``options`` of ``fact``, then the KPI row and six reports for ``state``.

    Without a state the dashboard's opening state is used, built from the
    slider bounds of the whole table.
    """
    if state is None:
        state = opening_state(reports.offered_bounds(options).first())
    shown = apply_filter(fact, state)
    parts = [as_records(name, fn(options)) for name, fn in OPTION_REPORTS]
    parts += [as_records(name, fn(shown)) for name, fn in FILTERED_REPORTS]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
