"""Dashboard filter state as one boolean Column over the fact table.

Each ``filter_*`` function returns a predicate, or ``None`` when the
condition is switched off. :func:`apply_filter` ANDs them into one ``where``,
which Catalyst pushes into the Parquet scan of a stored fact table. Values
are literals, never SQL text. A NULL in a tested column always rejects the
row.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass, field
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staylens.functions.expressions import PRICE_TYPE
from staylens.operators.reports import filter_bounds


class _AllOptions:
    """Every room type the options list offers, that is every non-NULL value."""

    def __repr__(self) -> str:
        return "ALL_OPTIONS"


ALL_OPTIONS = _AllOptions()


def _price_literal(value: float | Decimal | str) -> Column:
    return F.lit(Decimal(str(value))).cast(PRICE_TYPE)


def _day_start(day: dt.date | str) -> Column:
    return F.lit(str(day)[:10]).cast("date").cast("timestamp_ntz")


def filter_price(lo: float | Decimal | str, hi: float | Decimal | str) -> Column:
    """``lo <= price_usd <= hi``; a NULL price fails."""
    return F.col("price_usd").between(_price_literal(lo), _price_literal(hi))


def filter_room_types(values: Sequence[str] | _AllOptions) -> Column:
    """Room type in the list, compared exactly. An empty list matches nothing."""
    if values is ALL_OPTIONS:
        return F.col("room_type").isNotNull()
    values = list(values)
    if not values:
        return F.lit(False)
    return F.col("room_type").isin(values)


def filter_superhost(flag: bool | None) -> Column | None:
    """Superhosts only (True) or others only (False); unknown status fails both."""
    return None if flag is None else F.col("is_superhost") == F.lit(flag)


def filter_full_moon(flag: bool | None) -> Column | None:
    """Full-moon days only (True) or other days only (False)."""
    return None if flag is None else F.col("is_full_moon") == F.lit(flag)


def filter_hosts(names: Sequence[str]) -> Column | None:
    """Host name in the list, exactly; namesakes all match. An empty list keeps every row."""
    names = list(names)
    return F.col("host_name").isin(names) if names else None


def filter_period(start: dt.date | str | None, end: dt.date | str | None) -> Column | None:
    """``start 00:00 <= review_date <= end 00:00``; off unless both days are given.

    The end bound is midnight, so a review later on the last day is excluded.
    """
    if start is None or end is None:
        return None
    return F.col("review_date").between(_day_start(start), _day_start(end))


@dataclass(frozen=True)
class ReviewFilter:
    """One dashboard filter state; the defaults switch every condition off."""

    price: tuple[float | Decimal | str, float | Decimal | str] | None = None
    room_types: Sequence[str] | _AllOptions | None = None
    superhost: bool | None = None
    full_moon: bool | None = None
    host_names: Sequence[str] = field(default_factory=tuple)
    period: tuple[dt.date | str, dt.date | str] | None = None

    def predicates(self) -> list[Column]:
        preds: list[Column | None] = [
            filter_price(*self.price) if self.price is not None else None,
            filter_room_types(self.room_types) if self.room_types is not None else None,
            filter_superhost(self.superhost),
            filter_full_moon(self.full_moon),
            filter_hosts(self.host_names),
            filter_period(*self.period) if self.period is not None else None,
        ]
        return [p for p in preds if p is not None]

    def condition(self) -> Column:
        return reduce(and_, self.predicates(), F.lit(True))


def apply_filter(fact: DataFrame, state: ReviewFilter) -> DataFrame:
    """Rows of the fact table passing every condition of ``state``."""
    return fact.where(state.condition())


def opening_state(bounds_row) -> ReviewFilter:
    """The dashboard's opening state from the one row of ``filter_bounds``.

    Every room type offered is selected, the price slider spans the full
    range and the period runs from the first to the last review day.
    Superhost, full-moon and host conditions are off. With an empty fact
    table the bounds are NULL and the state keeps no row.
    """
    p_min, p_max, d_min, d_max = bounds_row
    if p_min is None or d_min is None:
        return ReviewFilter(room_types=[])
    return ReviewFilter(
        price=(p_min, p_max),
        room_types=ALL_OPTIONS,
        period=(d_min.date(), d_max.date()),
    )


def default_filter(fact: DataFrame) -> DataFrame:
    """The fact rows the dashboard shows when it opens.

    Only the single row of bounds reaches the driver. Rows with a NULL price
    or room type fail, and reviews later than midnight on the last day drop
    out, as on the dashboard.
    """
    return apply_filter(fact, opening_state(filter_bounds(fact).first()))


NARROW_STATE = ReviewFilter(
    price=("80.00", "250.00"),
    room_types=("Entire home/apt", "Private room"),
    superhost=True,
    full_moon=False,
    host_names=("Stayhaven Homes",),
    period=("2019-01-01", "2021-12-31"),
)
