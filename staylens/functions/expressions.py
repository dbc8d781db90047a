"""Column -> Column expressions used by cleaning, metrics and reports.

All of them are built from ``pyspark.sql.functions``, so they stay inside
whole-stage code generation; none needs a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Characters stripped from both ends of review text: the ASCII space, the
# no-break space, the Ogham space mark, the en quad to hair space range
# (U+2000-U+200A), the narrow no-break space, the medium mathematical space
# and the ideographic space. Tabs and line breaks are kept on purpose.
SPACES = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# Display labels of the full-moon flag (true, false) and of the superhost
# flag (true, false); the false label also stands for an unknown value.
FULL_MOON_LABELS = ("Pleine lune", "Hors pleine lune")
SUPERHOST_LABELS = ("Superhost", "Standard")

PRICE_TYPE = DecimalType(10, 2)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_money(c: Column | str) -> Column:
    """Price text such as ``$1,200.00`` as decimal(10,2).

    Every ``$`` and ``,`` is removed before the cast. Under ANSI mode a value
    that still is not a number makes the job fail instead of becoming NULL.
    """
    return F.regexp_replace(_col(c), r"[$,]", "").cast(PRICE_TYPE)


def parse_timestamp(c: Column | str) -> Column:
    """ISO text as a wall-clock timestamp without zone.

    ``T`` or a space may separate date and time, a date alone means midnight
    and a final ``Z`` is ignored, so no value moves to another day whatever
    the session time zone.
    """
    return _col(c).cast("timestamp_ntz")


def parse_flag(c: Column | str) -> Column:
    """``t`` is true, ``f`` is false, anything else (case included) is NULL."""
    c = _col(c)
    return F.when(c == "t", F.lit(True)).when(c == "f", F.lit(False))


def surrogate_key(*cols: Column | str, sep: str = "|") -> Column:
    """Lower-case hex MD5 of the values as text, NULL as empty text, joined by ``sep``."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))


def row_digest(*cols: Column | str) -> Column:
    """SHA-256 hex of the values as one JSON record; NULL and empty text differ.

    A compact stand-in for a whole row when rows are compared across jobs or
    batches: 64 characters instead of the row's text.
    """
    return F.sha2(F.to_json(F.struct(*[_col(c) for c in cols])), 256)


def blank_to_null(c: Column | str) -> Column:
    """Strip :data:`SPACES` from both ends; empty text becomes NULL."""
    return F.nullif(F.btrim(_col(c).cast("string"), F.lit(SPACES)), F.lit(""))


def normalize_label(c: Column | str) -> Column:
    """:func:`blank_to_null`, then lower case."""
    return F.lower(blank_to_null(c))


def indicator(cond: Column) -> Column:
    """1 when the condition is true; 0 when it is false or NULL."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def flag_label(c: Column | str, yes: str, no: str) -> Column:
    """``yes`` for true, ``no`` for false and for NULL."""
    return F.when(_col(c), F.lit(yes)).otherwise(F.lit(no))


def percent(part: Column | str, total: Column | str, places: int) -> Column:
    """``100 * part / total`` of two counts, rounded to ``places`` decimals; NULL when total is 0.

    The rounding is done on whole numbers, so exact halves go up whatever
    their binary fraction would be: 23 of 80 is 28.8.
    """
    scale = 10**places
    twice = F.nullif(_col(total), F.lit(0)) * 2
    raised = _col(part) * (200 * scale) + _col(total)
    return (raised - raised % twice) / twice / F.lit(float(scale))


def round_half_away(c: Column | str, places: int) -> Column:
    """Round a double to ``places`` decimals, halves away from zero.

    The value is scaled first and rounded to a whole number, so the result
    is decided by the binary value that was actually computed (1.005 is
    slightly below 1.005 and gives 1.0), not by its shortest decimal text.
    """
    scale = float(10**places)
    return F.round(_col(c) * F.lit(scale), 0) / F.lit(scale)


def fill_label(c: Column | str, default: str) -> Column:
    """Replace NULL by a fallback label."""
    return F.coalesce(_col(c), F.lit(default))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or zone-free timestamp, as a date."""
    return F.trunc(_col(c).cast("date"), "month")


def mean_price(c: Column | str) -> Column:
    """Mean of the non-NULL decimal prices as a double, NULL when there are none.

    The sum is exact (decimal), scaled to whole cents and divided once, so the
    result does not depend on the order in which partial sums are combined.
    """
    c = _col(c)
    cents = (F.sum(c) * F.lit(100)).cast("double")
    return F.try_divide(cents, F.count(c) * F.lit(100.0))
