"""Join helpers for inputs that grow with the data.

A side is broadcast only after one pass has measured its rows and bytes. A
shuffle join whose left side may hold one key in a large share of its rows (a
listing with a third of all reviews, one busy day) first counts the rows of
each key, and salts the large ones over as many partitions as they need.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from staylens.session import shared_dir

# Largest estimated size of any broadcast side, in bytes.
BROADCAST_MAX_BYTES = 256 * 1024 * 1024
# Rows of one key that a shuffle partition should hold at most. A key with more
# is split over as many partitions as its rows need.
ROWS_PER_SALT = 1_000_000


def fits_broadcast(df: DataFrame, max_rows: int, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes.

    One aggregation, combined inside each task, counts the rows and adds up
    their size: the UTF-8 length of each string and eight bytes for any
    other value.
    """
    sizes = [
        F.coalesce(F.octet_length(F.col(f.name)), F.lit(0))
        if isinstance(f.dataType, StringType)
        else F.lit(8)
        for f in df.schema.fields
    ]
    row_bytes = reduce(add, sizes, F.lit(0)).cast("long")
    measured = df.agg(
        F.count(F.lit(1)).alias("n"), F.coalesce(F.sum(row_bytes), F.lit(0)).alias("bytes")
    ).first()
    return measured["n"] <= max_rows and measured["bytes"] <= max_bytes


def hot_keys(df: DataFrame, key: str, rows_per_salt: int = ROWS_PER_SALT) -> DataFrame:
    """Values of ``key`` with more than ``rows_per_salt`` rows, and the number of ``salts`` each needs.

    There is at most one such value per ``rows_per_salt`` rows of the table.
    The count per key is combined inside each task before its shuffle, and
    only the key column is read.
    """
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > rows_per_salt).select(
        key, F.ceil(F.col("_n") / max(rows_per_salt, 1)).cast("int").alias("salts")
    )


def salted_join(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, hot: DataFrame, how: str = "left"
) -> DataFrame:
    """``left`` joined to ``right`` on one key (``how`` is ``left`` or ``left_anti``), hot keys split.

    Left rows of a hot key get a salt from a hash of the whole row, so a
    retried task salts every row the same way; other rows get salt 0. Right
    rows of a hot key are repeated once per salt value, the others kept once
    with salt 0. A left row then meets exactly the right rows of its key, so
    joining on key and salt gives the rows of the plain join, while the rows
    of one hot key are spread over as many partitions as it has salts. ``hot``
    comes from :func:`hot_keys`, which bounds it, and is broadcast.
    """
    if how not in ("left", "left_anti"):
        raise ValueError(f"salted_join supports left and left_anti joins, not {how!r}")
    marks = F.broadcast(hot.select(F.col(hot.columns[0]).alias("_hot_key"), F.col("salts").alias("_salts")))
    lm = left.join(marks, left[left_key] == marks["_hot_key"], "left")
    salt = F.pmod(F.xxhash64(*[left[c] for c in left.columns]), F.col("_salts"))
    lm = lm.select(*[lm[c] for c in left.columns], F.coalesce(salt, F.lit(0)).cast("int").alias("_salt"))
    rm = right.join(marks, right[right_key] == marks["_hot_key"], "left")
    rm = rm.select(
        *[rm[c] for c in right.columns],
        F.explode(F.sequence(F.lit(0), F.coalesce("_salts", F.lit(1)) - 1)).alias("_rsalt"),
    )
    joined = lm.join(rm, (lm[left_key] == rm[right_key]) & (lm["_salt"] == rm["_rsalt"]), how)
    return joined.drop("_salt", "_rsalt")


def sized_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    how: str = "left",
    broadcast_rows: int = 2_000_000,
    rows_per_salt: int = ROWS_PER_SALT,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Join on one key, choosing the strategy from measured sizes.

    ``right`` is broadcast when :func:`fits_broadcast` says it is small.
    Otherwise the join shuffles, with the hot keys of ``left`` salted
    (:func:`salted_join`). A streaming ``left`` cannot be counted itself: its
    hot keys are found once, in ``counted``, a table with the key column of
    rows like those that arrive. Without one it joins by plain shuffle, where
    one key's rows of a batch meet in one task.
    """
    if fits_broadcast(right, broadcast_rows):
        small = F.broadcast(right)
        return left.join(small, left[left_key] == small[right_key], how)
    if left.isStreaming:
        if counted is None:
            return left.join(right, left[left_key] == right[right_key], how)
        shared_dir(left.sparkSession)
        hot = hot_keys(counted, left_key, rows_per_salt).checkpoint()  # not counted again for each batch
    else:
        hot = hot_keys(left, left_key, rows_per_salt)
    return salted_join(left, right, left_key, right_key, hot, how)
