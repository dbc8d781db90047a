"""Is the positive share different on full-moon days?

Both tests need only four numbers from the fact table: rows and positive
rows on full-moon days and on other days. One conditional aggregation over
the table computes them, combined map-side; everything after works on that
single row.

The bootstrap resamples a 0/1 column, so a resample of ``n`` rows drawn with
replacement from a group with positive share ``a`` has a Binomial(n, a)
number of positive rows. Drawing those binomial counts is the same resampling
distribution as drawing the rows themselves, without moving any row. The
draws run on the executors, split over partitions of the resample ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

N_RESAMPLES = 1000
RESAMPLE_PARTITIONS = 8


def moon_groups(fact: DataFrame) -> DataFrame:
    """One row: n_full, pos_full, n_other, pos_other."""
    full = F.col("is_full_moon")
    return fact.agg(
        F.count_if(full).cast("long").alias("n_full"),
        F.coalesce(F.sum(F.when(full, F.col("is_positive"))), F.lit(0)).cast("long").alias("pos_full"),
        F.count_if(~full).cast("long").alias("n_other"),
        F.coalesce(F.sum(F.when(~full, F.col("is_positive"))), F.lit(0)).cast("long").alias("pos_other"),
    )


@F.pandas_udf(DoubleType())
def two_sided_normal_p(z: pd.Series) -> pd.Series:
    """``2 * (1 - Phi(|z|))``, computed as ``erfc(|z| / sqrt 2)`` to keep tiny p-values exact."""
    return z.map(lambda v: None if v is None or pd.isna(v) else math.erfc(abs(v) / math.sqrt(2.0))).astype("float64")


def full_moon_significance(fact: DataFrame) -> DataFrame:
    """Two-proportion z-test of the positive share, full-moon days against other days.

    Unrounded. An empty group, or a pooled share of 0 or 1, leaves the
    undefined values NULL.
    """
    g = moon_groups(fact)
    n_full, n_other = F.col("n_full").cast("double"), F.col("n_other").cast("double")
    a = F.try_divide(F.col("pos_full").cast("double"), n_full)
    b = F.try_divide(F.col("pos_other").cast("double"), n_other)
    pooled = F.try_divide((F.col("pos_full") + F.col("pos_other")).cast("double"), n_full + n_other)
    variance = pooled * (F.lit(1.0) - pooled) * (F.try_divide(F.lit(1.0), n_full) + F.try_divide(F.lit(1.0), n_other))
    z = F.when(variance > 0, (a - b) / F.sqrt(variance))
    with_z = g.select(
        "n_full",
        "pos_full",
        "n_other",
        "pos_other",
        (F.lit(100.0) * (a - b)).alias("diff_pct"),
        z.alias("z"),
    )
    return with_z.withColumn("p_value", two_sided_normal_p(F.col("z")))


def _binomial_diffs(n_full: int, a: float, n_other: int, b: float, seed: int):
    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            if pdf.empty:
                continue
            rng = np.random.default_rng([seed, int(pdf["id"].iloc[0])])
            k_full = rng.binomial(n_full, a, size=len(pdf))
            k_other = rng.binomial(n_other, b, size=len(pdf))
            diff = 100.0 * (k_full / n_full - k_other / n_other)
            yield pd.DataFrame({"id": pdf["id"].to_numpy(), "diff_pct": diff})

    return draw


def full_moon_bootstrap(
    fact: DataFrame, n_resamples: int = N_RESAMPLES, seed: int = 20240101, level: float = 0.95
) -> DataFrame:
    """Percentile bootstrap interval for ``100 * (a - b)``, the full-moon difference in positive share.

    Each resample draws n_full and n_other rows with replacement within the
    two groups. Only the four group totals reach the driver; the resamples
    are drawn on the executors. Both groups must be non-empty.
    """
    row = moon_groups(fact).first()
    n_full, pos_full, n_other, pos_other = (int(row[i]) for i in range(4))
    if n_full == 0 or n_other == 0:
        raise ValueError("the bootstrap needs reviews both on full-moon days and on other days")
    a, b = pos_full / n_full, pos_other / n_other
    spark = fact.sparkSession
    ids = spark.range(0, n_resamples, 1, min(RESAMPLE_PARTITIONS, n_resamples))
    diffs = ids.mapInPandas(_binomial_diffs(n_full, a, n_other, b, seed), "id long, diff_pct double")
    tail = (1.0 - level) / 2.0
    return diffs.agg(
        F.percentile("diff_pct", tail).alias("ci_low"),
        F.percentile("diff_pct", 1.0 - tail).alias("ci_high"),
        F.count(F.lit(1)).cast("int").alias("n_resamples"),
    ).select(
        F.lit(100.0 * (a - b)).alias("diff_pct"),
        "ci_low",
        "ci_high",
        "n_resamples",
    )
