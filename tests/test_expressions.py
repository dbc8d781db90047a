"""Column expressions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from staylens.functions import expressions as X


def one_column(spark, values, type_="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {type_}")


def test_parse_money_strips_dollar_and_thousands(spark):
    df = one_column(spark, ["$1,200.00", "$85.50", "$0.00", None, "$12,345.67"])
    got = [r[0] for r in df.select(X.parse_money("v")).collect()]
    assert got == [Decimal("1200.00"), Decimal("85.50"), Decimal("0.00"), None, Decimal("12345.67")]


def test_parse_timestamp_accepts_three_shapes(spark):
    df = one_column(spark, ["2016-04-02T16:31:04Z", "2019-02-03 21:18:07", "2020-05-06", None])
    got = [r[0] for r in df.select(X.parse_timestamp("v")).collect()]
    assert got == [
        dt.datetime(2016, 4, 2, 16, 31, 4),
        dt.datetime(2019, 2, 3, 21, 18, 7),
        dt.datetime(2020, 5, 6),
        None,
    ]


def test_parse_flag_only_lower_t_and_f(spark):
    df = one_column(spark, ["t", "f", "T", "true", "yes", "x", "", None])
    got = [r[0] for r in df.select(X.parse_flag("v")).collect()]
    assert got == [True, False, None, None, None, None, None, None]


def test_blank_to_null_strips_unicode_spaces_but_not_tabs(spark):
    df = one_column(spark, ["  Anna ", " Léa　", "   ", "\t", "", None, "a b"])
    got = [r[0] for r in df.select(X.blank_to_null("v")).collect()]
    assert got == ["Anna", "Léa", None, "\t", None, None, "a b"]


def test_normalize_label_lowers_and_trims(spark):
    df = one_column(spark, ["Positive", " NEGATIVE ", "neutral ", " ", None, "mixed"])
    got = [r[0] for r in df.select(X.normalize_label("v")).collect()]
    assert got == ["positive", "negative", "neutral", None, None, "mixed"]


def test_surrogate_key_treats_null_as_empty_text(spark):
    df = spark.createDataFrame([("a", None), ("a", "")], "x string, y string")
    a, b = [r[0] for r in df.select(X.surrogate_key("x", "y")).collect()]
    assert a == b and len(a) == 32


def test_row_digest_tells_null_from_empty(spark):
    df = spark.createDataFrame([("a", None), ("a", "")], "x string, y string")
    a, b = [r[0] for r in df.select(X.row_digest("x", "y")).collect()]
    assert a != b and len(a) == 64


def test_round_half_away_from_zero(spark):
    df = one_column(spark, [0.125, -0.125, 2.5, -2.5, None], "double")
    got = [r[0] for r in df.select(X.round_half_away("v", 2)).collect()]
    assert got[2:] == [2.5, -2.5, None]
    assert got[0] == 0.13 and got[1] == -0.13
    got0 = [r[0] for r in df.select(X.round_half_away("v", 0)).collect()]
    assert got0[2:4] == [3.0, -3.0]


def test_percent_of_zero_total_is_null(spark):
    df = spark.createDataFrame([(1, 4), (0, 0)], "p long, t long")
    got = [r[0] for r in df.select(X.percent("p", "t", 1)).collect()]
    assert got == [25.0, None]


def test_mean_price_exact_and_null_when_empty(spark):
    df = spark.createDataFrame(
        [(Decimal("10.10"),), (Decimal("20.20"),), (None,)], "v decimal(10,2)"
    )
    assert df.select(X.mean_price("v")).first()[0] == 15.15
    empty = df.where(F.col("v").isNull())
    assert empty.select(X.mean_price("v")).first()[0] is None


def test_month_start_and_labels(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 2, 29, 23, 59), None)], "d timestamp_ntz, f boolean")
    row = df.select(X.month_start("d"), X.flag_label("f", "yes", "no"), X.indicator(F.col("f"))).first()
    assert row[0] == dt.date(2020, 2, 1)
    assert row[1] == "no"
    assert row[2] == 0
