"""Column functions checked against plain-Python definitions on small made-up rows."""

from __future__ import annotations

import datetime as dt
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from loomstar.functions.calendar import calendar_columns
from loomstar.functions.labels import age_band, channel_label
from loomstar.functions.money import mean_price, money_sum, revenue, rounded_price
from loomstar.functions.parsing import (
    NULL_TOKENS,
    null_if_token,
    number_text,
    parse_date,
    parse_number,
    text_or_unknown,
    zero_pad_key,
)


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_null_tokens_are_exact_and_case_sensitive(spark):
    values = list(NULL_TOKENS) + [None, "NONE", " NA", "na", "Null", "x"]
    got = one_col(spark, values, null_if_token)
    assert got[: len(NULL_TOKENS) + 1] == [None] * (len(NULL_TOKENS) + 1)
    assert got[len(NULL_TOKENS) + 1 :] == ["NONE", " NA", "na", "Null", "x"]
    assert one_col(spark, ["NA", "NONE"], text_or_unknown) == ["Unknown", "NONE"]


def test_numbers(spark):
    cases = {
        "12": 12.0,
        " 7": 7.0,
        "12.0 ": 12.0,
        "-1": -1.0,
        "+2.5": 2.5,
        ".5": 0.5,
        "5.": 5.0,
        "1,99": None,
        "12.5 SEK": None,
        "free": None,
        "NaN": None,
        "inf": None,
        "1e3": 1000.0,
        "1e-2": 0.01,
        "1e999": None,
        "1d": None,
        "": None,
        None: None,
    }
    got = one_col(spark, list(cases), parse_number)
    assert got == list(cases.values())


def test_dates(spark):
    cases = {
        "2020-03-07": dt.date(2020, 3, 7),
        "2020-3-7": dt.date(2020, 3, 7),
        "2021-06-06 00:00:00": dt.date(2021, 6, 6),
        "2021-06-06T12:00": dt.date(2021, 6, 6),
        "2020-02-29": dt.date(2020, 2, 29),
        "2020-02-30": None,
        "2019-13-01": None,
        "0000-01-01": None,
        "7/3/2020": None,
        "2020": None,
        "2020-03-07x": None,
        "2020-03-07\n": None,
        "not-a-date": None,
        "": None,
        None: None,
    }
    assert one_col(spark, list(cases), parse_date) == list(cases.values())


def test_zero_pad_matches_python_zfill(spark):
    values = ["101", "0000000101", "123456789012", "", "-12", "+7", "abc", "12345678901234567890123", "9"]
    got = one_col(spark, values, lambda c: zero_pad_key(c, 10))
    assert got == [v.zfill(10) for v in values]
    assert one_col(spark, [None], zero_pad_key) == [None]


def test_week_and_calendar_match_python_strftime(spark):
    start = dt.date(1995, 1, 1)
    days = [start + dt.timedelta(days=i) for i in range(0, 365 * 12)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    cols = calendar_columns(F.col("d"))
    rows = df.select("d", *[e.alias(n) for n, e in cols.items()]).collect()
    for r in rows:
        d = r.d
        assert r.week == int(d.strftime("%W"))
        assert r.day_of_week == d.weekday()
        assert r.month_name == d.strftime("%B")
        assert r.day_name == d.strftime("%A")
        assert r.quarter == (d.month - 1) // 3 + 1
        assert r.is_weekend == (d.weekday() >= 5)


def test_age_band_edges(spark):
    ages = [None, -1.0, 17.0, 17.99, 18.0, 24.9, 25.0, 34.0, 35.0, 44.5, 45.0, 54.9, 55.0, 150.0]
    df = spark.createDataFrame([(a,) for a in ages], "a double")
    got = [r[0] for r in df.select(age_band(F.col("a"))).collect()]
    assert got == [
        "Unknown",
        "Under 18",
        "Under 18",
        "Under 18",
        "18-24",
        "18-24",
        "25-34",
        "25-34",
        "35-44",
        "35-44",
        "45-54",
        "45-54",
        "55+",
        "55+",
    ]


def test_channel_labels(spark):
    df = spark.createDataFrame([(1,), (2,), (3,), (0,), (None,)], "c int")
    got = [r[0] for r in df.select(channel_label(F.col("c"))).collect()]
    assert got == ["Online", "In-Store", "Unknown", "Unknown", "Unknown"]


def test_price_rounds_from_decimal_text_half_away_from_zero(spark):
    values = ["0.12345", "-0.12345", "0.01695", "4.996666666666666", "7.191000000000001", "119.99200000000002", "1000000", "0.00005"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(rounded_price(number_text(F.col("v")).try_cast("double"))).collect()]
    want = [Decimal(v).quantize(Decimal("0.0001"), rounding=ROUND_HALF_UP) for v in values]
    assert got == want


def test_mean_is_rounded_once(spark):
    # 20,000 prices of 0.0000 and one of 1.0000: the exact mean 0.0000499975 rounds to 0.0000.
    df = spark.range(20001).select(
        F.when(F.col("id") == 0, F.lit(Decimal("1.0000"))).otherwise(F.lit(Decimal("0.0000"))).cast("decimal(10,4)").alias("p")
    )
    row = df.agg(money_sum(F.col("p")).alias("s"), F.count(F.lit(1)).alias("n")).select(
        mean_price(F.col("s"), F.col("n")).alias("mean"), revenue(F.col("s")).alias("rev")
    ).first()
    assert row.mean == Decimal("0.0000")
    assert row.rev == Decimal("1.00")


def test_prices_are_rounded_once(spark):
    cases = {"0.0012499999999999998": "0.0012", "0.00125": "0.0013", "-0.12345": "-0.1235", "1e-2": "0.0100"}
    got = one_col(spark, list(cases), lambda c: rounded_price(parse_number(c)).cast("string"))
    assert got == list(cases.values())
