"""Lenient parsing of raw text: edge cases of quantities, prices, dates and prefixes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillroll.functions.money import half_up_mean, rounded_line_total
from tillroll.functions.parsing import (
    is_cancellation,
    parse_decimal_comma,
    parse_invoice_ts,
    parse_quantity,
)
from tillroll.operators import cleaning, metrics
from tillroll.schema import RAW_SCHEMA


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


@pytest.mark.parametrize(
    "text, expected",
    [("6", 6), (" 6 ", 6), ("6.0", 6), ("6.7", 6), ("-3", -3), ("+4", 4), ("1e2", None), ("n/a", None),
     ("3000000000", None), ("2147483647", 2147483647), ("", None), (None, None), ("6.", None), (".5", None),
     ("6\n", None), ("9" * 5000, None), ("0" * 5000 + "6", 6)],
)
def test_quantity(spark, text, expected):
    assert one_column(spark, [text]).select(parse_quantity("v")).first()[0] == expected


@pytest.mark.parametrize(
    "text, expected",
    [("2,50", D("2.5")), ("2.5", D("2.5")), (" 2,50 ", D("2.5")), ("0,001", D("0.001")), ("1,00005", D("1.0001")),
     ("-0,5", D("-0.5")), ("1e2", D("100")), ("1.234,56", None), ("NaN", None), ("Infinity", None), ("n/a", None),
     ("100000000000000", None), (None, None), ("2,5\n", None), ("1e-1000000000", D(0)), ("-7,5e-99999999", D(0)),
     ("1e" + "9" * 5000, None), ("1e-" + "9" * 5000, D(0)), ("0e999999999", D(0)), ("0,00e-7", D(0)), ("1e999999", None),
     ("1" + "0" * 100 + "e-98", D(100)), ("0," + "0" * 60 + "25e62", D(25)), ("5e-5", D("0.0001")), ("9" * 5000, None)],
)
def test_decimal_comma_price(spark, text, expected):
    assert one_column(spark, [text]).select(parse_decimal_comma("v")).first()[0] == expected


@pytest.mark.parametrize(
    "text, expected",
    [("03/01/2011 08:26", dt.datetime(2011, 1, 3, 8, 26)), ("29/02/2024 23:59", dt.datetime(2024, 2, 29, 23, 59)),
     ("1/2/2011 8:26", None), ("31/02/2011 10:00", None), ("2023-02-01 08:26", None), ("03/01/2011 08:26 ", None),
     ("unknown", None), (None, None), ("01/02/+12011 08:26", None), ("01/02/-2011 08:26", None), ("01/02/2011 08:26\n", None),
     ("9" * 5000, None)],
)
def test_invoice_ts_is_strict_and_utc(spark, text, expected):
    got = one_column(spark, [text]).select(F.date_format(parse_invoice_ts("v"), "yyyy-MM-dd HH:mm")).first()[0]
    assert got == (expected.strftime("%Y-%m-%d %H:%M") if expected else None)


def test_timestamps_do_not_follow_the_session_zone(spark):
    df = one_column(spark, ["03/01/2011 08:26"])
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        seconds = df.select(F.unix_seconds(parse_invoice_ts("v"))).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert seconds == int(dt.datetime(2011, 1, 3, 8, 26, tzinfo=dt.timezone.utc).timestamp())


@pytest.mark.parametrize(
    "text, expected", [("C1001", True), ("c1001", False), ("A1001", False), (" C1", False), (None, False)]
)
def test_cancellation_prefix(spark, text, expected):
    assert one_column(spark, [text]).select(is_cancellation("v")).first()[0] is expected


def test_line_total_rounds_half_up(spark):
    df = spark.createDataFrame([(1, D("1.005")), (3, D("0.0050")), (1, D("0.0010"))], "q int, p decimal(18,4)")
    got = [r[0] for r in df.select(rounded_line_total(F.col("q"), F.col("p"))).collect()]
    assert got == [D("1.01"), D("0.02"), D("0.00")]


def test_half_up_mean_is_exact(spark):
    # Exact halves round away from zero: 0.025 -> 0.03 and -0.025 -> -0.03.  The last
    # mean, 10000.00 / 2000001 = 0.0049999975, is below half a penny by less than
    # 10^-6 and must round down, which a six-place decimal division would not.
    cases = [(D("2.00"), 4), (D("0.10"), 4), (D("-0.10"), 4), (D("0.01"), 2), (D("10000.00"), 2000001)]
    df = spark.createDataFrame(cases, "t decimal(38,2), n long")
    got = [r[0] for r in df.select(half_up_mean(F.col("t"), F.col("n"))).collect()]
    assert got == [D("0.50"), D("0.03"), D("-0.03"), D("0.01"), D("0.00")]


def test_empty_input_gives_zero_counts_and_null_amounts(spark):
    empty = spark.createDataFrame([], RAW_SCHEMA)
    clean = cleaning.clean_sales(empty)
    assert tuple(metrics.global_kpis(clean).first()) == (None, 0, 0, 0, None)
    assert tuple(metrics.avg_order_value(clean).first()) == (None,)
    assert metrics.monthly_revenue(clean).count() == 0
    assert tuple(cleaning.cleaning_funnel(empty).first()) == (0, 0, 0)
