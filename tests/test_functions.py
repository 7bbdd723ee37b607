"""Cleaning expressions on hand-made values, including awkward ones.

Every value here is made up for the tests.
"""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from airmart.functions.calendar import annual_date_key, calendar_columns
from airmart.functions.money import parse_money
from airmart.functions.numbers import COUNT_JUNK, PASSENGER_JUNK, parse_marked_year, parse_whole_number
from airmart.functions.periods import parse_period
from airmart.functions.text import clean_text


def _one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(expr(F.col("x")).alias("y")).collect()]


MONEY_CASES = [
    ("Rs. 1,200", Decimal("1200.00"), Decimal("1200.00"), "LKR"),
    ("LKR 1200", Decimal("1200.00"), Decimal("1200.00"), "LKR"),
    ("USD 1,234.50", Decimal("1234.50"), Decimal("123450.00"), "USD"),
    ("78.5", Decimal("78.50"), Decimal("785.00"), "LKR"),
    ("(5,000)", Decimal("-5000.00"), Decimal("-5000.00"), "LKR"),
    ("-5000", Decimal("-5000.00"), Decimal("-5000.00"), "LKR"),
    ("(USD 40)", Decimal("-40.00"), Decimal("-40.00"), "USD"),
    ("(-300)", Decimal("300.00"), Decimal("300.00"), "LKR"),
    ("(-Rs. 300)", Decimal("300.00"), Decimal("300.00"), "LKR"),
    ("usd 40", Decimal("40.00"), Decimal("40.00"), "LKR"),
    ("USD Rs. 40", Decimal("40.00"), Decimal("40.00"), "LKR"),
    ("5K", Decimal("5.00"), Decimal("5.00"), "LKR"),
    (" USD 2.005\t", Decimal("2.01"), Decimal("2005.00"), "USD"),
    ("USD (40)", None, None, None),
    ("78%", None, None, None),
    ("2M", None, None, None),
    ("EUR 9", None, None, None),
    ("N/A", None, None, None),
    ("—", None, None, None),
    ("tbc", None, None, None),
    ("", None, None, None),
    (None, None, None, None),
]


def test_parse_money(spark):
    df = spark.createDataFrame([(c[0],) for c in MONEY_CASES], "v string")
    value, currency = parse_money("v")
    reference, _ = parse_money("v", keep_decimal_point=False)
    got = df.select(value.alias("a"), reference.alias("b"), currency.alias("c")).collect()
    for case, row in zip(MONEY_CASES, got):
        assert (row.a, row.b, row.c) == case[1:], case[0]


PERIOD_CASES = [
    ("2021-03-04", 20210304),
    ("2021-03-04 00:00:00", 20210304),
    ("2021/3/4", 20210304),
    ("03/04/2021", 20210304),
    ("4-Mar-2021", 20210304),
    ("20210304", 20210304),
    ("2021-03", 20210301),
    ("2021/03", 20210301),
    ("03/2021", 20210301),
    ("Mar 2021", 20210301),
    ("March 2021", 20210301),
    ("march 2021", 20210301),
    ("MAR-2021", 20210301),
    ("25/04/2021", 20210425),
    (" \t2020-02-29 ", 20200229),
    ("2021-02-29", None),
    ("2021-02-30", None),
    ("31/04/2021", None),
    ("2021-03-04 24:00:00", None),
    ("March-2021", None),
    ("TBC", None),
    ("Q1 2019", None),
    ("", None),
    (None, None),
]


def test_parse_period(spark):
    got = _one_col(spark, [c[0] for c in PERIOD_CASES], parse_period)
    assert got == [c[1] for c in PERIOD_CASES]


COUNT_CASES = [
    # raw, airport-passenger rule, plain-count rule
    ("1,234", 1234, 1234),
    ("12.0", 12, 12),
    ("12A", 12, None),
    ("1/2", 12, None),
    ("-5", -5, -5),
    ("+7", 7, 7),
    (" 42 ", 42, 42),
    ("N/A", None, None),
    ("n/a", None, None),
    ("—", None, None),
    ("", None, None),
    ("12.5", None, None),
    ("1e3", None, None),
    ("99999999999999999999", None, None),
    ("0042", 42, 42),
    ("42\u2028", 42, 42),
    ("٤٢", None, None),
]


def test_parse_counts(spark):
    values = [c[0] for c in COUNT_CASES]
    assert _one_col(spark, values, lambda c: parse_whole_number(c, PASSENGER_JUNK)) == [c[1] for c in COUNT_CASES]
    assert _one_col(spark, values, lambda c: parse_whole_number(c, COUNT_JUNK)) == [c[2] for c in COUNT_CASES]
    assert _one_col(spark, ["180", "1,800", "320.0", "nan"], lambda c: parse_whole_number(clean_text(c), "", "int")) == [
        180,
        None,
        320,
        None,
    ]


@pytest.mark.parametrize(
    "marker,cases",
    [
        ("x", [("2021x", 2021), ("202x", 202), ("2021X", None), ("2021a", None), ("FY2021", None), ("2021.0", None), ("+2021", 2021), (" 2000 ", 2000), ("", None)]),
        ("a", [("2021a", 2021), ("2021x", None), ("2021e", None), ("2021 (est)", None)]),
    ],
)
def test_parse_years(spark, marker, cases):
    got = _one_col(spark, [c[0] for c in cases], lambda c: parse_marked_year(c, marker))
    assert got == [c[1] for c in cases]


def test_clean_text(spark):
    got = _one_col(spark, ["\tap1 ", " ", "nan", "NaN", " Élan　", None], clean_text)
    assert got == ["ap1", None, None, "NaN", "Élan", None]


def test_calendar_of_annual_and_odd_keys(spark):
    df = spark.createDataFrame([(2023,), (202,)], "year int").select(annual_date_key("year").alias("k"))
    rows = df.select(*calendar_columns("k")).orderBy("date_key").collect()
    assert rows[0].date_key == 2020101 and str(rows[0].full_date) == "0202-01-01"
    assert rows[1].date_key == 20230101 and rows[1].day_of_week == 1 and rows[1].is_weekend == 1
    assert rows[1].month_name == "January" and rows[1].quarter == 1
