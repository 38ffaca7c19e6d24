"""Column expressions on small rows built here, odd values included."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from dimforge.functions import (
    blank_to_null,
    exact_money_sum,
    parse_date_text,
    round_half_away,
    surrogate_key,
    trim_spaces,
    upper_text,
)
from dimforge.operators.calendar import date_dimension


def test_trim_strips_space_separators_but_keeps_tabs(spark):
    rows = [("  x\t",), ("　a b ",), ("",), ("   ",), (None,), ("\tkept\t",)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(trim_spaces("s")).collect()]
    assert got == ["x\t", "a b", "", "", None, "\tkept\t"]
    assert [r[0] for r in df.select(blank_to_null("s")).collect()] == ["x\t", "a b", None, None, None, "\tkept\t"]


def test_upper_keeps_one_character_per_character(spark):
    df = spark.createDataFrame([("straße",), (" türkiye",), ("Côte d'Ivoire",), (None,)], "s string")
    assert [r[0] for r in df.select(upper_text("s")).collect()] == ["STRAẞE", " TÜRKIYE", "CÔTE D'IVOIRE", None]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("05/08/2024", dt.date(2024, 5, 8)),
        ("5/8/24", dt.date(2024, 5, 8)),
        ("8-May-24", dt.date(2024, 5, 8)),
        ("8-MAY-24", dt.date(2024, 5, 8)),
        ("8-may-24", dt.date(2024, 5, 8)),
        ("9-Mar-97", dt.date(1997, 3, 9)),
        ("1/1/68", dt.date(2068, 1, 1)),
        ("1/1/69", dt.date(1969, 1, 1)),
        ("12/31/99", dt.date(1999, 12, 31)),
        ("2/29/00", dt.date(2000, 2, 29)),
        ("2/30/2021", None),
        ("2/29/2023", None),
        ("2021-03-04", None),
        (" 5/8/24", None),
        ("5/8/24 ", None),
        ("n/a", None),
        ("", None),
        (None, None),
        ("13/1/2024", None),
        ("1/1/20245", None),
    ],
)
def test_extract_date_spellings(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_date_text("s")).collect()[0][0] == expected


def test_round_half_away_decides_on_the_scaled_double(spark):
    values = [1.005, 0.285, 2.675, 0.125, -0.125, -1.005, 0.0, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert got == [1.0, 0.28, 2.68, 0.13, -0.13, -1.0, 0.0, None]


def test_exact_money_sum_is_order_independent_and_null_aware(spark):
    df = spark.createDataFrame([("a", 0.1), ("a", 0.2), ("a", None), ("b", None)], "k string, x double")
    got = dict(df.groupBy("k").agg(exact_money_sum("x")).collect())
    assert got == {"a": 0.3, "b": None}


def test_surrogate_key_hashes_text_of_parts(spark):
    df = spark.createDataFrame([(7, dt.date(2021, 3, 4), 1), (None, dt.date(2021, 3, 4), 1)], "a bigint, d date, b int")
    got = [r[0] for r in df.select(surrogate_key("a", "d", "b")).collect()]
    assert got[0] == hashlib.md5(b"7|2021-03-04|1").hexdigest() == "fce7e48df0a52c099beba2ae35da8c94"
    assert got[1] is None


def test_calendar_attributes(spark):
    cal = date_dimension(spark, "2021-03-01", "2021-03-31")
    sunday = cal.where(F.col("date_key") == F.lit(dt.date(2021, 3, 7))).collect()[0]
    assert (sunday.day_of_week, sunday.day_name, sunday.month_name, sunday.year_quarter) == (0, "Sunday", "March", "2021-Q1")
    assert cal.count() == 31
    assert date_dimension(spark, "2023-01-01", "2025-12-31").count() == 1096
    with pytest.raises(ValueError):
        date_dimension(spark, "2021-03-02", "2021-03-01")


def test_round_whole_matches_decimal_rounding(spark):
    from dimforge.functions.numeric import round_whole

    tricky = [0.5, -0.5, 1.5, 2.5, -2.5, 0.49999999999999994, -0.49999999999999994, 100.49999999999999, 267.5, -0.4]
    tricky += [4503599627370495.5, 1e300, -1e300, 0.0, -0.0, None]
    df = spark.createDataFrame([(x,) for x in tricky], "x double").union(
        spark.range(20000).select(((F.rand(11) - 0.5) * 2e6).alias("x"))
    ).union(spark.range(20000).select((F.floor((F.rand(5) - 0.5) * 4e5) / 200).alias("x")))
    diff = df.where(~F.round("x", 0).eqNullSafe(round_whole("x")))
    assert diff.count() == 0
    zeros = {r[0] for r in df.select(round_whole("x").cast("string")).where("x > -0.5 and x < 0.5").collect()}
    assert zeros == {"0.0"}


def test_top_customers_merges_namesakes_and_drops_unknown_customers(spark):
    from dimforge.plans.analytics import top_customers_by_sales

    # Made-up sales: customers 1 and 2 share a name; customer 9 is unknown; one amount is NULL.
    sales = spark.createDataFrame(
        [(1, 10.0), (2, 5.5), (3, 12.0), (9, 100.0), (3, None), (4, 1.0)], "customer_id bigint, amount_dollars double"
    )
    customers = spark.createDataFrame(
        [(1, "Same"), (2, "Same"), (3, "Other"), (4, None)], "customer_id bigint, customer_name string"
    )
    got = [tuple(r) for r in top_customers_by_sales(sales, customers, n=2).collect()]
    assert sorted(got) == [("Other", 12.0), ("Same", 15.5)]


def test_upper_keeps_the_length_of_every_text(spark):
    from dimforge.functions.text import EXPANDING, upper_text

    text = "aé€𐐨z" + EXPANDING
    rows = spark.createDataFrame([(text,), (None,), ("",)], "t string").select(upper_text("t").alias("u")).collect()
    assert [r.u and len(r.u) for r in rows] == [len(text), None, ""]
    got = dict(zip(text, rows[0].u, strict=True))
    assert [got[c] for c in "aéßŉﬁǰΐᾳև"] == [*"AÉẞŉﬁǰΐᾼև"]
