"""Edge cases of the cell rules, the age bands, money text and CSV text."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillscope import functions as fx
from tillscope.functions.csvtext import csv_line_from_array


def one(spark, expr, value, ddl="v string"):
    return spark.createDataFrame([(value,)], ddl).select(expr(F.col("v")).alias("r")).first()["r"]


D = datetime.date

DATES = [
    ("2020-04-24", D(2020, 4, 24), D(2020, 4, 24)),
    ("2020/4/5", D(2020, 4, 5), None),
    ("2020/04/05", D(2020, 4, 5), None),
    ("2020-04-24 11:50:39", D(2020, 4, 24), D(2020, 4, 24)),
    ("2020-04-24T01:00:00+08:00", D(2020, 4, 24), D(2020, 4, 24)),
    ("2020-04-24T23:00:00Z", D(2020, 4, 24), D(2020, 4, 24)),
    ("2020-04-24 11:50:39 UTC", None, D(2020, 4, 24)),
    ("2020-04-24T11:50:39", None, D(2020, 4, 24)),
    ("2020-4-5", None, None),
    ("2021-02-30", None, None),
    ("2021/2/30", None, None),
    ("2021-02-30 10:00:00", None, None),
    ("2020-04-24 24:00:00", None, D(2020, 4, 24)),
    (" 2020-04-24", None, None),
    ("soon", None, None),
    ("", None, None),
]


@pytest.mark.parametrize("age,band", [
    (-1, "18岁以下"), (0, "18岁以下"), (17, "18岁以下"), (18, "18-24岁"), (24, "18-24岁"),
    (25, "25-34岁"), (34, "25-34岁"), (35, "35-44岁"), (44, "35-44岁"), (45, "45-54岁"),
    (54, "45-54岁"), (55, "55-64岁"), (64, "55-64岁"), (65, "65岁以上"), (200, "65岁以上"),
    (None, None),
])
def test_age_band(spark, age, band):
    assert one(spark, fx.age_band, age, "v int") == band


@pytest.mark.parametrize("price,rounded,text", [
    ("1.0050", Decimal("1.01"), "1.01"), ("-1.0050", Decimal("-1.01"), "-1.01"),
    ("0", Decimal("0"), "0.00"), ("-0.0040", Decimal("0"), "0.00"),
    ("9999999.99", Decimal("9999999.99"), "9999999.99"), ("12.3", Decimal("12.3"), "12.30"),
])
def test_money(spark, price, rounded, text):
    df = spark.createDataFrame([(Decimal(price),)], "v decimal(18,4)")
    row = df.select(fx.round_money(F.col("v")).alias("r"), fx.money_text(F.col("v")).alias("t")).first()
    assert row["r"] == rounded and row["t"] == text


@pytest.mark.parametrize("line,fields", [
    ("", [""]),
    ("a,b", ["a", "b"]),
    ("a,", ["a", ""]),
    (",", ["", ""]),
    ('a,"b,c",d', ["a", "b,c", "d"]),
    ('"say ""hi""",x', ['say "hi"', "x"]),
    ('"",1', ["", "1"]),
    (' a , b ', [" a ", " b "]),
    ('"dot, inc",-10.00', ["dot, inc", "-10.00"]),
])
def test_split_csv_line(spark, line, fields):
    assert one(spark, fx.split_csv_line, line) == fields


def test_csv_rendering_round_trips(spark):
    fields = ["plain", "a,b", 'q"q', "line\nbreak", "", " pad "]
    df = spark.createDataFrame([(fields,)], "v array<string>")
    line = df.select(csv_line_from_array(F.col("v")).alias("l")).first()["l"]
    assert line == 'plain,"a,b","q""q","line\nbreak",, pad '
    assert one(spark, fx.split_csv_line, line.replace("\n", " ")) == \
        ["plain", "a,b", 'q"q', "line break", "", " pad "]
