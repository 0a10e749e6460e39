"""A small dirty upload, loaded and reported end to end, in three encodings."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tillscope.operators import reports
from tillscope.operators.ranking import share_of_total
from tillscope.plans import ingest
from tillscope.schema import FACT_COLUMNS, FACT_SCHEMA

# A made-up upload with dirty cells: mixed date forms, padded and empty cells,
# nan tokens, a non-integer id, a quoted brand with a comma, a short line and
# a line with a surplus field.
UPLOAD = """id,event_time,order_id,product_id,category_id,category_code,brand,price,user_id,age,sex,local
0,2020-04-24,o1,p1,c1,electronics.phone,acme,100.10,u1,17,男,广东
1,2020/4/24,o2,p1,c1,electronics.phone, acme ,200.20,u1,18,男,广东
2,2020-04-25 23:59:59,o3,p2,c2,electronics.audio.headphone,bolt,50,u2,24,女,北京
3,2020-04-25T01:00:00+08:00,o4,p3,c3,NaN,bolt,1e2,u3,25,女,上海
4,2020-04-26 10:00:00 UTC,o5,p4,c4,home.kettle,,30.05,u4,64,男,
5,2020-04-26,o6,p4,c4,home.kettle,core,abc,u5,65,nan,北京
x,2020-04-26,o7,p4,c4,home.kettle,"dot, inc",-10.00,u6,24.0,女,广东
7,2020-04-26,o8,p5
8,2020-04-27,o9,p1,c1,electronics.phone,Acme,0,u7,35,男,上海,surplus
"""

ENCODINGS = {
    "gbk": lambda s: s.encode("gbk"),
    "utf8_bom": lambda s: s.encode("utf-8"),
    "utf8": lambda s: s.encode("utf-8"),
}


def lines_frame(spark, text: str, encoding: str, file_name: str = "uploads/golden.csv", crlf=False):
    raw = [ENCODINGS[encoding](line) for line in text.rstrip("\n").split("\n")]
    if encoding == "utf8_bom":
        raw[0] = b"\xef\xbb\xbf" + raw[0]
    if crlf:
        raw = [b + b"\r" for b in raw]
    rows = [(file_name, i + 1, bytearray(b)) for i, b in enumerate(raw)]
    return spark.createDataFrame(rows, "file_name string, line_no bigint, line binary")


@pytest.fixture(scope="module", params=[("gbk", False), ("utf8_bom", True), ("utf8", False)])
def loaded(spark, request, tmp_path_factory):
    encoding, crlf = request.param
    lines = lines_frame(spark, UPLOAD, encoding, crlf=crlf)
    location = str(tmp_path_factory.mktemp("db"))
    db = f"golden_{encoding}"
    return ingest.ingest(spark, lines, db, "purchases", location=location)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_load_keeps_eight_rows_with_nulls(loaded):
    got = {r["order_id"]: r for r in loaded.collect()}
    assert sorted(got) == ["o1", "o2", "o3", "o4", "o5", "o6", "o7", "o9"]
    assert got["o4"]["category_code"] is None
    assert got["o5"]["event_time"] is None and got["o5"]["brand"] is None and got["o5"]["local"] is None
    assert got["o6"]["price"] is None and got["o6"]["sex"] is None
    assert got["o7"]["id"] is None and got["o7"]["age"] is None
    assert got["o7"]["brand"] == "dot, inc"
    assert str(got["o4"]["event_time"]) == "2020-04-25"
    assert loaded.columns == list(FACT_COLUMNS)


def test_reports(loaded):
    assert sorted(rows(reports.daily_sales(loaded))) == [
        ("2020-04-24", Decimal("300.30")), ("2020-04-25", Decimal("150.00")),
        ("2020-04-26", Decimal("-10.00")), ("2020-04-27", Decimal("0.00"))]
    assert sorted(rows(reports.category_sales(loaded))) == [
        ("electronics.audio.headphone", Decimal("50.00")), ("electronics.phone", Decimal("300.30")),
        ("home.kettle", Decimal("20.05"))]
    assert rows(reports.brand_sales(loaded).orderBy(F.col("total_sales").desc(), "brand")) == [
        ("acme", Decimal("300.30"), 2), ("bolt", Decimal("150.00"), 2), ("Acme", Decimal("0.00"), 1),
        ("core", Decimal("0.00"), 1), ("dot, inc", Decimal("-10.00"), 1)]
    assert rows(reports.province_counts(loaded).orderBy(F.col("count").desc(), "province")) == [
        ("广东", 3), ("上海", 2), ("北京", 2)]
    assert rows(reports.gender_distribution(loaded).orderBy(F.col("count").desc())) == [
        ("男", 4), ("女", 3)]
    assert rows(reports.age_distribution(loaded).orderBy("age_group")) == [
        ("18-24岁", 2), ("18岁以下", 1), ("25-34岁", 1), ("35-44岁", 1), ("55-64岁", 1), ("65岁以上", 1)]
    assert rows(reports.sales_grand_total(loaded)) == [(Decimal("440.30"),)]
    assert rows(reports.province_max_count(loaded)) == [(3,)]
    recon = {r["report"]: (r["rows_read"], r["rows_counted"]) for r in
             reports.count_reconciliation(loaded).collect()}
    assert recon["province"] == (8, 7)
    shares = rows(share_of_total(reports.gender_distribution(loaded)).orderBy(F.col("count").desc()))
    assert shares == [("男", 4, Decimal("57.14")), ("女", 3, Decimal("42.86"))]


def test_empty_input_gives_zero_totals(spark):
    empty = spark.createDataFrame([], FACT_SCHEMA)
    assert rows(reports.sales_grand_total(empty)) == [(Decimal("0.00"),)]
    assert rows(reports.province_max_count(empty)) == [(0,)]


def test_rejected_file_and_no_rows_write_nothing(spark, tmp_path):
    header_only = "id,event_time,Price\n1,2020-04-24,3\n"
    lines = lines_frame(spark, header_only, "utf8", "uploads/bad.csv")
    assert ingest.ingest(spark, lines, "golden_nothing", "purchases", location=str(tmp_path)) is None
    assert not spark.catalog.tableExists("golden_nothing.purchases")
