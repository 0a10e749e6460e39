"""CSV text of report tables and the dashboard feeds."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from tillscope.plans import feeds
from tillscope.sinks.exports import csv_text, write_csv


def test_csv_quotes_only_when_needed(spark, workdir):
    df = spark.createDataFrame(
        [("plain", Decimal("1.5")), ("a,b", Decimal("-2")), ('say "x"', Decimal("0")), ("  pad", Decimal("3.456"))],
        "brand string, total_sales decimal(18,4)")
    by_brand = [F.col("brand").asc()]
    write_csv(df.limit(1), by_brand, f"{workdir}/out.csv")
    write_csv(df, by_brand, f"{workdir}/out.csv")  # takes the place of the first
    lines = csv_text(df, by_brand)
    expected = ["brand,total_sales", "  pad,3.46", '"a,b",-2.00', "plain,1.50", '"say ""x""",0.00']
    assert [r.line for r in lines.orderBy("line_no").collect()] == expected
    assert [r.value for r in spark.read.text(f"{workdir}/out.csv").collect()] == expected
    assert csv_text(df.limit(0), [F.col("brand")]).count() == 1


def test_dashboard_positions_and_shares(spark):
    provinces = [(f"p{i:02d}", 100 - i) for i in range(12)]
    tables = {
        "province": spark.createDataFrame(provinces, "province string, count bigint"),
        "daily": spark.createDataFrame([("2020-01-02", Decimal("2")), ("2020-01-01", Decimal("1"))],
                                       "date string, total_sales decimal(18,2)"),
        "gender": spark.createDataFrame([("男", 2), ("女", 1)], "gender string, count bigint"),
        "age": spark.createDataFrame([("18-24岁", 1)], "age_group string, count bigint"),
        "brand": spark.createDataFrame([(f"b{i}", Decimal(i), i) for i in range(12)],
                                       "brand string, total_sales decimal(18,2), total_count bigint"),
        "category": spark.createDataFrame([("c1", Decimal("5")), ("c0", Decimal("5")), ("c2", Decimal("1"))],
                                          "category string, total_sales decimal(18,2)"),
    }
    rows = {(r.feed, r.name): r for r in feeds.dashboard_rows(tables).collect()}
    assert sum(1 for f, _ in rows if f == "province_top") == 10
    assert rows[("province_top", "p00")].position == 10 and rows[("province_top", "p09")].position == 1
    assert rows[("daily", "2020-01-01")].position == 1
    assert rows[("gender", "男")].percent == Decimal("66.67")
    assert rows[("gender", "女")].percent == Decimal("33.33")
    assert rows[("brand", "b11")].position == 1 and ("brand", "b1") not in rows
    assert [rows[("category_top", c)].position for c in ("c2", "c0", "c1")] == [1, 2, 3]
    assert rows[("province", "p11")].position is None
