"""Keyed report tables: upsert semantics, failed writes, creation, and resumable refreshes."""

from __future__ import annotations

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of
from tillscope.plans import refresh
from tillscope.schema import FACT_SCHEMA
from tillscope.sinks.report_store import DuplicateKeyError, ReportStore


def counts(spark, pairs):
    return spark.createDataFrame(pairs, "province string, count bigint")


def table(store, report="province"):
    return sorted(tuple(r) for r in store.read(report).collect())


def test_upsert_inserts_replaces_and_keeps(spark, workdir):
    store = ReportStore(spark, workdir)
    store.write("province", counts(spark, [("a", 1), ("b", 2)]))
    store.upsert("province", counts(spark, [("b", 5), ("c", 7)]))
    assert table(store) == [("a", 1), ("b", 5), ("c", 7)]
    store.upsert("province", counts(spark, [("b", 5), ("c", 7)]))
    assert table(store) == [("a", 1), ("b", 5), ("c", 7)]
    store.upsert("province", counts(spark, []))
    assert table(store) == [("a", 1), ("b", 5), ("c", 7)]


def test_keys_compare_exactly(spark, workdir):
    store = ReportStore(spark, workdir)
    store.write("province", counts(spark, [("Electronics.Audio", 1)]))
    store.upsert("province", counts(spark, [("electronics.audio", 2), ("广东 ", 3)]))
    assert table(store) == [("Electronics.Audio", 1), ("electronics.audio", 2), ("广东 ", 3)]


def test_repeated_fresh_key_is_refused(spark, workdir):
    store = ReportStore(spark, workdir)
    with pytest.raises(DuplicateKeyError):
        store.upsert("province", counts(spark, [("a", 1), ("a", 2)]))


def test_failed_write_leaves_old_table_readable(spark, workdir):
    store = ReportStore(spark, workdir)
    store.write("province", counts(spark, [("a", 1)]))
    failing = counts(spark, [("b", 2)]).withColumn(
        "count", F.when(F.col("count") > 0, F.raise_error(F.lit("disk gone"))).cast("bigint"))
    with pytest.raises(Exception):
        store.upsert("province", failing)
    assert table(store) == [("a", 1)]


def test_ensure_creates_only_absent_tables(spark, workdir, sf001):
    import os
    base = os.path.join(sf001, "stored_province_counts.parquet")
    store = ReportStore(spark, workdir, {"province": base})
    assert store.ensure("province") is False
    assert store.read("province").count() == spark.read.parquet(base).count()
    assert store.ensure("gender") is True
    assert store.read("gender").count() == 0
    assert store.read("gender").columns == ["gender", "count"]


def small_log(spark):
    d = datetime.date
    rows = [
        (1, d(2020, 1, 1), "o1", "p", "c", "a.b", "x", Decimal("10.0000"), "u1", 20, "男", "广东"),
        (2, d(2020, 1, 1), "o2", "p", "c", "a", "y", None, "u2", 70, "女", "北京"),
        (3, d(2020, 1, 2), "o3", "p", "c", None, "x", Decimal("-2.5000"), "u1", None, "", None),
        (3, None, "o3", "p", "c", "a", None, Decimal("1.0050"), "u3", 10, None, ""),
    ]
    return spark.createDataFrame(rows, FACT_SCHEMA)


def test_resumed_refresh_equals_one_clean_refresh(spark, workdir):
    log = small_log(spark)
    clean = ReportStore(spark, f"{workdir}/clean")
    clean.write("province", counts(spark, [("old", 9), ("广东", 1)]))
    refresh.refresh(spark, log, clean, f"{workdir}/clean-exports", "r1")

    resumed = ReportStore(spark, f"{workdir}/resumed")
    resumed.write("province", counts(spark, [("old", 9), ("广东", 1)]))
    refresh.refresh(spark, log, resumed, f"{workdir}/stop-exports", "r1", only=("daily", "province"))
    refresh.refresh(spark, log, resumed, f"{workdir}/stop-exports", "r1")
    assert rows_of(refresh.store_rows(resumed).collect()) == rows_of(refresh.store_rows(clean).collect())
    province_commits = resumed.commits("province").where(F.col("refresh_id") == "r1").count()
    assert province_commits == 1


def test_refresh_exports_in_report_order(spark, workdir):
    store = ReportStore(spark, f"{workdir}/tables")
    refresh.refresh(spark, small_log(spark), store, f"{workdir}/exports", "r1")
    province = spark.read.text(f"{workdir}/exports/stored_province_counts.csv").collect()
    assert [r.value for r in province] == ["province,count", "北京,1", "广东,1"]
    brand = [r.value for r in spark.read.text(f"{workdir}/exports/stored_brand_sales.csv").collect()]
    assert brand == ["brand,total_sales,total_count", "x,7.50,2", "y,0.00,1"]
    audit = spark.read.json(f"{workdir}/exports/stored_daily_sales.audit.json").first()
    assert Decimal(str(audit["total_sales"])) == Decimal("7.50")
