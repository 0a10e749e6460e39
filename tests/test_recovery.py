"""Stopped loads, streams that share a folder name, exports that replace earlier ones, and faulty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.oracle import rows_of
from tillscope.functions.csvtext import split_csv_line
from tillscope.operators.joins import materialize_small
from tillscope.operators.ranking import share_of_total
from tillscope.plans import ingest
from tillscope.sinks.fact_table import load_fact_table
from tillscope.sinks.report_store import ReportStore
from tillscope.sources.tables import csv_lines, purchases
from tillscope.streaming import live_reports
from tillscope.streaming.csv_ingest import StreamingLoad


def test_load_runs_again_over_part_files_without_a_catalog_entry(spark, workdir, sf0001):
    rows = purchases(spark, sf0001).limit(20).cache()
    rows.limit(3).write.parquet(f"{workdir}/db/purchases")  # left by a killed load
    for _ in range(2):
        table = load_fact_table(rows, "recovery", "purchases", f"{workdir}/db")
        assert rows_of(table.collect()) == rows_of(rows.collect())


def test_rejected_files_are_listed_with_their_names(spark, workdir):
    lines = spark.createDataFrame(
        [("good", 1, b"id,event_time,order_id,product_id"), ("good", 2, b"1,2020-01-01,a,b"),
         ("bad", 1, b"id,event_time,order_id,channel"), ("bad", 2, b"1,2020-01-01,a,b")],
        "file_name string, line_no long, line binary")
    assert ingest.ingest(spark, lines, "rejections", location=f"{workdir}/db").count() == 1
    listed = spark.table("rejections.purchases_rejected").collect()
    assert [(r.file_name, r.missing, r.unknown) for r in listed] == [("bad", ["product_id"], ["channel"])]


def test_streams_with_equal_folder_names_both_load(spark, workdir, sf0001):
    lines = csv_lines(spark, sf0001)
    names = sorted(r[0] for r in lines.select("file_name").distinct().collect())
    load = StreamingLoad(spark, f"{workdir}/table")
    for part, chosen in (("a", F.col("file_name") == names[0]), ("b", F.col("file_name") != names[0])):
        lines.where(chosen).coalesce(1).write.parquet(f"{workdir}/{part}/landing")
        got = load.run_until_caught_up(f"{workdir}/{part}/landing", f"{workdir}/{part}/checkpoint")
    assert rows_of(got.collect()) == rows_of(ingest.ingest_sales(spark, sf0001).collect())


def test_live_reports_with_equal_folder_names_both_count(spark, workdir, sf0001):
    store = ReportStore(spark, f"{workdir}/tables")
    for province, part in (("north", "a"), ("south", "b")):
        purchases(spark, sf0001).limit(5).withColumn("local", F.lit(province)).write.parquet(f"{workdir}/{part}/in")
        stream = live_reports.purchase_stream(spark, f"{workdir}/{part}/in")
        live_reports.maintain("province", stream, store, f"{workdir}/{part}/checkpoint").awaitTermination()
    assert sorted(map(tuple, store.read("province").collect())) == [("north", 5), ("south", 5)]


def test_a_table_with_a_wrong_column_is_not_taken_for_absent(spark, workdir):
    spark.createDataFrame([("x", 1)], "region string, count long").write.parquet(f"{workdir}/base")
    store = ReportStore(spark, f"{workdir}/tables", {"province": f"{workdir}/base"})
    with pytest.raises(AnalysisException):
        store.ensure("province")
    assert not os.path.exists(f"{workdir}/tables")


def test_normalised_uploads_read_back_whole_in_parts(spark, workdir, sf0001, monkeypatch):
    monkeypatch.setattr(ingest, "PART_LINES", 100)
    lines = csv_lines(spark, sf0001)
    ingest.normalize(lines, f"{workdir}/out")
    read = spark.read.option("header", True).option("mode", "PERMISSIVE").text(f"{workdir}/out")
    parts = read.select("file_name", "part").distinct().count()
    assert parts > read.select("file_name").distinct().count()
    assert read.count() - parts == lines.where("line_no > 1").count()
    assert read.where("value like 'id,%'").count() == parts


def test_an_unclosed_quote_runs_to_the_end_of_the_line(spark):
    lines = ['a,"b,c', 'a,"b,c",d', '"a""b",c', '', '"', 'a,b"']
    got = spark.createDataFrame([(x,) for x in lines], "line string").select(split_csv_line(F.col("line"))).collect()
    assert [r[0] for r in got] == [["a", '"b,c'], ["a", "b,c", "d"], ['a"b', "c"], [""], ['"'], ["a", 'b"']]


def test_shares_of_nothing_are_null(spark):
    zeros = spark.createDataFrame([("a", 0), ("b", 0)], "name string, count long")
    assert [r.percent for r in share_of_total(zeros).collect()] == [None, None]


def test_side_tables_are_broadcast_only_within_the_bound(spark):
    side = spark.range(100)
    for bound, wanted in ((1 << 20, True), (100, False)):
        plan = materialize_small(side, bound)._jdf.queryExecution().analyzed().toString()
        assert ("ResolvedHint" in plan) is wanted
