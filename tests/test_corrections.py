"""Reports after a correction of the log equal reports computed anew, and copies of uploads and rows are recognised."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of
from tillscope.operators import reports
from tillscope.operators.corrections import REPORT_COLUMNS, row_changes
from tillscope.operators.parts import in_parts
from tillscope.operators.upload_copies import files_with_copies
from tillscope.plans.corrections import correct_reports, store_reports
from tillscope.schema import FACT_SCHEMA, REPORT_ORDER, REPORTS
from tillscope.sinks.report_store import ReportStore, as_report_rows
from tillscope.sources.tables import purchases
from tillscope.streaming import resent_rows

WHOLE = {"daily": reports.daily_sales, "category": reports.category_sales, "brand": reports.brand_sales,
         "province": reports.province_counts, "gender": reports.gender_distribution, "age": reports.age_distribution}


def report_rows(log):
    return {(r.report, r.key): (r.total_sales, r["count"]) for name, report in WHOLE.items() for r in as_report_rows(name, report(log)).collect()}


def stored_rows(store):
    return {(r.report, r.key): (r.total_sales, r["count"]) for name in REPORT_ORDER for r in as_report_rows(name, store.read(name)).collect()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_two_corrections_in_a_row_leave_the_reports_of_the_new_log(spark, workdir, folder):
    old = purchases(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder))
    cheaper = F.when(F.col("brand") == "norvik", F.col("price") - F.lit("0.0049").cast("decimal(18,4)")).otherwise(F.col("price"))
    first = old.distinct().withColumn("price", cheaper.cast("decimal(18,4)"))
    second = first.where("sex is null or sex != '男'").withColumn("local", F.coalesce("local", F.lit("x")))
    store = ReportStore(spark, f"{workdir}/tables")
    totals = store_reports(old, store, f"{workdir}/totals-0")
    assert stored_rows(store) == report_rows(old)
    before, logs = report_rows(old), [old, first, second]
    for k, (was, now) in enumerate(zip(logs, logs[1:]), 1):
        changed = correct_reports(store, totals, row_changes(was, now), f"{workdir}/totals-{k}", f"correction-{k}")
        totals = spark.read.parquet(f"{workdir}/totals-{k}")
        after = report_rows(now)
        assert stored_rows(store) == after
        moved = {(r.report, r.key): ((r.old_sales, r.old_count), (r.new_sales, r.new_count)) for r in changed.collect()}
        nothing = (None, None)
        assert moved == {k: (before.get(k, nothing), after.get(k, nothing)) for k in {*before, *after} if before.get(k) != after.get(k)}
        before = after


def test_an_unchanged_log_changes_no_report(spark, sf0001, workdir):
    log, store = purchases(spark, sf0001), ReportStore(spark, f"{workdir}/tables")
    totals = store_reports(log, store, f"{workdir}/totals")
    versions = {name: store.commits(name).count() for name in REPORTS}
    assert correct_reports(store, totals, row_changes(log, log), f"{workdir}/after").isEmpty()
    assert {name: store.commits(name).count() for name in REPORTS} == versions


def test_copies_need_every_row_equally_often(spark, sf0001):
    rows = purchases(spark, sf0001).limit(50).checkpoint()
    last = rows.limit(1)
    swapped = last.withColumn("order_id", F.col("product_id")).withColumn("product_id", F.col("order_id"))
    moved_null = last.withColumn("brand", F.lit("x")).withColumn("sex", F.lit(None).cast("string"))
    other_null = last.withColumn("brand", F.lit(None).cast("string")).withColumn("sex", F.lit("x"))
    files = {"b": rows, "a": rows.orderBy(F.desc("price")).withColumn("id", F.lit(0).cast("long")), "c": rows.union(last), "d": rows.union(last).union(last),
             "e": swapped, "f": last, "g": moved_null, "h": other_null}
    table = None
    for name, held in files.items():
        named = held.withColumn("file_name", F.lit(name))
        table = named if table is None else table.unionByName(named)
    assert sorted(tuple(r) for r in files_with_copies(table).collect()) == [("a", "a", 1, 50), ("b", "a", 1, 50)]


def test_copies_in_later_batches_and_after_restarts_are_left_out(spark, odd, workdir):
    log, landing = purchases(spark, odd), f"{workdir}/landing"
    expected = rows_of(log.distinct().collect())
    for part in range(3):  # every row lands three times, in other files each time
        log.repartition(3 + part).write.mode("append").parquet(landing)
        facts = resent_rows.run_until_caught_up(spark, landing, f"{workdir}/live", max_files_per_trigger=2)
        assert rows_of(facts.collect()) == expected
    assert facts.schema == FACT_SCHEMA


def test_changes_that_no_report_reads_are_left_out(spark):
    # Made-up purchases: the second differs from the first only by its order, the third by its brand.
    rows = [(1, None, order, "p", "c", "toys", brand, None, "u", 30, "女", "广东") for order, brand in (("a", "x"), ("b", "x"), ("b", "y"))]
    first, reordered, renamed = (spark.createDataFrame([row], FACT_SCHEMA) for row in rows)
    assert row_changes(first, reordered).count() == 2
    assert row_changes(first, reordered, REPORT_COLUMNS).isEmpty()
    assert {(r.brand, r.times) for r in row_changes(first, renamed, REPORT_COLUMNS).collect()} == {("x", -1), ("y", 1)}


def test_new_rows_are_found_in_parts_of_bounded_size(spark, monkeypatch):
    monkeypatch.setitem(in_parts.__kwdefaults__, "part_rows", 1)
    # Made-up purchases without a day; the batch repeats one of its own and five that are stored.
    rows = [(n, None, None, "p", None, None, None, None, "u", None, "", None) for n in range(20)]
    found = resent_rows.new_rows(spark.createDataFrame(rows + rows[-1:], FACT_SCHEMA), spark.createDataFrame(rows[:5], FACT_SCHEMA))
    assert sorted(r.id for r in found.collect()) == list(range(5, 20))
    assert found.rdd.getNumPartitions() == 26
