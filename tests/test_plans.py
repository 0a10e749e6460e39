"""Physical plans: pruned and filtered scans, top-k without a full sort, no Python in the hot path."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tillscope.plans import ingest, reports
from tillscope.sources.tables import csv_lines


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def d():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def test_report_scans_are_pruned_and_filtered(spark, d):
    p = plan(reports.daily_sales(spark, d))
    assert "PushedFilters: [IsNotNull(event_time), IsNotNull(price)]" in p
    assert "ReadSchema: struct<event_time:date,price:decimal(18,4)>" in p


def test_top_brands_is_take_ordered(spark, d):
    p = plan(reports.top_brands(spark, d))
    assert "TakeOrderedAndProject" in p
    assert "partial_sum" in p


@pytest.mark.parametrize("name", ["daily_sales", "brand_sales", "category_level_sales", "approx_top_brands",
                                  "distinct_users_by_province", "sort_by_measure"])
def test_reports_run_without_python_udfs(spark, d, name):
    p = plan(getattr(reports, name)(spark, d))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_upload_lines_join_broadcasts_the_file_table(spark, d):
    p = plan(ingest.csv_scan(spark, d))
    assert "BroadcastHashJoin" in p
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def optimized(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_quarantine_filter_stays_above_the_reasons(spark, d):
    p = optimized(ingest.quarantine(csv_lines(spark, d)))
    assert p.index("Filter isnotnull(reason") < p.index("CollectMetrics")
