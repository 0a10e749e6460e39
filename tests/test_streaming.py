"""Streams over files that land in batches, with late rows and restarts, end in the batch answers."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of
from tillscope.operators import reports
from tillscope.plans import ingest
from tillscope.sources.tables import csv_lines, purchases
from tillscope.streaming import live_reports
from tillscope.streaming.csv_ingest import StreamingLoad


@pytest.fixture(scope="module")
def log(spark):
    return purchases(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")).cache()


def land(df, folder, parts):
    df.repartition(parts).write.parquet(folder)


@pytest.mark.parametrize("report,batch", [
    ("daily", reports.daily_sales), ("brand", reports.brand_sales), ("province", reports.province_counts)])
def test_live_report_survives_restart_and_late_rows(spark, log, workdir, report, batch):
    landing = f"{workdir}/landing"
    # Newest days land first; older days arrive later, as late rows.
    newer = log.where(F.col("event_time") >= "2021-01-01")
    older = log.where((F.col("event_time") < "2021-01-01") | F.col("event_time").isNull())
    land(newer, f"{landing}/a", 3)
    live_reports.run_until_caught_up(report, spark, landing + "/*", workdir + "/state",
                                     max_files_per_trigger=1)
    land(older, f"{landing}/b", 2)
    live_reports.run_until_caught_up(report, spark, landing + "/*", workdir + "/state",
                                     max_files_per_trigger=1)
    final = live_reports.run_until_caught_up(report, spark, landing + "/*", workdir + "/state")
    assert rows_of(final.collect()) == rows_of(batch(log).collect())


def test_streaming_csv_load_survives_restart(spark, workdir):
    d = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    lines = csv_lines(spark, d)
    names = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    load = StreamingLoad(spark, f"{workdir}/table")
    lines.where(F.col("file_name").isin(names[:2])).repartition(2, "file_name").write.parquet(
        f"{workdir}/landing/first")
    load.run_until_caught_up(f"{workdir}/landing/*", f"{workdir}/ckpt", max_files_per_trigger=1)
    lines.where(~F.col("file_name").isin(names[:2])).repartition(2, "file_name").write.parquet(
        f"{workdir}/landing/second")
    got = load.run_until_caught_up(f"{workdir}/landing/*", f"{workdir}/ckpt", max_files_per_trigger=1)
    assert rows_of(got.collect()) == rows_of(ingest.ingest_sales(spark, d).collect())
