"""Report refresh: compute the six reports, merge them into the keyed tables, export them.

A refresh computes each fresh report once from the purchase log (a small
aggregate, checkpointed so the upsert, the export and the caller all reuse
it), merges it into its stored table with a versioned upsert and writes a
CSV export in the report's order. Each report is committed with the
refresh's id, so rerunning a refresh that stopped partway skips the reports
already merged and finishes the rest; since an upsert replaces measures by
key and never deletes, the end state equals one uninterrupted refresh.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillscope import session
from tillscope.functions import round_money
from tillscope.operators import reports
from tillscope.operators.ranking import top_k, with_position
from tillscope.operators.reports import EXACT
from tillscope.schema import REPORT_ORDER, REPORTS
from tillscope.sinks.exports import csv_text, write_csv, write_record
from tillscope.sinks.report_store import ReportStore, as_report_rows
from tillscope.sources.tables import purchases, stored_paths

TOP_BRANDS = 10


def fresh_brand_top(p: DataFrame) -> DataFrame:
    """The ten best-selling brands with rank 0..9 (exact sum descending, brand ascending)."""
    order = [F.col(EXACT).desc(), F.col("brand").asc()]
    best = with_position(top_k(reports.brand_totals(p), TOP_BRANDS, order), order, name="rank")
    return best.select("brand", round_money(F.col(EXACT)).alias("total_sales"), "total_count",
                       (F.col("rank") - 1).cast("int").alias("rank"))


# Fresh rows of each report, computed from the purchase log.
FRESH: dict[str, Callable[[DataFrame], DataFrame]] = {
    "daily": reports.daily_sales,
    "category": reports.category_sales,
    "brand": fresh_brand_top,
    "province": reports.province_counts,
    "gender": reports.gender_distribution,
    "age": reports.age_distribution,
}


def export_order(report: str) -> list[Column]:
    """The order in which a report is exported and charted."""
    key = REPORTS[report].key
    if report == "brand":
        return [F.col("rank").asc()]
    if report in ("province", "gender"):
        return [F.col("count").desc(), F.col(key).asc()]
    return [F.col(key).asc()]


def run_report(spark: SparkSession, log: DataFrame, store: ReportStore, report: str,
               export_dir: str | None, refresh_id: str | None = None,
               rows_read: Callable[[], int] | None = None) -> DataFrame:
    """Compute one report, merge it into its stored table and export it; return the fresh rows.

    The export folder also receives an audit record: rows read and rows
    counted for the count reports, and the grand total for the daily report.
    ``rows_read`` gives the log's row count when a caller already has it.
    """
    spec = REPORTS[report]
    if report == "daily":
        totals = reports.daily_totals(log).checkpoint(eager=True)
        fresh = totals.select(F.date_format("event_time", "yyyy-MM-dd").alias("date"),
                              round_money(F.col(EXACT)).alias("total_sales"))
        audit = totals.agg(round_money(F.coalesce(F.sum(EXACT), F.lit(0))).alias("total_sales"))
    else:
        fresh = FRESH[report](log).checkpoint(eager=True)
        audit = None
        if spec.count:
            audit = fresh.agg(F.coalesce(F.sum(spec.count), F.lit(0)).alias("rows_counted")).select(
                F.lit(rows_read() if rows_read else log.count()).alias("rows_read"), "rows_counted")
    if refresh_id is None or not store.applied(report, refresh_id):
        store.upsert(report, fresh.select(*spec.columns), refresh_id, check_keys=False)
    if export_dir:
        write_csv(fresh, export_order(report), f"{export_dir}/{spec.table}.csv", spec.columns)
        if audit is not None:
            write_record(audit, f"{export_dir}/{spec.table}.audit.json")
    return fresh


def refresh(spark: SparkSession, log: DataFrame, store: ReportStore, export_dir: str | None,
            refresh_id: str | None = None, only: tuple[str, ...] = REPORT_ORDER) -> DataFrame:
    """Run the reports in ``only`` (default all six): create, merge, export.

    Returns the fresh rows of every report in the common (report, key,
    total_sales, count) shape.
    """
    refresh_id = refresh_id or uuid.uuid4().hex
    for report in only:
        store.ensure(report)
    counted: list[int] = []

    def rows_read() -> int:
        if not counted:
            counted.append(log.count())
        return counted[0]

    out = None
    for report in only:
        fresh = as_report_rows(report, run_report(spark, log, store, report, export_dir, refresh_id,
                                                  rows_read))
        out = fresh if out is None else out.unionByName(fresh)
    return out


def store_rows(store: ReportStore, only: tuple[str, ...] = REPORT_ORDER) -> DataFrame:
    """Every row of the stored tables in the common (report, key, total_sales, count) shape."""
    out = None
    for report in only:
        table = store.read(report)
        if table is None:
            continue
        rows = as_report_rows(report, table)
        out = rows if out is None else out.unionByName(rows)
    return out


# -- queries over a data folder -------------------------------------------------------

def _store(spark: SparkSession, data_dir: str, label: str) -> tuple[ReportStore, str]:
    run = session.new_run_folder(spark, label)
    return ReportStore(spark, f"{run}/tables", stored_paths(data_dir)), f"{run}/exports"


def _job(report: str, spark: SparkSession, data_dir: str) -> DataFrame:
    store, exports = _store(spark, data_dir, f"{report}-job")
    store.ensure(report)
    return run_report(spark, purchases(spark, data_dir), store, report, exports)


def daily_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales merged into the daily table and exported by date, with the grand total."""
    return _job("daily", spark, data_dir)


def category_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category sales merged into the category table and exported by category."""
    return _job("category", spark, data_dir)


def brand_sales_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling brands merged into the brand table and exported in rank order."""
    return _job("brand", spark, data_dir)


def province_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province counts merged into the province table and exported largest first."""
    return _job("province", spark, data_dir)


def gender_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender counts merged into the gender table and exported largest first."""
    return _job("gender", spark, data_dir)


def age_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age-band counts merged into the age table and exported by band label."""
    return _job("age", spark, data_dir)


def refresh_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six reports in one refresh over the stored tables of the data folder."""
    store, exports = _store(spark, data_dir, "refresh")
    return refresh(spark, purchases(spark, data_dir), store, exports)


def report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six stored tables after merging one refresh's fresh rows into them."""
    store, _ = _store(spark, data_dir, "upsert")
    refresh(spark, purchases(spark, data_dir), store, None)
    return store_rows(store)


def ensure_report_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create any absent report table (existing ones keep their rows); row count per table."""
    store, _ = _store(spark, data_dir, "ensure")
    out = None
    for report in REPORT_ORDER:
        store.ensure(report)
        n = store.read(report).count()
        row = spark.createDataFrame([(REPORTS[report].table, n)], "table string, rows bigint")
        out = row if out is None else out.unionByName(row)
    return out


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored report table as CSV lines ordered by key; one file per table is written."""
    store, exports = _store(spark, data_dir, "csv-export")
    out = None
    for report in REPORT_ORDER:
        spec = REPORTS[report]
        table, by_key = store.read(report), [F.col(spec.key).asc()]
        write_csv(table, by_key, f"{exports}/{spec.table}.csv")
        rows = csv_text(table, by_key).select(F.lit(spec.table).alias("table"), "line_no", "line")
        out = rows if out is None else out.unionByName(rows)
    return out

