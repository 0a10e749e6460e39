"""Reports that follow corrections of the purchase log without reading all of it again.

``store_reports`` computes the six report tables once and keeps exact totals beside them. When the log
is corrected, ``correct_reports`` takes the changed rows alone: it subtracts those that left and adds
those that came, and rewrites only the report rows that this moves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillscope.functions import round_money
from tillscope.operators.corrections import corrected_totals, published_changes, report_totals
from tillscope.schema import REPORT_ORDER, REPORTS, ReportSpec
from tillscope.sinks.report_store import ReportStore


def _measures(spec: ReportSpec, sales: str, count: str) -> list:
    """A report's own columns from a key and its measures."""
    return [F.col("key").alias(spec.key), *([F.col(sales).alias(spec.money)] if spec.money else []),
            *([F.col(count).alias(spec.count)] if spec.count else [])]


def store_reports(log: DataFrame, store: ReportStore, totals_folder: str) -> DataFrame:
    """Write the log's six reports into ``store``, every brand included, and their exact totals to a new folder."""
    report_totals(log).write.parquet(totals_folder)
    totals = log.sparkSession.read.parquet(totals_folder)
    for report in REPORT_ORDER:
        rows = totals.where(F.col("report") == report).withColumn("sales", round_money(F.col("sales")))
        store.write(report, rows.select(*_measures(REPORTS[report], "sales", "rows")))
    return totals


def correct_reports(store: ReportStore, totals: DataFrame, changes: DataFrame, totals_folder: str,
                    correction_id: str | None = None) -> DataFrame:
    """Apply changed log rows (see ``row_changes``) to the stored reports; return the report rows that changed.

    New keys are inserted, moved ones replaced, and keys without rows deleted. The totals for the next correction go to
    the new ``totals_folder``. A correction that was stopped can be run again with the same ``correction_id``
    and the same ``totals``: reports that already have it are left as they are.
    """
    corrected = corrected_totals(totals, changes).checkpoint()
    published = published_changes(corrected).checkpoint()
    touched = {r["report"] for r in published.select("report").distinct().collect()}
    for report in REPORT_ORDER:
        if report not in touched or correction_id and store.applied(report, correction_id):
            continue
        spec, moved = REPORTS[report], published.where(F.col("report") == report)
        gone = moved.select(F.col("key").alias(spec.key))
        exists = F.coalesce("new_sales", F.col("new_count").cast("decimal(20,2)")).isNotNull()
        store.write(report, store.read(report).join(gone, spec.key, "left_anti").unionByName(
            moved.where(exists).select(*_measures(spec, "new_sales", "new_count"))), correction_id)
    kept = totals.join(corrected.select("report", "key"), ["report", "key"], "left_anti").select("report", "key", "sales", "rows")
    kept.unionByName(corrected.where("new_rows > 0").select(
        "report", "key", F.col("new_sales").alias("sales"), F.col("new_rows").alias("rows"))).write.parquet(totals_folder)
    return published
