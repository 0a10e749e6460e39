"""Live daily sales, brand totals and province counts over a stream of purchase rows.

Each report is a streaming aggregation without a watermark: its state holds
one running exact total per key (days, brands, provinces), so a row for a
long-past day still adds to that day and nothing is dropped as late. In
update mode every micro-batch emits only the keys it changed, with their
running totals; ``foreachBatch`` merges them into the keyed report table.
The merge is committed with the batch id, so a batch replayed after a
restart is skipped, and the stream's checkpoint restores the state, so a
restart never counts a row twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tillscope import session
from tillscope.functions import day_key, round_money
from tillscope.operators import reports
from tillscope.operators.reports import EXACT
from tillscope.schema import FACT_SCHEMA, REPORTS
from tillscope.sinks.report_store import ReportStore

# Streaming aggregate of each live report, and how its running totals are published.
LIVE: dict[str, tuple[Callable[[DataFrame], DataFrame], Callable[[DataFrame], DataFrame]]] = {
    "daily": (
        reports.daily_totals,
        lambda t: t.select(day_key(F.col("event_time")).alias("date"),
                           round_money(F.col(EXACT)).alias("total_sales")),
    ),
    "brand": (
        reports.brand_totals,
        lambda t: t.select("brand", round_money(F.col(EXACT)).alias("total_sales"), "total_count"),
    ),
    "province": (
        reports.province_counts,
        lambda t: t.select("province", "count"),
    ),
}


def purchase_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Purchase rows read as a stream from Parquet files under ``source`` (a folder or a glob)."""
    session.prepare(spark)
    reader = spark.readStream.schema(FACT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def maintain(report: str, stream: DataFrame, store: ReportStore, checkpoint_dir: str,
             available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Start keeping ``report`` (daily, brand or province) up to date in ``store``."""
    aggregate, publish = LIVE[report]

    def merge_batch(changed: DataFrame, batch_id: int) -> None:
        batch_key = f"{session.stream_id(changed.sparkSession, checkpoint_dir)}:{batch_id}"
        if store.applied(report, batch_key):
            return
        fresh = publish(changed).persist()
        try:
            if not fresh.isEmpty():
                store.upsert(report, fresh, refresh_id=batch_key, check_keys=False)
        finally:
            fresh.unpersist()

    writer = (aggregate(stream).writeStream.outputMode("update").foreachBatch(merge_batch)
              .option("checkpointLocation", checkpoint_dir))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_until_caught_up(report: str, spark: SparkSession, source: str, root: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Process everything that has landed under ``source`` and return the maintained table."""
    store = ReportStore(spark, f"{root}/tables")
    stream = purchase_stream(spark, source, max_files_per_trigger)
    query = maintain(report, stream, store, f"{root}/checkpoints/{report}")
    query.awaitTermination()
    table = store.read(report)
    return table if table is not None else spark.createDataFrame([], REPORTS[report].schema)


def _purchases_glob(data_dir: str) -> str:
    # A glob, not a file path: a file stream source needs a folder or a pattern.
    return f"{data_dir.rstrip('/')}/{{purchases.parquet}}"


def streaming_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales kept by a stream over the purchase log, read after it has caught up."""
    root = session.new_run_folder(spark, "live-daily")
    return run_until_caught_up("daily", spark, _purchases_glob(data_dir), root)


def streaming_brand_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every brand's sales total and row count kept by a stream over the purchase log."""
    root = session.new_run_folder(spark, "live-brand")
    return run_until_caught_up("brand", spark, _purchases_glob(data_dir), root)


def streaming_province_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows per province kept by a stream over the purchase log."""
    root = session.new_run_folder(spark, "live-province")
    return run_until_caught_up("province", spark, _purchases_glob(data_dir), root)
