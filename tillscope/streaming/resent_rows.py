"""Purchase rows appended as they arrive, re-sent copies left out.

A copy may arrive in the same batch or years later, so no state that expires would do, and state that
never expires would hold the whole log a second time. The fact table itself is what remembers: a copy
has the day of its original, so each batch is compared with the stored rows of its own days alone. Batches are
sorted by day when they are written, which lets the Parquet reader skip the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery

from tillscope import session
from tillscope.operators.parts import in_parts
from tillscope.schema import FACT_COLUMNS, FACT_SCHEMA
from tillscope.sinks.batch_table import BatchAppendTable
from tillscope.streaming.live_reports import _purchases_glob, purchase_stream


def new_rows(batch: DataFrame, facts: DataFrame) -> DataFrame:
    """The distinct rows of ``batch`` that ``facts`` lacks; all columns compare exactly, NULL equal to NULL."""
    first, last, undated, rows = batch.agg(
        F.min("event_time"), F.max("event_time"), F.count_if(F.col("event_time").isNull()), F.count(F.lit(1))).first()
    day = F.col("event_time")
    stored = facts.where(day.between(F.lit(first), F.lit(last)) | (day.isNull() if undated else F.lit(False)))
    # Grouped with the stored rows, those of the batch are shuffled only once.
    both = batch.select(*FACT_COLUMNS, F.lit(True).alias("fresh")).unionByName(stored.select(*FACT_COLUMNS, F.lit(False).alias("fresh")))
    return in_parts(both, *FACT_COLUMNS, count=rows + stored.count()).groupBy(*FACT_COLUMNS).agg(
        F.bool_and("fresh").alias("fresh")).where("fresh").drop("fresh")


def append_new_rows(stream: DataFrame, facts: BatchAppendTable, checkpoint_dir: str) -> StreamingQuery:
    """Start appending the stream's new rows to ``facts``; a batch replayed after a restart adds nothing."""
    def append(batch: DataFrame, batch_id: int) -> None:
        key = f"{session.stream_id(batch.sparkSession, checkpoint_dir)}:{batch_id}"
        if not facts.committed(key):
            facts.append(key, new_rows(batch, facts.read()).sortWithinPartitions("event_time"))

    return stream.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()


def run_until_caught_up(spark: SparkSession, source: str, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append the new rows of everything that has landed under ``source``, and return the fact table."""
    facts = BatchAppendTable(spark, f"{root}/facts", FACT_SCHEMA)
    append_new_rows(purchase_stream(spark, source, max_files_per_trigger), facts, f"{root}/progress").awaitTermination()
    return facts.read()


def streaming_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table after a stream over the purchase log has caught up: each distinct row once."""
    return run_until_caught_up(spark, _purchases_glob(data_dir), session.new_run_folder(spark, "live-facts"))
