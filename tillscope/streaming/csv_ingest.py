"""Continuous CSV loading: uploads land in a folder and are loaded batch by batch.

They land as the CSV files themselves, whose quoted cells may hold line breaks, or
as Parquet files with the lines (``file_name``, ``line_no``, ``line``) of one or more
whole uploads. A micro-batch takes the files that landed since the
last one and runs the same load as the batch job on them: charset
detection, header checks, cleaning and typing. Its rows are appended to the
fact table, and rejected uploads to a rejection table, each committed once
per batch id. The stream's checkpoint records which files were processed,
so a restart skips them and loses none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillscope import session
from tillscope.plans.ingest import loaded_rows, staged_records
from tillscope.schema import FACT_SCHEMA
from tillscope.sinks.batch_table import BatchAppendTable
from tillscope.sources import uploads

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.BinaryType()),
])

# What Spark's source of whole files gives for each.
FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

REJECTED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("missing", T.ArrayType(T.StringType())),
    T.StructField("unknown", T.ArrayType(T.StringType())),
])


class StreamingLoad:
    """The fact table and the rejection table a continuous load appends to."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.facts = BatchAppendTable(spark, f"{self.root}/facts", FACT_SCHEMA)
        self.rejected = BatchAppendTable(spark, f"{self.root}/rejected", REJECTED_SCHEMA)

    def load_batch(self, lines: DataFrame, batch_key: str, cut_off: DataFrame | None = None) -> None:
        prof = uploads.profiles(lines)
        rows = loaded_rows(uploads.data_lines(lines, file_table=prof))
        self.facts.append(batch_key, rows)
        rejected = prof.where(~F.col("accepted")).select("file_name", "missing", "unknown")
        if cut_off is not None:
            rejected = rejected.unionByName(cut_off, allowMissingColumns=True)
        self.rejected.append(batch_key, rejected)

    def start(self, landing: str, checkpoint_dir: str, max_files_per_trigger: int | None = None,
              available_now: bool = True, processing_time: str | None = None,
              csv_files: bool = False) -> StreamingQuery:
        """Start loading every Parquet line file, or with ``csv_files`` every CSV file, that lands under ``landing``."""
        session.prepare(self.spark)
        reader = self.spark.readStream.schema(FILE_SCHEMA if csv_files else LINE_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

        def each_batch(landed: DataFrame, batch_id: int) -> None:
            batch = landed.persist()
            try:
                lines, cut_off = staged_records(
                    batch.withColumnRenamed("path", "file_name")) if csv_files else (batch, None)
                self.load_batch(lines, f"{session.stream_id(self.spark, checkpoint_dir)}:{batch_id}", cut_off)
            finally:
                batch.unpersist()

        source = reader.format("binaryFile" if csv_files else "parquet").load(landing)
        writer = (source.writeStream.foreachBatch(each_batch)
                  .option("checkpointLocation", checkpoint_dir))
        if processing_time:
            writer = writer.trigger(processingTime=processing_time)
        elif available_now:
            writer = writer.trigger(availableNow=True)
        return writer.start()

    def run_until_caught_up(self, landing: str, checkpoint_dir: str,
                            max_files_per_trigger: int | None = None, csv_files: bool = False) -> DataFrame:
        """Load everything that has landed so far and return the fact table's rows."""
        self.start(landing, checkpoint_dir, max_files_per_trigger, csv_files=csv_files).awaitTermination()
        return self.facts.read()
