"""An append-only table whose appends are committed once per batch id.

Layout under the table root::

    <root>/batches/<batch id>-<attempt>/   Parquet files of one appended batch
    <root>/commits/                        one row per committed batch: batch_id, folder

An append first writes its rows into a folder of its own and then records
the commit. A batch id that already has a commit is skipped, so replaying a
batch after a failure (as a restarted stream does) adds nothing twice, and
an attempt that failed before its commit is never read. Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql import types as T

from tillscope import session

_COMMITS = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("folder", T.StringType()),
])


class BatchAppendTable:
    """Rows appended batch by batch, each batch id at most once."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    def _commits(self) -> DataFrame | None:
        return session.read_if_present(self.spark, f"{self.root}/commits", _COMMITS)

    def committed(self, batch_id: str) -> bool:
        log = self._commits()
        return log is not None and not log.where(F.col("batch_id") == batch_id).isEmpty()

    def append(self, batch_id: str, rows: DataFrame) -> bool:
        """Append ``rows`` as batch ``batch_id`` unless that batch is already committed."""
        if self.committed(batch_id):
            return False
        folder = f"{self.root}/batches/{batch_id}-{uuid.uuid4().hex[:8]}"
        rows.select([F.col(f.name).cast(f.dataType) for f in self.schema.fields]) \
            .write.mode("errorifexists").parquet(folder)
        self.spark.createDataFrame([(batch_id, folder)], _COMMITS).coalesce(1) \
            .write.mode("append").parquet(f"{self.root}/commits")
        return True

    def read(self) -> DataFrame:
        """All committed rows (the first commit of each batch id)."""
        log = self._commits()
        if log is None:
            return self.spark.createDataFrame([], self.schema)
        folders = sorted({r["folder"] for r in log.groupBy("batch_id").agg(
            F.min("folder").alias("folder")).collect()})
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*folders)
