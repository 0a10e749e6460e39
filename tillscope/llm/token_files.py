"""Token ids in Parquet files that can be read selectively.

Documents are tokenised whole and written in ascending id order, one row each:
the ids as a list column with dictionary encoding (two bytes an id), the small
metadata columns with delta encoding, in row groups and pages of set sizes with
page indexes. A reader takes only the columns it asks for, and for a range of
documents or positions only the pages that hold it.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tillscope import session
from tillscope.llm.bpe import GenerationCache, WordTokenizer, map_words, per_process, vocabulary_path
from tillscope.llm.texts import slices, table_path
from tillscope.operators.joins import materialize_small

END_ID = 1
# Documents' text per file, and the files' layout.
FILE_BYTES = 64 << 20
LAYOUT = {
    "parquet.writer.version": "v2",
    "parquet.block.size": str(32 << 20),
    "parquet.page.size": str(256 << 10),
    "parquet.page.row.count.limit": "2000",
    "parquet.enable.dictionary": "false",
    "parquet.enable.dictionary#ids.list.element": "true",
    "compression": "zstd",
}


class WordIds(GenerationCache):
    """Words' ids as the bytes of 32-bit integers."""

    def __init__(self, path: str):
        super().__init__(WordTokenizer(path).ids)


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, doc_id: str = "doc_id",
                      text: str = "text", end_id: int = END_ID) -> None:
    """Tokenise every whole text, append ``end_id``, and write the files to the new ``folder``.

    Columns: the id, ``file`` (number of the task that wrote the row), ``start``
    (ids before the document in its file), ``n_tokens`` and ``ids``. A NULL text is
    the empty text: just the end id. Rows with a NULL id come first.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    named = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    size = named.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    files = max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // FILE_BYTES))

    def encode(batches):
        words, start = per_process(WordIds, vocabulary), 0
        number = TaskContext.get().partitionId()
        for batch in batches:
            for part in slices(batch, "text"):
                ids, ends = map_words(part.column("text"), words)
                ids = np.insert(ids, ends[1:], end_id)
                ends = ends + np.arange(len(ends))
                counts = np.diff(ends)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.full(len(counts), number, "int32")),
                     pa.array(start + ends[:-1]), pa.array(counts),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))],
                    names=["doc_id", "file", "start", "n_tokens", "ids"])
                start += int(ends[-1])

    ordered = named.repartitionByRange(files, "doc_id").sortWithinPartitions("doc_id")
    rows = ordered.mapInArrow(encode, f"doc_id {kind}, file int, start long, n_tokens long, ids array<int>")
    rows.withColumnRenamed("doc_id", doc_id).write.options(**LAYOUT).parquet(folder)


def read_tokens(spark: SparkSession, folder: str, columns: list[str], where: Column | str | None = None) -> DataFrame:
    """Chosen columns of chosen documents; both choices reach the Parquet reader."""
    rows = spark.read.parquet(folder)
    return (rows if where is None else rows.where(where)).select(*columns)


def with_global_start(rows: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Turn ``start`` from a position in the document's file into one among the ids of all files."""
    ends = read_tokens(spark, folder, ["file", "start", "n_tokens"]).groupBy("file").agg(
        F.max(F.col("start") + F.col("n_tokens")).alias("held"))
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ends.select("file", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("_offset"))
    return rows.join(materialize_small(offsets), "file").withColumn("start", F.col("start") + F.col("_offset")).drop("_offset")


def token_checksums(spark: SparkSession, folder: str, doc_id: str = "doc_id") -> DataFrame:
    """Each document's position, length and the CRC-32 of its ids, from the files alone."""
    rows = read_tokens(spark, folder, [doc_id, "file", "start", "n_tokens", "ids"])

    def check(batches):
        for batch in batches:
            ids = batch.column("ids")
            flat = memoryview(ids.values.to_numpy()).cast("B")
            ends = ids.offsets.to_numpy().tolist()
            sums = [zlib.crc32(flat[4 * a:4 * b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:4], pa.array(sums, pa.int64())], names=[*batch.schema.names[:4], "ids_crc32"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:4])
    checked = rows.mapInArrow(check, f"{fields}, ids_crc32 long")
    return with_global_start(checked, spark, folder).select(doc_id, "start", "n_tokens", "ids_crc32")


def tokenised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``documents`` as token files and check every document's ids as read back from them."""
    folder = session.new_run_folder(spark, "token-files")
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    write_token_files(docs, folder, vocabulary_path("word_bpe_49k.json"))
    return token_checksums(spark, folder)
