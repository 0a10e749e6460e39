"""Packs tokenised documents into training sequences of one length with hardly any padding.

Documents longer than a sequence are cut into whole sequences and a rest. Pieces of equal
length are interchangeable, so a plan over the histogram of lengths (see
``packing_plan``) is enough to place them all: a distributed sort ranks the pieces of each length,
and a piece's rank gives its sequence and offset. What the plan holds is bounded by the
sequence length; the tokens themselves are shuffled once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from tillscope import session
from tillscope.llm.bpe import per_process, vocabulary_path
from tillscope.llm.byte_vocabulary import ByteVocabulary
from tillscope.llm.packing_plan import plan_packing
from tillscope.llm.texts import map_texts, table_path
from tillscope.operators.positions import sorted_positions

SEQUENCE_TOKENS = 1024
END_TOKEN = 0


def tokenised_pieces(docs: DataFrame, vocabulary: str, capacity: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Each document's tokens and an end token, cut into pieces of ``capacity`` tokens and a shorter last one.

    ``start`` counts the document's tokens before the piece; ``ids`` are its tokens as little-endian 32-bit integers.
    """
    kind = docs.schema[doc_id].dataType.simpleString()

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, sizes = per_process(ByteVocabulary, vocabulary).encode(batch.column("text").to_pylist(), special=True)
        ids, sizes = np.insert(ids, np.cumsum(sizes), END_TOKEN), sizes + 1
        pieces = -(-sizes // capacity)
        document = np.repeat(np.arange(len(sizes)), pieces)
        start = (np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * capacity
        length = np.minimum(capacity, sizes[document] - start)
        written = pa.BinaryArray.from_buffers(pa.large_binary(), len(length), [
            None, pa.py_buffer(np.r_[0, np.cumsum(length * 4)].astype("int64")), pa.py_buffer(ids.astype("<i4"))])
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(document)), *(pa.array(v) for v in (start, length, sizes[document])),
             written.cast(pa.binary())], names=["doc_id", "start", "length", "doc_tokens", "ids"])

    named = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return map_texts(named, "text", cut, f"doc_id {kind}, start long, length long, doc_tokens long, ids binary")


def pack_documents(docs: DataFrame, vocabulary: str, folder: str, capacity: int = SEQUENCE_TOKENS,
                   doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Where each part of each document stands: ``sequence_id`` and ``offset``, both from 0, and its ``ids``.

    Every token of every document, end tokens included, is in exactly one part. A sequence's
    parts follow each other without gaps; it is to be padded to ``capacity``, unless its length
    is a power of two. A NULL text is the empty text, which has an end token alone. The tokens are
    kept in the new ``folder``.
    """
    spark = docs.sparkSession
    pieces = tokenised_pieces(docs, vocabulary, capacity, doc_id, text)
    pieces.withColumn("piece", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    pieces = spark.read.parquet(folder)
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    plan = plan_packing(histogram, capacity)

    def place(batches):
        for batch in batches:
            part, *places = plan.cut(batch.column("length").to_numpy(), batch.column("position").to_numpy() - 1)
            yield pa.RecordBatch.from_arrays([batch.column("piece").take(pa.array(part)), *map(pa.array, places)],
                                             names=["piece", "from", "part", "sequence_id", "offset"])

    ranked = sorted_positions(pieces.select("length", "piece"), [F.col("length"), F.col("piece")])
    places = ranked.select("length", "piece", "position").mapInArrow(
        place, "piece long, from long, part long, sequence_id long, offset long")
    return pieces.join(places, "piece").select(
        F.col("doc_id").alias(doc_id), (F.col("start") + F.col("from")).alias("start"), F.col("part").alias("length"),
        F.substring("ids", (F.col("from") * 4 + 1).cast("int"), (F.col("part") * 4).cast("int")).alias("ids"),
        "doc_tokens", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The packed parts of all documents, with a checksum in place of their tokens."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    packed = pack_documents(docs, vocabulary_path("byte_bpe_50k.json"), session.new_run_folder(spark, "pieces"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
