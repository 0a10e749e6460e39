"""Helpers shared by the text operators: bounded batches of whole texts."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, functions as F

# Texts handled together in a task hold at most this many bytes (a longer text is handled alone).
SLICE_BYTES = 4 << 20


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def packed_rows(df: DataFrame) -> DataFrame:
    """``df`` with all its columns in one struct, ``row``, so that none of their names can clash with a joined table's."""
    return df.select(F.struct("*").alias("row"))


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of whole rows whose ``column`` values hold about ``max_bytes`` together."""
    start, held = 0, 0
    for row, size in enumerate(pc.binary_length(batch.column(column)).to_pylist()):
        if held and held + (size or 0) > max_bytes:
            yield batch.slice(start, row - start)
            start, held = row, 0
        held += size or 0
    if start < batch.num_rows:
        yield batch.slice(start)


def map_texts(df: DataFrame, text: str, function: Callable[[pa.RecordBatch], pa.RecordBatch],
              schema: str, max_bytes: int = SLICE_BYTES) -> DataFrame:
    """Apply ``function`` to bounded slices of rows; a NULL ``text`` reaches it as the empty text."""
    whole = df.withColumn(text, F.coalesce(F.col(text), F.lit("")))

    def run(batches):
        for batch in batches:
            for part in slices(batch, text, max_bytes):
                yield function(part)

    return whole.mapInArrow(run, schema)
