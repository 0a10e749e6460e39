"""Shuffles into parts of bounded size, however large the table grows."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Rows of one part: a task that groups them keeps them all in memory.
PART_ROWS = 500_000


def in_parts(rows: DataFrame, *keys: str, count: int | None = None, part_rows: int = PART_ROWS) -> DataFrame:
    """``rows`` sent by ``keys`` to parts of about ``part_rows`` rows; grouping by these keys needs no second shuffle.

    ``count`` is the number of rows, if it is known already.
    """
    count = rows.count() if count is None else count
    return rows.repartition(max(rows.sparkSession.sparkContext.defaultParallelism, -(-count // part_rows)), *keys)
