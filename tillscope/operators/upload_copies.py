"""Uploads that hold the same purchases, found by checksums that ignore the order of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillscope.schema import FACT_COLUMNS


def files_with_copies(rows: DataFrame) -> DataFrame:
    """Files of typed ``rows`` (with ``file_name``) whose rows another file holds equally often.

    ``first_file`` is the smallest name among a file and its copies, ``copies`` the number of the others,
    ``loaded_rows`` the file's rows. Line numbers (``id``) are left out of the comparison.

    A file's checksum is the sum of its rows' hashes, so each task sums what it reads and one
    row per task and file is shuffled. Two sums with different hashes, 128 bits together, and the number of rows must agree.
    """
    # The hash passes over NULLs, so where they stand is hashed as well.
    columns = [F.col(name) for name in FACT_COLUMNS if name != "id"]
    values = [*columns, *(column.isNull() for column in columns)]
    sums = [F.sum(F.xxhash64(F.lit(salt), *values).cast("decimal(38,0)")).alias(f"sum_{salt}") for salt in (1, 2)]
    files = rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("loaded_rows"), *sums).checkpoint()
    alike = ["loaded_rows", "sum_1", "sum_2"]
    groups = files.groupBy(*alike).agg(F.min("file_name").alias("first_file"), (F.count(F.lit(1)) - 1).alias("copies")).where("copies > 0")
    return files.join(groups, alike).select("file_name", "first_file", "copies", "loaded_rows")
