"""Text files per input file, keeping line order."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def write_lines_per_file(lines: DataFrame, out_dir: str, file_col: str = "file_name", part_col: str = "part",
                         order_col: str = "line_no", text_col: str = "line") -> None:
    """Write each file's text lines, in order, under ``out_dir/<file_col>=<name>/<part_col>=<number>/``.

    A part is one text file written by one task, so parts bound what a task
    writes of a large file. ``out_dir`` must not exist yet.
    """
    ordered = (lines.select(F.col(file_col), F.col(part_col), F.col(order_col), F.col(text_col).alias("value"))
               .repartition(file_col, part_col).sortWithinPartitions(file_col, part_col, order_col).drop(order_col))
    ordered.write.mode("errorifexists").partitionBy(file_col, part_col).text(out_dir)
