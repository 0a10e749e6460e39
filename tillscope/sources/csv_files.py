"""Raw CSV uploads read straight from files, as the per-line table the load works on.

The text source reads each file split by split (a large upload is read by
many tasks) and keeps every line's bytes undecoded, so GBK files survive
until the load picks their charset. Lines are cut at ``\\n`` only; a
trailing ``\\r`` stays on the line, as in the line table. A line's number is
its split's offset within the file plus its place in the split: one small
row per split (count and first sequence number) gives the offsets, so no
file is gathered into one task.

Split boundaries depend on session settings and on how many cores the
cluster has at the moment, so the tagged lines are first staged once as
Parquet; the split counts and the numbering are both read from that copy
and always agree.

The text reader skips a UTF-8 byte order mark at the start of a file, so
files read this way show no BOM; their text and charset are unaffected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillscope import session
from tillscope.operators.joins import materialize_small


def csv_file_lines(spark: SparkSession, paths: str | Sequence[str],
                   staging_dir: str | None = None) -> DataFrame:
    """(file_name, line_no, line) for every line of the CSV files under ``paths``.

    ``file_name`` is the file's full path, ``line_no`` counts from 1 (the
    header) and ``line`` holds the line's bytes without the ``\\n``. The
    staged copy goes to ``staging_dir`` (which must not exist yet), by
    default a fresh folder below the checkpoint root.
    """
    session.prepare(spark)
    staging = staging_dir or session.new_run_folder(spark, "csv-lines")
    raw = spark.read.option("lineSep", "\n").text(paths if isinstance(paths, str) else list(paths))
    raw.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").cast("binary").alias("line"),
    ).write.mode("errorifexists").parquet(staging)
    tagged = spark.read.parquet(staging)
    splits = tagged.groupBy("file_name", "_start").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.partitionBy("file_name").orderBy("_start").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = materialize_small(splits.select(
        "file_name", "_start", "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")))
    joined = tagged.join(offsets, ["file_name", "_start"])
    line_no = (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("bigint")
    return joined.select("file_name", line_no.alias("line_no"), "line")
