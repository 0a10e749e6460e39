"""CSV and JSON exports of report tables.

Reports hold one row per key, so a CSV export is one file written by one task;
the purchase log itself is never exported this way. A new export takes the place
of the file before it in one step, so readers always find a whole file.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql import types as T

from tillscope.functions.csvtext import csv_field
from tillscope.operators.positions import sorted_positions


def _text(field: T.StructField) -> Column:
    c = F.col(field.name)
    if isinstance(field.dataType, T.DecimalType):
        return c.cast(T.DecimalType(18, 2)).cast("string")
    return c.cast("string")


def _csv_lines(df: DataFrame, columns: Sequence[str] | None) -> tuple[str, DataFrame]:
    """The header line, and the rows' CSV text as ``line`` beside their columns."""
    fields = [df.schema[c] for c in columns or df.columns]
    text = F.concat_ws(",", *[F.coalesce(csv_field(_text(f)), F.lit("")) for f in fields])
    return ",".join(f.name for f in fields), df.select(text.alias("line"), *df.columns)


def csv_text(df: DataFrame, order: Sequence[Column],
             columns: Sequence[str] | None = None) -> DataFrame:
    """(line_no, line): the header line, then one CSV line per row in ``order``.

    ``columns`` (default: all) are written; ``order`` may use any column.
    A field is quoted only when it holds a comma, a double quote, CR or LF,
    with inner quotes doubled; money is written with exactly two decimals.
    """
    header, body = _csv_lines(df, columns)
    numbered = sorted_positions(body, order, name="line_no").withColumn("line_no", F.col("line_no") + 1)
    head = df.sparkSession.createDataFrame([(1, header)], "line_no bigint, line string")
    return head.unionByName(numbered.select(F.col("line_no").cast("bigint"), "line"))


def replace_file(lines: DataFrame, path: str) -> None:
    """Write ``lines`` (one text column, one partition) as the file ``path``, replacing an earlier one.

    Spark writes a folder of its own beside the file; its only part file is then
    renamed over ``path``, and the folder is removed.
    """
    spark = lines.sparkSession
    folder = f"{path}.{uuid.uuid4().hex}"
    lines.write.option("lineSep", "\n").text(folder)
    hadoop, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    written = hadoop.Path(folder)
    part = written.getFileSystem(conf).globStatus(hadoop.Path(folder, "part-*"))[0].getPath()
    rename = spark._jvm.java.lang.Class.forName("org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(spark._jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = rename.getField("OVERWRITE").get(None)
    hadoop.FileContext.getFileContext(part.toUri(), conf).rename(part, part.getFileSystem(conf).makeQualified(hadoop.Path(path)), options)
    written.getFileSystem(conf).delete(written, True)


def write_csv(df: DataFrame, order: Sequence[Column], path: str,
              columns: Sequence[str] | None = None) -> None:
    """Write a report as the UTF-8 CSV file ``path``, in ``order``, replacing an earlier one."""
    header, body = _csv_lines(df, columns)
    head = df.sparkSession.createDataFrame([(header, True)], "line string, _head boolean")
    both = body.withColumn("_head", F.lit(False)).unionByName(head, allowMissingColumns=True)
    replace_file(both.repartition(1).sortWithinPartitions(F.desc("_head"), *order).select("line"), path)


def write_record(df: DataFrame, path: str) -> None:
    """Write a one-row result as the JSON file ``path``, replacing an earlier one."""
    replace_file(df.select(F.to_json(F.struct(*df.columns)).alias("line")).coalesce(1), path)


def write_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON Lines records into the folder ``path`` (must not exist yet)."""
    df.write.mode("errorifexists").json(path)
