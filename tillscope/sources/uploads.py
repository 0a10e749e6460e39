"""Raw CSV uploads: charset detection, decoding and splitting into fields.

The uploads arrive as one row per physical line (``file_name``, ``line_no``,
``line`` bytes). A file's charset depends on all of its lines, so it is found
by one aggregation per file; that per-file table (one row per file, carrying
the decoded header) is then joined back to the lines. The join broadcasts the
per-file table when its measured size allows and otherwise shuffles, so the
lines themselves are never grouped by file: a single huge upload is still
decoded and split by many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tillscope.functions import split_csv_line
from tillscope.functions.csvtext import split_raw_fields, unquote
from tillscope.operators.joins import materialize_small
from tillscope.schema import FACT_COLUMNS, REQUIRED_COLUMNS

UTF8 = "UTF-8"
GBK = "GBK"
_BOM_HEX = "EFBBBF"
_MAX_LEN = 2147483647


def _decode(line: Column, charset: Column) -> Column:
    return F.when(charset == GBK, F.decode(line, GBK)).otherwise(F.decode(line, UTF8))


def _strip_cr(text: Column) -> Column:
    return F.regexp_replace(text, "\\r\\z", "")


def _line_text(line: Column, line_no: Column, charset: Column, has_bom: Column) -> Column:
    """Decoded text of one line: BOM dropped from line 1, one trailing CR dropped."""
    body = F.when((line_no == 1) & has_bom, F.substring(line, 4, _MAX_LEN)).otherwise(line)
    return _strip_cr(_decode(body, charset))


def file_charsets(lines: DataFrame, charset: str | None = None) -> DataFrame:
    """One row per file: ``file_name``, ``charset``, ``has_bom`` and the decoded ``header_text``.

    The charset is UTF-8 when every line of the file is valid UTF-8 (pure
    ASCII included), otherwise GBK; a caller may name one charset for all
    files instead. The validity check is a boolean hash aggregation per file;
    the header lines are read by a separate scan of ``line_no = 1``, which the
    Parquet reader answers from row-group statistics.
    """
    valid = F.is_valid_utf8(F.col("line").cast("string"))
    per_file = lines.groupBy("file_name").agg(F.bool_and(valid).alias("all_utf8"))
    headers = lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("header_bytes"))
    files = per_file.join(headers, "file_name", "left")
    chosen = F.lit(charset) if charset else F.when(F.col("all_utf8"), F.lit(UTF8)).otherwise(F.lit(GBK))
    has_bom = F.coalesce(F.hex(F.substring("header_bytes", 1, 3)) == _BOM_HEX, F.lit(False))
    out = files.select("file_name", chosen.alias("charset"), has_bom.alias("has_bom"), "header_bytes")
    header = _line_text(F.col("header_bytes"), F.lit(1), F.col("charset"), F.col("has_bom"))
    return out.select("file_name", "charset", "has_bom", header.alias("header_text"))


def _position(header: Column, name: str) -> Column:
    return F.array_position(header, F.lit(name)).cast("int")


def file_profiles(lines: DataFrame, charset: str | None = None) -> DataFrame:
    """Per-file table: charset, BOM, header fields and where each fact column sits.

    Columns: ``file_name``, ``charset``, ``has_bom``, ``header`` (array of names),
    ``n_header``, ``missing`` (required names absent, in the order id, event_time,
    order_id, product_id), ``unknown`` (names outside the twelve fact columns, in
    header order), ``accepted`` and one ``pos_<column>`` per fact column (1-based
    index in the header, 0 when absent). Names compare exactly.
    """
    files = file_charsets(lines, charset)
    header = split_csv_line(F.col("header_text"))
    fact = F.array(*[F.lit(c) for c in FACT_COLUMNS])
    required = F.array(*[F.lit(c) for c in REQUIRED_COLUMNS])
    prof = files.select("file_name", "charset", "has_bom", header.alias("header"))
    prof = prof.select(
        "*",
        F.size("header").alias("n_header"),
        F.filter(required, lambda c: ~F.array_contains(F.col("header"), c)).alias("missing"),
        F.filter(F.col("header"), lambda c: ~F.array_contains(fact, c)).alias("unknown"),
    )
    prof = prof.withColumn("accepted", (F.size("missing") == 0) & (F.size("unknown") == 0))
    return prof.select("*", *[_position(F.col("header"), c).alias(f"pos_{c}") for c in FACT_COLUMNS])


def profiles(lines: DataFrame, charset: str | None = None) -> DataFrame:
    """:func:`file_profiles`, checkpointed and broadcast when its row count allows."""
    return materialize_small(file_profiles(lines, charset))


def data_lines(lines: DataFrame, charset: str | None = None,
               file_table: DataFrame | None = None) -> DataFrame:
    """Every data line (line_no > 1) decoded and split, with its file's profile columns.

    Adds ``text`` (decoded ``line``), ``raw_fields`` (fields as found, quotes on),
    ``fields`` (field texts) and ``n_fields`` to the columns of
    :func:`file_profiles`. Columns a caller does not use are pruned, so the
    array-wide unquoting runs only where ``fields`` is read. ``file_table`` is
    a ready profile table to reuse; by default it is computed from ``lines``.
    """
    prof = file_table if file_table is not None else profiles(lines, charset)
    body = lines.where(F.col("line_no") > 1)
    joined = body.join(prof, "file_name")
    text = _line_text(F.col("line"), F.col("line_no"), F.col("charset"), F.col("has_bom"))
    with_text = joined.withColumn("text", text)
    return (with_text.withColumn("raw_fields", split_raw_fields(F.col("text")))
            .withColumn("fields", F.transform("raw_fields", unquote))
            .withColumn("n_fields", F.size("raw_fields")))


def decoded_lines(lines: DataFrame, charset: str | None = None,
                  max_line_no: int | None = None) -> DataFrame:
    """Lines, header included, as (file_name, line_no, text); optionally only the first few.

    The charset still comes from all lines of each file.
    """
    files = materialize_small(file_charsets(lines, charset).select("file_name", "charset", "has_bom"))
    wanted = lines if max_line_no is None else lines.where(F.col("line_no") <= max_line_no)
    joined = wanted.join(files, "file_name")
    return joined.select("file_name", "line_no",
                         _line_text(F.col("line"), F.col("line_no"), F.col("charset"),
                                    F.col("has_bom")).alias("text"))
