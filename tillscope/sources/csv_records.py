"""Whole CSV files cut into records, where a quoted cell may hold line breaks.

Only a line break outside double quotes ends a record, so a file has to be read
from its start: each file is cut by the task that holds it, and its records are
then independent of each other. The cut works on bytes, held as Latin-1 text:
UTF-8 and GBK never use the bytes of quotes and line breaks inside other characters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

_BYTES = "ISO-8859-1"
# No byte stands for this character.
_RECORD_END = "\uffff"


def ends_inside_quotes(content: Column) -> Column:
    """Whether a file was cut off inside a quoted cell: its number of double quotes is odd."""
    text = F.decode(content, _BYTES)
    return (F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit("")))) % 2 == 1


def csv_records(files: DataFrame) -> DataFrame:
    """Records of whole files (``file_name``, ``content``) as ``file_name``, ``line_no`` and the bytes ``line``.

    ``line_no`` counts records, the header being 1. Bytes stay undecoded; a line
    break inside quotes becomes a single LF.
    """
    text = F.regexp_replace(F.decode("content", _BYTES), r"\n\z", "")
    pieces = F.transform(F.split(text, '"'), lambda piece, i: F.when(  # outside and inside quotes in turn
        i % 2 == 0, F.replace(piece, F.lit("\n"), F.lit(_RECORD_END))).otherwise(F.replace(piece, F.lit("\r\n"), F.lit("\n"))))
    records = F.split(F.array_join(pieces, '"'), _RECORD_END)
    return files.select("file_name", F.posexplode(records).alias("place", "record")).select(
        "file_name", (F.col("place") + 1).cast("bigint").alias("line_no"), F.encode("record", _BYTES).alias("line"))
