"""Parquet tables of a data folder.

A data folder holds ``purchases.parquet`` (the typed fact table),
``purchase_csv_lines.parquet`` (raw uploads, one row per physical line),
``purchase_csv_files.parquet`` (whole uploads, one row per file) and the six stored report tables ``stored_*.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillscope import session
from tillscope.schema import FACT_SCHEMA, REPORTS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    session.prepare(spark)
    return spark.read.parquet(table_path(data_dir, name))


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed purchase fact table, read with its declared schema."""
    session.prepare(spark)
    return spark.read.schema(FACT_SCHEMA).parquet(table_path(data_dir, "purchases"))


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV uploads: ``file_name``, ``line_no`` (1 = header) and the line's bytes."""
    return read_table(spark, data_dir, "purchase_csv_lines")


def csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole CSV uploads: ``file_name`` and the file's bytes, ``content``."""
    return read_table(spark, data_dir, "purchase_csv_files")


def stored_report(spark: SparkSession, data_dir: str, report: str) -> DataFrame:
    """One stored report table, with its columns in declared order and types."""
    spec = REPORTS[report]
    df = read_table(spark, data_dir, spec.table)
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in spec.schema.fields])


def stored_paths(data_dir: str) -> dict[str, str]:
    """Paths of the six stored report tables by report name."""
    return {name: table_path(data_dir, spec.table) for name, spec in REPORTS.items()}
