"""The purchase fact table in the session catalog."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tillscope.schema import FACT_COLUMNS, FACT_SCHEMA


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def qualified(database: str, table: str) -> str:
    return f"{_quote(database)}.{_quote(table)}"


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if it does not exist, optionally at a given location."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(database)}{where}")


def replace_table(rows: DataFrame, database: str, table: str, location: str | None = None) -> DataFrame:
    """Replace the content of ``database.table`` with ``rows`` and return the table.

    Every load writes a folder of its own and then points the table at it. A load
    that is stopped at any moment leaves the table as it was, and running it
    again needs no cleaning up. Folders of earlier loads stay.
    """
    spark, name = rows.sparkSession, qualified(database, table)
    ensure_database(spark, database, location)
    root = location or spark.catalog.getDatabase(database).locationUri
    folder = f"{root.rstrip('/')}/{table}-{uuid.uuid4().hex[:12]}"
    rows.write.parquet(folder)
    if spark.catalog.tableExists(name):
        spark.sql(f"ALTER TABLE {name} SET LOCATION '{folder}'")
        spark.catalog.refreshTable(name)
    else:
        spark.catalog.createTable(name, path=folder, source="parquet", schema=rows.schema)
    return spark.table(name)


def load_fact_table(rows: DataFrame, database: str, table: str,
                    location: str | None = None) -> DataFrame:
    """Replace the purchase table's content with ``rows``, cast to the fact schema; repeats and NULLs are kept."""
    typed = rows.select([rows[f.name].cast(f.dataType).alias(f.name) for f in FACT_SCHEMA.fields])
    return replace_table(typed, database, table, location).select(*FACT_COLUMNS)
