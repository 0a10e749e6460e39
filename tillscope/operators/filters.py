"""Row filters and projections that the reports start from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from tillscope.functions import day_key
from tillscope.schema import PRICE


def select_not_null(df: DataFrame, columns: Sequence[str], required: Sequence[str]) -> DataFrame:
    """Keep ``columns`` of the rows where every ``required`` column is non-NULL.

    The filter is a plain ``IsNotNull`` conjunction, so it reaches the Parquet
    scan as pushed filters.
    """
    cond = None
    for c in required:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    out = df if cond is None else df.where(cond)
    return out.select(*columns)


def filter_non_empty(df: DataFrame, column: str, alias: str | None = None) -> DataFrame:
    """Values of ``column`` that are neither NULL nor exactly the empty string, untrimmed."""
    c = F.col(column)
    return df.where(c.isNotNull() & (c != "")).select(c.alias(alias or column))


def valid_day_key(df: DataFrame) -> DataFrame:
    """Dated rows as (day text key, price); price passes through and may be NULL."""
    return df.where(F.col("event_time").isNotNull()).select(
        day_key(F.col("event_time")).alias("day"), F.col("price"))


def default_price_zero(df: DataFrame) -> DataFrame:
    """Branded rows as (brand, price) with a missing price counted as zero."""
    return df.where(F.col("brand").isNotNull()).select(
        F.col("brand"), F.coalesce(F.col("price"), F.lit(0).cast(PRICE)).alias("price"))
