"""Orderings, top-k cuts, ranks and shares over aggregated report rows.

These operators run on report rows (one per key), never on raw purchase
rows. A top-k is ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: each task keeps its own k best rows and only
those reach the final merge. Windows used for positions are partitioned by
report and run over at most one row per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

PERCENT = "decimal(5,2)"


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first ``k`` rows in a total order (ties must be broken by ``order`` itself)."""
    return df.orderBy(*order).limit(k)


def with_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                  partition: Sequence[str] = ()) -> DataFrame:
    """Add a 1-based row number in ``order`` (within ``partition``); ties get distinct numbers.

    This is a window, so each partition is numbered by one task: use it on
    rows of proven small size, such as a top-k. Report rows whose count grows
    with the data are numbered by
    :func:`tillscope.operators.positions.sorted_positions`.
    """
    w = Window.partitionBy(*partition).orderBy(*order) if partition else Window.orderBy(*order)
    return df.withColumn(name, F.row_number().over(w))


def percent_of(count: str, total: str) -> Column:
    """100 x count / total, rounded half-up to 2 places, for non-negative integer counts.

    ``count`` and ``total`` are column names. The value is computed in integer
    hundredths, (20000 x count + total) div (2 x total), so a half rounds up
    without any floating-point error. A total of 0 has no shares: NULL.
    """
    hundredths = F.expr(f"(CAST(`{count}` AS BIGINT) * 20000 + `{total}`) div nullif(`{total}` * 2, 0)")
    return (hundredths.cast("decimal(9,0)") / F.lit(100)).cast(PERCENT)


def share_of_total(df: DataFrame, count_col: str = "count",
                   partition: Sequence[str] = ()) -> DataFrame:
    """Add ``percent``: each row's share of its partition's count total.

    The total comes from a window over the report rows. Shares are not forced
    to sum to 100.
    """
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return (df.withColumn("total_of_partition", F.sum(count_col).over(w))
            .withColumn("percent", percent_of(count_col, "total_of_partition"))
            .drop("total_of_partition"))
