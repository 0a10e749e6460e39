"""Category-path reports: every level of the dotted path, and daily or monthly sales per top level."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillscope.functions import day_key, round_money
from tillscope.operators.filters import select_not_null
from tillscope.operators.reports import EXACT, category_totals


def category_level_sales(purchases: DataFrame) -> DataFrame:
    """(level, category, total_sales) for every prefix of every category path.

    The fact rows are first summed per whole code (one partial aggregation
    over the scan); only those per-code totals are expanded into their
    prefixes and summed again, so the expansion touches one row per distinct
    code instead of one per purchase. Empty path parts count as parts.
    """
    per_code = category_totals(purchases)
    parts = F.split(F.col("category"), r"\.", -1)
    prefixes = F.transform(
        F.sequence(F.lit(1), F.size(parts)),
        lambda level: F.struct(
            level.alias("level"), F.array_join(F.slice(parts, 1, level), ".").alias("prefix")),
    )
    expanded = per_code.select(F.explode(prefixes).alias("p"), F.col(EXACT))
    return (expanded.groupBy(F.col("p.level").alias("level"), F.col("p.prefix").alias("category"))
            .agg(round_money(F.sum(EXACT)).alias("total_sales")))


def daily_category_sales(purchases: DataFrame) -> DataFrame:
    """(date, top_category, total_sales) per day and top-level category; no gap filling."""
    rows = select_not_null(purchases, ["event_time", "category_code", "price"],
                           ["event_time", "category_code", "price"])
    top = F.substring_index(F.col("category_code"), ".", 1)
    totals = rows.groupBy("event_time", top.alias("top_category")).agg(F.sum("price").alias(EXACT))
    return totals.select(day_key(F.col("event_time")).alias("date"), "top_category",
                         round_money(F.col(EXACT)).alias("total_sales"))


def monthly_category_sales(purchases: DataFrame) -> DataFrame:
    """(month, top_category, total_sales) per calendar month (``yyyy-MM``) and top-level category.

    A coarser trend than the daily one: the month is the first day of the
    event's month, so the grouping keys stay a date and a short text and the
    scan tasks combine rows before the shuffle.
    """
    rows = select_not_null(purchases, ["event_time", "category_code", "price"],
                           ["event_time", "category_code", "price"])
    month = F.trunc(F.col("event_time"), "month")
    top = F.substring_index(F.col("category_code"), ".", 1)
    totals = rows.groupBy(month.alias("month"), top.alias("top_category")).agg(
        F.sum("price").alias(EXACT))
    return totals.select(F.date_format("month", "yyyy-MM").alias("month"), "top_category",
                         round_money(F.col(EXACT)).alias("total_sales"))
