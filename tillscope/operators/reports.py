"""The six single-key reports and the totals derived from them.

Every report is one hash aggregation with a map-side partial phase, so a hot
key (one brand, province or day holding a large share of rows) is combined
inside each scan task before the shuffle and never lands whole in one task.
Exact sums are kept as ``exact_sales`` (decimal) for ordering; the published
money column is rounded once, half-up, to cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillscope.functions import age_band, day_key, round_money
from tillscope.operators.filters import default_price_zero, filter_non_empty, select_not_null
from tillscope.schema import MONEY

EXACT = "exact_sales"


def daily_totals(purchases: DataFrame) -> DataFrame:
    """(event_time, exact_sales) over rows with both a day and a price."""
    rows = select_not_null(purchases, ["event_time", "price"], ["event_time", "price"])
    return rows.groupBy("event_time").agg(F.sum("price").alias(EXACT))


def daily_sales(purchases: DataFrame) -> DataFrame:
    """(date yyyy-MM-dd, total_sales) per day that has priced rows; no gap filling."""
    return daily_totals(purchases).select(
        day_key(F.col("event_time")).alias("date"), round_money(F.col(EXACT)).alias("total_sales"))


def category_totals(purchases: DataFrame) -> DataFrame:
    """(category, exact_sales) per whole category code over rows with a code and a price."""
    rows = select_not_null(purchases, ["category_code", "price"], ["category_code", "price"])
    return rows.groupBy(F.col("category_code").alias("category")).agg(F.sum("price").alias(EXACT))


def category_sales(purchases: DataFrame) -> DataFrame:
    return category_totals(purchases).select(
        "category", round_money(F.col(EXACT)).alias("total_sales"))


def brand_totals(purchases: DataFrame) -> DataFrame:
    """(brand, exact_sales, total_count) per non-NULL brand; a NULL price counts as 0."""
    return default_price_zero(purchases).groupBy("brand").agg(
        F.sum("price").alias(EXACT), F.count(F.lit(1)).alias("total_count"))


def brand_sales(purchases: DataFrame) -> DataFrame:
    return brand_totals(purchases).select(
        "brand", round_money(F.col(EXACT)).alias("total_sales"), "total_count")


def province_counts(purchases: DataFrame) -> DataFrame:
    """(province, count): purchase rows per non-empty ``local`` value, untrimmed."""
    return filter_non_empty(purchases, "local", "province").groupBy("province").agg(
        F.count(F.lit(1)).alias("count"))


def gender_distribution(purchases: DataFrame) -> DataFrame:
    """(gender, count): purchase rows per non-empty ``sex`` value, as found."""
    return filter_non_empty(purchases, "sex", "gender").groupBy("gender").agg(
        F.count(F.lit(1)).alias("count"))


def age_distribution(purchases: DataFrame) -> DataFrame:
    """(age_group, count): purchase rows per age band; rows without an age are left out."""
    rows = purchases.where(F.col("age").isNotNull())
    return rows.groupBy(age_band(F.col("age")).alias("age_group")).agg(
        F.count(F.lit(1)).alias("count"))


def age_bands_found(purchases: DataFrame) -> DataFrame:
    """(age, age_group) for every distinct non-NULL age in the log."""
    ages = purchases.where(F.col("age").isNotNull()).select("age").distinct()
    return ages.select("age", age_band(F.col("age")).alias("age_group"))


def sales_grand_total(purchases: DataFrame) -> DataFrame:
    """One row: the exact sum of price over dated, priced rows, rounded once; 0.00 if none."""
    rows = select_not_null(purchases, ["price"], ["event_time", "price"])
    return rows.agg(round_money(F.coalesce(F.sum("price"), F.lit(0).cast(MONEY))).alias("total_sales"))


def province_max_count(purchases: DataFrame) -> DataFrame:
    """One row: the largest province count, 0 when there are no province rows."""
    return province_counts(purchases).agg(
        F.coalesce(F.max("count"), F.lit(0).cast("bigint")).alias("max_count"))


def _present(column: str):
    return F.col(column).isNotNull()


def _non_empty(column: str):
    return F.col(column).isNotNull() & (F.col(column) != "")


# Rows each report aggregates, as conditions over one purchase row.
def _counted_conditions() -> list[tuple[str, object]]:
    return [
        ("daily", _present("event_time") & _present("price")),
        ("category", _present("category_code") & _present("price")),
        ("brand", _present("brand")),
        ("province", _non_empty("local")),
        ("gender", _non_empty("sex")),
        ("age", _present("age")),
    ]


def count_reconciliation(purchases: DataFrame) -> DataFrame:
    """(report, rows_read, rows_counted) for the six reports, from a single scan."""
    conds = _counted_conditions()
    measures = [F.count_if(cond).alias(f"c_{name}") for name, cond in conds]
    totals = purchases.agg(F.count(F.lit(1)).alias("rows_read"), *measures)
    stack = ", ".join(f"'{name}', c_{name}" for name, _ in conds)
    return totals.selectExpr(
        f"stack({len(conds)}, {stack}) AS (report, rows_counted)", "rows_read"
    ).select("report", "rows_read", F.col("rows_counted").cast("bigint").alias("rows_counted"))
