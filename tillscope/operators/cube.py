"""Sales for every combination of month, province and product family, with all subtotals."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, functions as F

from tillscope.functions import round_money
from tillscope.operators.parts import in_parts
from tillscope.operators.reports import EXACT

AXES = ("month", "province", "top_category")
UNKNOWN = "未知"
# Rows of a part; each becomes one row per set of subtotals.
CUBE_PART_ROWS = 100_000
# Parts among which the rows without a buyer are spread.
NO_BUYER_PARTS = 256


def _known(value: Column) -> Column:
    return F.when(value != "", value).otherwise(UNKNOWN)


def sales_cube(purchases: DataFrame) -> DataFrame:
    """Total sales, rows and distinct buyers per combination; NULL on an axis stands for all its values.

    All rows of a buyer go to one task, in parts whose size doesn't depend on the log's. The task sums them per
    combination, repeats only those sums for the subtotals, and counts each buyer once in every output row. Rows
    without a buyer count for none and may be summed anywhere.
    """
    rows = purchases.where("event_time is not null and price is not null")
    month, family = F.date_format("event_time", "yyyy-MM"), F.substring_index("category_code", ".", 1)
    spread = F.when(F.col("user_id").isNull(), F.pmod(F.xxhash64("event_time", "price", "local", "category_code"), F.lit(NO_BUYER_PARTS)))
    keyed = rows.select(month.alias("month"), _known(F.col("local")).alias("province"), _known(family).alias("top_category"),
                        "user_id", spread.alias("spread"), "price")
    buyer = ["user_id", "spread"]
    bought = in_parts(keyed, *buyer, part_rows=CUBE_PART_ROWS).groupBy(*AXES, *buyer).agg(F.sum("price").alias(EXACT), F.count(F.lit(1)).alias("n"))
    sets = [axes for size in range(len(AXES) + 1) for axes in combinations(AXES, size)]
    subtotals = F.array(*(F.struct(*((F.col(a) if a in axes else F.lit(None).cast("string")).alias(a) for a in AXES)) for axes in sets))
    per_buyer = bought.select(*buyer, EXACT, "n", F.inline(subtotals)).groupBy(*AXES, *buyer).agg(F.sum(EXACT).alias(EXACT), F.sum("n").alias("n"))
    return per_buyer.groupBy(*AXES).agg(round_money(F.sum(EXACT)).alias("total_sales"), F.sum("n").alias("purchase_rows"),
                                        F.count("user_id").alias("buyers"))
