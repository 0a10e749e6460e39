"""Bounded-memory estimates over the purchase log: price quantiles and heavy-hitter brands."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillscope.operators.filters import select_not_null
from tillscope.schema import PRICE

# Quantile sketch accuracy: rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
# Heavy hitters: report brands estimated to hold at least this share of branded rows.
# It sits halfway between the share that must be reported (1%) and the share that
# must not be (0.5%), so a count error below 0.25% of the rows cannot misplace a brand.
HEAVY_HITTER_SHARE = 0.0075
# Items a frequent-items sketch tracks; its count error is about 3.5 / this of the rows.
SKETCH_ITEMS = 32768
# Groups that the tasks' sketches are merged in before the last merge.
MERGED_TOGETHER = 64


def approx_price_quantiles_by_category(purchases: DataFrame,
                                       accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """(category, p50, p90, p99) per category code from a Greenwald-Khanna summary per task."""
    rows = select_not_null(purchases, ["category_code", "price"], ["category_code", "price"])
    q = F.percentile_approx("price", [0.5, 0.9, 0.99], accuracy)
    return rows.groupBy(F.col("category_code").alias("category")).agg(q.alias("q")).select(
        "category", *[F.col("q")[i].cast(PRICE).alias(n) for i, n in enumerate(("p50", "p90", "p99"))])


def approx_top_brands(purchases: DataFrame, share: float = HEAVY_HITTER_SHARE,
                      items: int = SKETCH_ITEMS) -> DataFrame:
    """(brand, count_estimate) for brands estimated to hold at least ``share`` of branded rows.

    One frequent-items sketch per task, merged in ``MERGED_TOGETHER`` groups side by
    side and then into one; the number of brands that can pass the share is at most
    1 / share, which bounds what is returned.
    """
    k = int(1 / share) + 1
    branded = purchases.where(F.col("brand").isNotNull()).select("brand", (F.spark_partition_id() % MERGED_TOGETHER).alias("part"))
    parts = branded.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k_accumulate(brand, {items})").alias("sketch"))
    # Grouped by a constant, a log without branded rows has no summary; sketches can't be merged out of nothing.
    summary = parts.groupBy((F.col("part") * 0).alias("all")).agg(F.sum("n").alias("n"), F.expr(f"approx_top_k_combine(sketch, {items})").alias("sketch"))
    return (summary.select("n", F.explode(F.expr(f"approx_top_k_estimate(sketch, {k})")).alias("t"))
            .where(F.col("t.count") >= F.col("n") * F.lit(share))
            .select(F.col("t.item").alias("brand"), F.col("t.count").cast("double").alias("count_estimate")))
