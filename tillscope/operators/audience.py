"""Distinct-buyer counts per province and age band, exact and estimated."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tillscope.functions import age_band

# Relative standard deviation of the HyperLogLog++ estimate of distinct buyers.
DISTINCT_RSD = 0.02


def _province_buyers(purchases: DataFrame) -> DataFrame:
    local = F.col("local")
    return purchases.where(local.isNotNull() & (local != "") & F.col("user_id").isNotNull()) \
        .select(local.alias("province"), "user_id")


def distinct_users_by_province(purchases: DataFrame) -> DataFrame:
    """(province, users): exact distinct buyers per province value.

    Spark plans a single distinct count as an aggregation on (province, user)
    first, so the shuffle is keyed by both columns and a province holding a
    large share of rows is spread over many tasks.
    """
    return _province_buyers(purchases).groupBy("province").agg(
        F.count_distinct("user_id").alias("users"))


def distinct_users_by_age_band(purchases: DataFrame) -> DataFrame:
    """(age_group, users): exact distinct buyers per age band."""
    rows = purchases.where(F.col("age").isNotNull() & F.col("user_id").isNotNull())
    return rows.groupBy(age_band(F.col("age")).alias("age_group")).agg(
        F.count_distinct("user_id").alias("users"))


def approx_distinct_users_by_province(purchases: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """(province, users_estimate): HyperLogLog++ estimate of distinct buyers per province.

    Each task keeps one fixed-size sketch per province and only sketches are
    shuffled, so memory does not grow with the number of buyers.
    """
    return _province_buyers(purchases).groupBy("province").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("users_estimate"))
