"""Expected purchase rows per product family and day for the next four weeks.

A family's level is its average per day over the last four weeks. Each weekday then gets its share of a
week, learned from up to a year of whole weeks. Families with few rows lean on the weekdays of all families.
Everything runs on one row per family and day, however large the log.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, Window, functions as F

HORIZON = 28
WEEKS = 52
# Rows' worth of trust in the weekdays of all families, and in equal weekdays.
SHARED_ROWS = 500


def family_days(purchases: DataFrame) -> DataFrame:
    """Purchase rows (``rows``) per ``top_category`` and ``date``, for rows that have both."""
    known = purchases.where("event_time is not null and category_code is not null")
    return known.groupBy(F.substring_index("category_code", ".", 1).alias("top_category"), F.col("event_time").alias("date")).agg(
        F.count(F.lit(1)).alias("rows"))


def _days_after(days: DataFrame, last: datetime.date) -> DataFrame:
    """Each family of ``days`` with each day of the four weeks after ``last``."""
    coming = F.sequence(F.date_add(F.lit(last), 1), F.date_add(F.lit(last), HORIZON))
    return days.select("top_category").distinct().select("top_category", F.explode(coming).alias("date"))


def average_forecast(days: DataFrame, last: datetime.date) -> DataFrame:
    """Each family's average per day over the four weeks up to ``last``, for every day of the next four."""
    levels = days.where(F.col("date") > F.date_sub(F.lit(last), HORIZON)).groupBy("top_category").agg(
        (F.sum("rows") / HORIZON).alias("level"))
    return _days_after(days, last).join(levels, "top_category", "left").select(
        "top_category", "date", F.coalesce("level", F.lit(0.0)).alias("expected_rows"))


def weekday_forecast(days: DataFrame, last: datetime.date) -> DataFrame:
    """The average forecast, spread over the weekdays as each family's sales usually are. ``days`` must end at ``last``."""
    first = days.agg(F.min("date")).first()[0]
    weeks = min(WEEKS, ((last - first).days + 1) // 7) if first else 0
    flat = average_forecast(days, last).withColumn("weekday", F.dayofweek("date"))
    seen = days.where(F.col("date") > F.date_sub(F.lit(last), 7 * weeks)).groupBy("top_category", F.dayofweek("date").alias("weekday")).agg(
        F.sum("rows").alias("rows"))
    # Seven rows per family from here on.
    week = flat.select("top_category", "weekday").distinct().join(seen, ["top_category", "weekday"], "left").fillna(0, "rows")
    everyone = week.groupBy("weekday").agg(F.sum("rows").alias("all_rows"))
    shared = (F.col("all_rows") + SHARED_ROWS / 7) / (F.sum("all_rows").over(Window.partitionBy("top_category")) + SHARED_ROWS)
    share = (F.col("rows") + SHARED_ROWS * shared) / (F.sum("rows").over(Window.partitionBy("top_category")) + SHARED_ROWS)
    shares = week.join(everyone, "weekday").select("top_category", "weekday", share.alias("share"))
    return flat.join(shares, ["top_category", "weekday"]).select(
        "top_category", "date", (F.col("expected_rows") * 7 * F.col("share")).alias("expected_rows"))


def forecast_error(forecast: DataFrame, days: DataFrame) -> DataFrame:
    """One row: the summed distance between ``forecast`` and what ``days`` holds for the same four weeks."""
    both = forecast.join(days, ["top_category", "date"], "full")
    return both.agg(F.coalesce(F.sum(F.abs(F.coalesce("expected_rows", F.lit(0.0)) - F.coalesce("rows", F.lit(0)))), F.lit(0.0)).alias("error"))
