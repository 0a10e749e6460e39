"""Price periods of products, and the price that held on a given day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def price_periods(purchases: DataFrame) -> DataFrame:
    """Each product's prices with the days from which and up to which they held.

    A day's price is the most frequent one above 0 among its purchases, of equally frequent ones the
    lowest. It holds until the next day with purchases; the last period is open (``valid_to`` NULL). Rows of one
    product and day are counted before they are shuffled, so a window holds one row per day at most.
    """
    priced = purchases.where("product_id is not null and event_time is not null and price > 0")
    counts = priced.groupBy("product_id", "event_time", "price").agg(F.count(F.lit(1)).alias("n"))
    usual = counts.groupBy("product_id", "event_time").agg(F.max_by("price", F.struct("n", -F.col("price"))).alias("price"))
    in_time = Window.partitionBy("product_id").orderBy("event_time")
    starts = usual.withColumn("before", F.lag("price").over(in_time)).where("before is null or before != price")
    return starts.select("product_id", "price", F.col("event_time").alias("valid_from"),
                         F.date_sub(F.lead("event_time").over(in_time), 1).alias("valid_to"))


def prices_on(periods: DataFrame, days: DataFrame) -> DataFrame:
    """``days`` (``product_id``, ``day`` and any other columns) with the ``valid_price`` of that day, NULL before the first period.

    Each distinct product and day is looked up once, by carrying the last period's start forward, so many rows
    for one product do not meet all of its periods.
    """
    asked = days.select("product_id", "day").distinct()
    starts = periods.select("product_id", F.col("valid_from").alias("day"), F.col("price").alias("valid_price"))
    # Of one day, the period's start comes first.
    in_time = Window.partitionBy("product_id").orderBy("day", F.col("valid_price").isNull())
    found = starts.unionByName(asked, allowMissingColumns=True).select(
        "product_id", "day", F.col("valid_price").isNull().alias("asked"), F.last("valid_price", True).over(in_time).alias("valid_price"))
    return days.join(found.where("asked").drop("asked"), ["product_id", "day"], "left")
