"""Stored buyer sketches that answer how many distinct buyers any range of days had.

Distinct counts of single days can't be added up, since a buyer of several days would count several
times. A sketch can: it is a few kilobytes that stand for a set of buyers, and two sketches merge into that
of both sets. One sketch per day and province is kept, and one per month, so that a year takes
about a dozen merges instead of 365.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

# The base-2 logarithm of a sketch's slots: a standard error of about 1.2%.
SKETCH_SIZE = 13


def store_buyer_sketches(purchases: DataFrame, folder: str) -> DataFrame:
    """Write the sketches to the new ``folder``: ``province``, ``first_day``, ``buyers`` and ``span`` (day or month).

    Rows without a day, buyer or province are left out; provinces compare exactly. Months are
    merged from the stored days, so the log is read once.
    """
    spark = purchases.sparkSession
    rows = purchases.where("event_time is not null and user_id is not null and local != ''")
    rows.groupBy(F.col("local").alias("province"), F.col("event_time").alias("first_day")).agg(
        F.hll_sketch_agg("user_id", SKETCH_SIZE).alias("buyers")).write.parquet(f"{folder}/span=day")
    days = spark.read.parquet(f"{folder}/span=day")
    days.groupBy("province", F.trunc("first_day", "month").alias("first_day")).agg(
        F.hll_union_agg("buyers").alias("buyers")).write.parquet(f"{folder}/span=month")
    return spark.read.parquet(folder)


def _summary(day: Column) -> Column:
    """The stored sketch that covers a day of a period: its month's, if the whole month lies in the period."""
    month = F.trunc(day, "month")
    whole = (month >= F.col("first")) & (F.last_day(day) <= F.col("last"))
    return F.struct(F.when(whole, "month").otherwise("day").alias("span"), F.when(whole, month).otherwise(day).alias("first_day"))


def distinct_buyers(sketches: DataFrame, periods: DataFrame) -> DataFrame:
    """Each of ``periods`` (``first`` and ``last`` day, any other columns) by ``province``, with ``buyers_estimate``.

    Both days count. Provinces without a buyer in a period are left out.
    """
    needed = periods.select("*", F.inline(F.array_distinct(F.transform(F.sequence("first", "last"), _summary))))
    merged = needed.join(sketches, ["span", "first_day"]).groupBy("province", *periods.columns).agg(
        F.hll_union_agg("buyers").alias("buyers"))
    return merged.select("province", *periods.columns, F.hll_sketch_estimate("buyers").cast("double").alias("buyers_estimate"))
