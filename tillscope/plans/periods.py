"""Questions about periods: buyers of any range of days, unusual sales days, runs of months."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tillscope import session
from tillscope.functions import round_money
from tillscope.operators.buyer_sketches import distinct_buyers, store_buyer_sketches
from tillscope.operators.reports import EXACT, daily_totals
from tillscope.sources.tables import purchases

PERIOD_DAYS = (7, 30, 365)
# Earlier weeks that tell a weekday's usual sales, and how many spreads away a day is unusual.
WEEKS, SPREADS = 8, 5


def distinct_buyers_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per province in the week, month and year up to each month's end, from stored sketches alone."""
    sketches = store_buyer_sketches(purchases(spark, data_dir), session.new_run_folder(spark, "buyer-sketches"))
    ends = sketches.where("span = 'month'").select(F.last_day("first_day").alias("last")).distinct()
    periods = ends.select("last", F.explode(F.array(*map(F.lit, PERIOD_DAYS))).alias("days")).select(
        F.date_sub("last", F.col("days") - 1).alias("first"), "last", "days")
    return distinct_buyers(sketches, periods).select("province", F.col("last").alias("period_end"), "days", "buyers_estimate")


def _median(values: Column) -> Column:
    """The mean of the middle two of ``WEEKS`` decimals, exactly."""
    ordered = F.sort_array(values)
    return (F.get(ordered, WEEKS // 2 - 1) + F.get(ordered, WEEKS // 2)) * F.lit("0.5").cast("decimal(2,1)")


def unusual_days(log: DataFrame) -> DataFrame:
    """Days whose sales lie more than five spreads from the usual ones of their weekday.

    The usual sales are the median of the eight weeks before, the spread is the median distance from it. Days
    without sales count as 0. Only the daily totals are windowed: one row per day, however large the log.
    """
    daily = daily_totals(log).select(F.col("event_time").alias("day"), round_money(F.col(EXACT)).alias("total_sales"))
    calendar = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).select(F.explode(F.sequence("first", "last")).alias("day"))
    filled = calendar.join(daily, "day", "left").select("day", F.coalesce("total_sales", F.lit(0).cast("decimal(18,2)")).alias("total_sales"))
    before = Window.partitionBy(F.dayofweek("day")).orderBy("day").rowsBetween(-WEEKS, -1)
    weeks = filled.withColumn("weeks", F.collect_list("total_sales").over(before)).where(F.size("weeks") == WEEKS)
    usual = weeks.withColumn("usual", _median(F.col("weeks")))
    spread = _median(F.transform("weeks", lambda sales: F.abs(sales - F.col("usual"))))
    return usual.where(F.abs(F.col("total_sales") - F.col("usual")) > spread * SPREADS).select(
        F.date_format("day", "yyyy-MM-dd").alias("date"), "total_sales", round_money(F.col("usual")).alias("usual_sales"))


def unusual_sales_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales festivals, outages and mistyped prices: days far from the usual for their weekday."""
    return unusual_days(purchases(spark, data_dir))


def buyer_purchase_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each buyer's longest run of months with a purchase, the latest of equally long ones."""
    month = (F.year("event_time") * 12 + F.month("event_time") - 1).alias("month")
    months = purchases(spark, data_dir).where("user_id is not null and event_time is not null").select("user_id", month).distinct()
    # In a run, the month and its place among the buyer's months rise together.
    run = F.col("month") - F.row_number().over(Window.partitionBy("user_id").orderBy("month"))
    runs = months.withColumn("run", run).groupBy("user_id", "run").agg(
        F.count(F.lit(1)).alias("length"), F.min("month").alias("first"), F.max("month").alias("last"))
    best = runs.groupBy("user_id").agg(F.max(F.struct("length", "last", "first")).alias("best"), F.sum("length").alias("active"))
    text = lambda month: F.format_string("%04d-%02d", F.floor(month / 12), month % 12 + 1)
    return best.select("user_id", F.col("best.length").cast("int").alias("longest_run"), text(F.col("best.first")).alias("first_month"),
                       text(F.col("best.last")).alias("last_month"), F.col("active").cast("int").alias("active_months"))
