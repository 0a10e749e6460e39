"""What will sell, and to whom: demand forecasts and recommendations, each stored with a measure of how well it does."""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillscope.operators.forecast import HORIZON, average_forecast, family_days, forecast_error, weekday_forecast
from tillscope.operators.recommendations import learn_taste, purchase_history, recommend, split_history
from tillscope.plans.ingest import run_database
from tillscope.sinks.fact_table import replace_table
from tillscope.sources.tables import purchases


def forecast_check(days: DataFrame, last: datetime.date) -> DataFrame:
    """Errors on the last four weeks of ``days``, forecast from those before: ours, and that of plain averages."""
    cut = last - datetime.timedelta(HORIZON)
    known, hidden = days.where(F.col("date") <= F.lit(cut)), days.where(F.col("date") > F.lit(cut))
    ours = forecast_error(weekday_forecast(known, cut), hidden).withColumn("method", F.lit("weekdays"))
    return ours.unionByName(forecast_error(average_forecast(known, cut), hidden).withColumn("method", F.lit("average")))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected purchase rows per product family and day of the next four weeks; ``demand_error`` holds the check."""
    days = family_days(purchases(spark, data_dir)).checkpoint()
    last = days.agg(F.max("date")).first()[0]
    if last is None:
        return spark.createDataFrame([], "top_category string, date date, expected_rows double")
    database, location = run_database(spark, "forecast")
    replace_table(forecast_check(days, last), database, "demand_error", location)
    return replace_table(weekday_forecast(days, last), database, "demand", location)


def recommendation_check(before: DataFrame, after: DataFrame, taste: float) -> DataFrame:
    """How many of the later purchases ``after`` the lists made from ``before`` hold (``hits``), with ``taste`` and without.

    Without taste, everyone gets the best sellers. If that is what was learned, there is one row.
    """
    hits = [recommend(before, t).join(after, ["user_id", "product_id"]).agg(F.lit(t).alias("taste"), F.count(F.lit(1)).alias("hits"))
            for t in sorted({0.0, taste})]
    return reduce(DataFrame.unionByName, hits)


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten new products for every buyer; ``recommendation_hits`` holds the check on each buyer's latest purchase day."""
    database, location = run_database(spark, "recommendations")
    history = purchase_history(purchases(spark, data_dir)).checkpoint()
    before, after = split_history(history)
    taste = learn_taste(before, after)
    replace_table(recommendation_check(before, after, taste), database, "recommendation_hits", location)
    return replace_table(recommend(history, taste), database, "recommendations", location)
