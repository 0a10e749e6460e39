"""Sales and audience reports over the purchase log of a data folder.

Each function takes a session and the folder holding ``purchases.parquet``
and returns a lazy DataFrame; nothing is collected. Every query reads only
the columns it needs, so the Parquet scan prunes the other ten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillscope import functions as fx
from tillscope.operators import audience, categories, filters, reports, sketches
from tillscope.operators.cube import sales_cube as cube_of_sales
from tillscope.operators.ranking import share_of_total as add_share
from tillscope.operators.positions import sorted_positions
from tillscope.operators.ranking import top_k, with_position
from tillscope.operators.reports import EXACT
from tillscope.sources.tables import purchases

TOP_N = 10


def daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per calendar day."""
    return reports.daily_sales(purchases(spark, data_dir))


def category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales per whole category code."""
    return reports.category_sales(purchases(spark, data_dir))


def brand_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total sales and row count per brand, every brand kept."""
    return reports.brand_sales(purchases(spark, data_dir))


def province_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows per province value as found."""
    return reports.province_counts(purchases(spark, data_dir))


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows per gender value as found."""
    return reports.gender_distribution(purchases(spark, data_dir))


def age_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows per age band."""
    return reports.age_distribution(purchases(spark, data_dir))


def age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """The band of every distinct age found in the log."""
    return reports.age_bands_found(purchases(spark, data_dir))


def sales_grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: total sales over dated, priced rows."""
    return reports.sales_grand_total(purchases(spark, data_dir))


def count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read against rows aggregated, per report."""
    return reports.count_reconciliation(purchases(spark, data_dir))


def province_max_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the largest province count, the top of the map's colour scale."""
    return reports.province_max_count(purchases(spark, data_dir))


def select_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day and price of the rows that have both."""
    return filters.select_not_null(purchases(spark, data_dir), ["event_time", "price"],
                                   ["event_time", "price"])


def filter_non_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province values a count report groups: non-NULL and non-empty, untrimmed."""
    return filters.filter_non_empty(purchases(spark, data_dir), "local", "province")


def valid_day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day text key and price of every dated row."""
    return filters.valid_day_key(purchases(spark, data_dir))


def default_price_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand and price of branded rows, a missing price counted as zero."""
    return filters.default_price_zero(purchases(spark, data_dir))


def round_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct price with its cents rounding, as a decimal and as text."""
    prices = purchases(spark, data_dir).where(F.col("price").isNotNull()).select("price").distinct()
    return prices.select("price", fx.round_money(F.col("price")).alias("rounded"),
                         fx.money_text(F.col("price")).alias("text"))


def _money(name: str):
    return fx.round_money(F.col(name))


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling brands; exactly ten when there are at least ten."""
    totals = reports.brand_totals(purchases(spark, data_dir))
    best = top_k(totals, TOP_N, [F.col(EXACT).desc(), F.col("brand").asc()])
    return best.select("brand", _money(EXACT).alias("total_sales"), "total_count")


def top_provinces(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest provinces; position 1 is the tenth, 10 the largest (bar-chart order)."""
    counts = reports.province_counts(purchases(spark, data_dir))
    best = top_k(counts, TOP_N, [F.col("count").desc(), F.col("province").asc()])
    return with_position(best, [F.col("count").asc(), F.col("province").desc()]).select(
        "province", "count", "position")


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling categories with their sales rank 1..10."""
    totals = reports.category_totals(purchases(spark, data_dir))
    order = [F.col(EXACT).desc(), F.col("category").asc()]
    best = with_position(top_k(totals, TOP_N, order), order, name="rank")
    return best.select("category", _money(EXACT).alias("total_sales"), "rank")


def rank_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every category numbered from best-selling down; ties get distinct numbers."""
    totals = reports.category_totals(purchases(spark, data_dir))
    ranked = sorted_positions(totals, [F.col(EXACT).desc(), F.col("category").asc()], name="rank")
    return ranked.select("category", _money(EXACT).alias("total_sales"),
                         F.col("rank").cast("bigint").alias("rank"))


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of the daily, category and age report rows in ascending key order."""
    p = purchases(spark, data_dir)
    keyed = (reports.daily_sales(p).select(F.lit("daily").alias("report"), F.col("date").alias("key"))
             .unionByName(reports.category_sales(p).select(
                 F.lit("category").alias("report"), F.col("category").alias("key")))
             .unionByName(reports.age_distribution(p).select(
                 F.lit("age").alias("report"), F.col("age_group").alias("key"))))
    ranked = sorted_positions(keyed, [F.col("key").asc()], partition=["report"])
    return ranked.select("report", "key", F.col("position").cast("bigint").alias("position"))


def sort_by_measure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions of brand, category, province and gender rows, largest measure first."""
    p = purchases(spark, data_dir)
    measure = "decimal(38,4)"
    keyed = (reports.brand_totals(p).select(
                F.lit("brand").alias("report"), F.col("brand").alias("key"),
                F.col(EXACT).cast(measure).alias("measure"))
             .unionByName(reports.category_totals(p).select(
                 F.lit("category").alias("report"), F.col("category").alias("key"),
                 F.col(EXACT).cast(measure).alias("measure")))
             .unionByName(reports.province_counts(p).select(
                 F.lit("province").alias("report"), F.col("province").alias("key"),
                 F.col("count").cast(measure).alias("measure")))
             .unionByName(reports.gender_distribution(p).select(
                 F.lit("gender").alias("report"), F.col("gender").alias("key"),
                 F.col("count").cast(measure).alias("measure"))))
    ranked = sorted_positions(keyed, [F.col("measure").desc(), F.col("key").asc()],
                              partition=["report"])
    return ranked.select("report", "key", F.col("position").cast("bigint").alias("position"))


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gender's and age band's percentage of its report's counted rows."""
    p = purchases(spark, data_dir)
    rows = (reports.gender_distribution(p).select(
                F.lit("gender").alias("report"), F.col("gender").alias("name"), "count")
            .unionByName(reports.age_distribution(p).select(
                F.lit("age").alias("report"), F.col("age_group").alias("name"), "count")))
    return add_share(rows, "count", partition=["report"])


def category_level_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales per category prefix at every level of the dotted path."""
    return categories.category_level_sales(purchases(spark, data_dir))


def daily_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales per top-level category."""
    return categories.daily_category_sales(purchases(spark, data_dir))


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales per top-level category."""
    return categories.monthly_category_sales(purchases(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, rows and buyers per month, province and product family, with all subtotals."""
    return cube_of_sales(purchases(spark, data_dir))


def distinct_users_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct buyers per province value."""
    return audience.distinct_users_by_province(purchases(spark, data_dir))


def distinct_users_by_age_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct buyers per age band."""
    return audience.distinct_users_by_age_band(purchases(spark, data_dir))


def approx_distinct_users_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct buyers per province, in bounded memory."""
    return audience.approx_distinct_users_by_province(purchases(spark, data_dir))


def approx_price_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile price per category."""
    return sketches.approx_price_quantiles_by_category(purchases(spark, data_dir))


def approx_top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brands holding the most rows, with estimated counts, in bounded memory."""
    return sketches.approx_top_brands(purchases(spark, data_dir))
