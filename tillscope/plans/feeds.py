"""Dashboard feeds built from the stored report tables.

The dashboard draws a province map, top-ten bars, a daily trend and two
pies. Every series is computed here as a Spark query over the stored report
tables (one row per key), so the page only renders what it receives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from tillscope import session
from tillscope.operators.positions import sorted_positions
from tillscope.operators.ranking import percent_of, top_k, with_position
from tillscope.schema import REPORTS
from tillscope.sinks.exports import write_json
from tillscope.sources.tables import stored_report

TOP_N = 10
MONEY = "decimal(18,2)"


def _value(report: str) -> str:
    spec = REPORTS[report]
    return spec.money or spec.count


def _name_value(feed: str, df: DataFrame, report: str) -> DataFrame:
    return df.select(F.lit(feed).alias("feed"), F.col(REPORTS[report].key).alias("name"),
                     F.col(_value(report)).cast(MONEY).alias("value"))


def top_brands_stored(brands: DataFrame) -> DataFrame:
    """The ten stored brands with the largest total_sales, ties by brand ascending."""
    return top_k(brands, TOP_N, [F.col("total_sales").desc(), F.col("brand").asc()])


def name_value_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """(feed, name, value) records of the gender, age, category and top-ten brand charts."""
    return (_name_value("gender", tables["gender"], "gender")
            .unionByName(_name_value("age", tables["age"], "age"))
            .unionByName(_name_value("category", tables["category"], "category"))
            .unionByName(_name_value("brand", top_brands_stored(tables["brand"]), "brand")))


def _stored(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {r: stored_report(spark, data_dir, r) for r in REPORTS}


def name_value_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name/value pairs of the gender, age, category and brand charts from the stored tables."""
    return name_value_rows(_stored(spark, data_dir))


def json_feeds(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Each feed's JSON records in the shape the dashboard reads."""
    feeds = {
        "gender": tables["gender"].select(F.col("gender").alias("name"), F.col("count").alias("value")),
        "age": tables["age"].select(F.col("age_group").alias("name"), F.col("count").alias("value")),
        "category": tables["category"].select(F.col("category").alias("name"),
                                              F.col("total_sales").alias("value")),
        "brand": top_brands_stored(tables["brand"]).select(
            F.col("brand").alias("name"), F.col("total_sales").alias("value")),
        "daily": tables["daily"].select("date", F.col("total_sales").alias("totalSales")),
        "province": tables["province"].select("province", "count"),
    }
    return feeds


def export_json(tables: dict[str, DataFrame], out_dir: str | None) -> DataFrame:
    """Write one folder of JSON Lines per feed (when ``out_dir`` is given); return all records.

    The returned rows are (feed, name, value) with the measure as decimal(18,2).
    """
    feeds = json_feeds(tables)
    out = None
    for feed, records in feeds.items():
        if out_dir:
            write_json(records, f"{out_dir}/{feed}")
        name, value = records.columns
        rows = records.select(F.lit(feed).alias("feed"), F.col(name).alias("name"),
                              F.col(value).cast(MONEY).alias("value"))
        out = rows if out is None else out.unionByName(rows)
    return out


def json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six stored reports published as JSON records, one folder per feed."""
    out = session.new_run_folder(spark, "json")
    return export_json(_stored(spark, data_dir), out)


def _feed(feed: str, df: DataFrame, name: str, value: str, position=None, percent=None) -> DataFrame:
    return df.select(
        F.lit(feed).alias("feed"), F.col(name).alias("name"), F.col(value).cast(MONEY).alias("value"),
        (position if position is not None else F.lit(None)).cast("int").alias("position"),
        (percent if percent is not None else F.lit(None)).cast("decimal(5,2)").alias("percent"))


def dashboard_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Every dashboard series: map, top lists, trend and shares, as (feed, name, value, position, percent)."""
    prov = tables["province"]
    prov_top = with_position(
        top_k(prov, TOP_N, [F.col("count").desc(), F.col("province").asc()]),
        [F.col("count").asc(), F.col("province").desc()])
    daily = sorted_positions(tables["daily"], [F.col("date").asc()])
    brand = with_position(top_brands_stored(tables["brand"]),
                          [F.col("total_sales").desc(), F.col("brand").asc()])
    cat_top = with_position(
        top_k(tables["category"], TOP_N, [F.col("total_sales").desc(), F.col("category").asc()]),
        [F.col("total_sales").asc(), F.col("category").asc()])

    def shares(df: DataFrame) -> DataFrame:
        return df.withColumn("total", F.sum("count").over(Window.partitionBy()))

    gender = shares(tables["gender"])
    age = shares(tables["age"])
    return (_feed("province", prov, "province", "count")
            .unionByName(_feed("province_top", prov_top, "province", "count", F.col("position")))
            .unionByName(_feed("daily", daily, "date", "total_sales", F.col("position")))
            .unionByName(_feed("gender", gender, "gender", "count",
                               percent=percent_of("count", "total")))
            .unionByName(_feed("age", age, "age_group", "count", percent=percent_of("count", "total")))
            .unionByName(_feed("brand", brand, "brand", "total_sales", F.col("position")))
            .unionByName(_feed("category_top", cat_top, "category", "total_sales", F.col("position"))))


def dashboard_feed_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """All dashboard series from the stored tables, each feed also written as JSON records."""
    rows = dashboard_rows(_stored(spark, data_dir)).checkpoint(eager=True)
    out = session.new_run_folder(spark, "dashboard")
    rows.write.mode("errorifexists").partitionBy("feed").json(out)
    return rows
