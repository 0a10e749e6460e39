"""Buyers, baskets and data repairs over the purchase log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tillscope.functions import age_band, round_money
from tillscope.operators.joins import materialize_small
from tillscope.operators.parts import in_parts
from tillscope.operators.positions import sorted_positions
from tillscope.plans.ingest import FACT_TABLE, run_database
from tillscope.plans.refresh import FRESH, REPORT_ORDER
from tillscope.schema import FACT_COLUMNS, REPORTS
from tillscope.sinks.fact_table import load_fact_table, replace_table
from tillscope.sinks.report_store import as_report_rows
from tillscope.sources.tables import purchases, read_table, stored_report

# Products of one order that one task pairs with as many others.
BASKET_BLOCK = 1000


def gender_distribution_with_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows per gender, a missing or empty one counted as 未知, so that the counts cover the log."""
    known = F.when(F.col("sex") != "", F.col("sex")).otherwise("未知")
    return purchases(spark, data_dir).groupBy(known.alias("gender")).count()


def completed_years(birth: Column, day: Column) -> Column:
    """Age on ``day``; who was born on 29 February completes a year on 1 March of a common year."""
    early = F.date_format(day, "MMdd") < F.date_format(birth, "MMdd")
    return F.year(day) - F.year(birth) - early.cast("int")


def age_from_birth_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchase rows per age band, by the buyer's registered birth date instead of the log's age."""
    days = purchases(spark, data_dir).where("event_time is not null").groupBy("user_id", "event_time").count()
    buyers = read_table(spark, data_dir, "buyers").where("birth_date is not null").select("user_id", "birth_date")
    age = F.greatest(completed_years(F.col("birth_date"), F.col("event_time")), F.lit(0))
    return days.join(buyers, "user_id").groupBy(age_band(age).alias("age_group")).agg(F.sum("count").alias("count"))


def province_name(local: Column) -> Column:
    """A province without trailing blanks and without the 省 or 市 at its end."""
    return F.regexp_replace(F.regexp_replace(local, r"[ \t　]+\z", ""), r"(?<=.)[省市]\z", "")


def province_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of a province that differ only by a 省 or 市 at the end or by trailing blanks, with their rows."""
    counts = purchases(spark, data_dir).where("local is not null").groupBy(F.col("local").alias("variant")).count()
    named = counts.withColumn("province", province_name(F.col("variant"))).where("province != ''")
    several = named.groupBy("province").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("province")
    return named.join(several, "province").select("province", "variant", "count")


def remove_resent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the fact table with each distinct row once; ``<table>_removed`` tells how many rows went."""
    database, location = run_database(spark, "resent")
    log = purchases(spark, data_dir)
    cleaned = load_fact_table(in_parts(log, *FACT_COLUMNS).distinct(), database, FACT_TABLE, location)
    removed = log.agg(F.count(F.lit(1)).alias("before")).crossJoin(cleaned.agg(F.count(F.lit(1)).alias("after")))
    replace_table(removed.select((F.col("before") - F.col("after")).alias("rows")), database, f"{FACT_TABLE}_removed", location)
    return cleaned


def _with_score(buyers: DataFrame, value: str, score: str) -> DataFrame:
    """Add a score from 1 to 5: 1 + floor(5 x buyers with a smaller ``value`` / all buyers)."""
    placed = sorted_positions(buyers.select("user_id", value), [F.col(value), F.col("user_id")])
    total = buyers.count()
    scores = placed.groupBy(value).agg((1 + F.floor(5 * (F.min("position") - 1) / F.lit(max(total, 1)))).cast("int").alias(score))
    return buyers.join(scores, value)


def buyer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every buyer from 1 to 5 by recency, number of orders and money spent."""
    rows = purchases(spark, data_dir).where(
        "user_id is not null and event_time is not null and order_id is not null and price is not null")
    per_order = rows.groupBy("user_id", "order_id").agg(F.max("event_time").alias("last"), F.sum("price").alias("spent"))
    buyers = per_order.groupBy("user_id").agg(
        F.max("last").alias("last_purchase"), F.count(F.lit(1)).alias("orders"), F.sum("spent").alias("spent")).checkpoint()
    for value, score in (("last_purchase", "recency_score"), ("orders", "frequency_score"), ("spent", "monetary_score")):
        buyers = _with_score(buyers, value, score)
    return buyers.select("user_id", "last_purchase", "orders", round_money(F.col("spent")).alias("total_spent"),
                         "recency_score", "frequency_score", "monetary_score")


def buyer_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new buyers bought again in each later month."""
    months = purchases(spark, data_dir).where("user_id is not null and event_time is not null").select(
        "user_id", (F.year("event_time") * 12 + F.month("event_time") - 1).alias("month")).distinct()
    first = months.groupBy("user_id").agg(F.min("month").alias("first"))
    counts = months.join(first, "user_id").groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("buyers"))
    # One row per pair of months: a small table.
    size = F.max(F.when(F.col("months_since") == 0, F.col("buyers"))).over(Window.partitionBy("first"))
    percent = F.round(F.col("buyers").cast("decimal(18,0)") * 100 / size.cast("decimal(18,0)"), 2)
    cohort = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return counts.select(cohort.alias("cohort"), F.col("months_since").cast("int").alias("months_since"), "buyers",
                         percent.cast("decimal(5,2)").alias("retention"))


def product_pairs(baskets: DataFrame, block: int = BASKET_BLOCK) -> DataFrame:
    """Every two products of each order, once, as ``product_a`` < ``product_b``.

    An order with more than ``block`` products, such as one that stands for an unknown order, is cut into blocks. Each task then
    pairs two blocks, so no task has to pair a whole large order.
    """
    large = baskets.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks")).where("blocks > 1")
    cut = baskets.join(materialize_small(large), "order_id", "left").fillna(1, "blocks").withColumn(
        "own", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    first = cut.select("order_id", F.col("product_id").alias("product_a"), F.col("own").alias("block_a"), other.alias("block_b"))
    second = cut.select("order_id", F.col("product_id").alias("product_b"), F.col("own").alias("block_b"), other.alias("block_a"))
    return first.join(second, ["order_id", "block_a", "block_b"]).where("product_a < product_b").select("order_id", "product_a", "product_b")


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every two products that share an order: the orders that hold both, and those that hold each."""
    baskets = purchases(spark, data_dir).where("order_id is not null and product_id is not null").select(
        "order_id", "product_id").distinct()
    sizes = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("orders"))
    pairs = product_pairs(baskets)
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
    for side in ("a", "b"):
        together = together.join(sizes.select(F.col("product_id").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    return together.select("product_a", "product_b", "orders", "orders_a", "orders_b")


def stored_report_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every stored report row with what the purchase log gives now."""
    log, out = purchases(spark, data_dir), None
    for report in REPORT_ORDER:
        fresh = FRESH[report](log).select(*REPORTS[report].columns)
        sides = [as_report_rows(report, side).select("report", "key", F.col("total_sales").alias(f"{name}_sales"), F.col("count").alias(f"{name}_count"),
                                                    F.lit(True).alias(name)) for name, side in (("stored", stored_report(spark, data_dir, report)), ("fresh", fresh))]
        both = sides[0].join(sides[1], ["report", "key"], "full")
        out = both if out is None else out.unionByName(both)
    same = F.col("stored_sales").eqNullSafe(F.col("fresh_sales")) & F.col("stored_count").eqNullSafe(F.col("fresh_count"))
    status = F.when(F.col("stored").isNull(), "missing").when(F.col("fresh").isNull(), "stale").when(same, "equal").otherwise("changed")
    return out.select("report", "key", "stored_sales", "fresh_sales", "stored_count", "fresh_count", status.alias("status"))
