"""Products and brands: price periods, misspelt brand names, products that recur together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from tillscope.operators.price_periods import price_periods
from tillscope.operators.product_sets import closed_sets
from tillscope.sources.tables import purchases


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The periods in which each product kept one price."""
    return price_periods(purchases(spark, data_dir))


def one_edit_apart(names: DataFrame) -> DataFrame:
    """Pairs ``a`` and ``b`` of distinct ``name`` values that inserting, deleting or replacing one character makes equal.

    Every name meets only names that share a shortened form with it: without its i-th character it equals
    the other name, or the other name without its i-th character. Each pair appears once.
    """
    shortened = names.select("name", F.posexplode(F.expr(
        "transform(sequence(1, char_length(name)), i -> concat(left(name, i - 1), substr(name, i + 1)))")).alias("place", "form"))
    longer = shortened.select(F.col("name").alias("a"), "form").distinct().join(names.select(F.col("name").alias("form")), "form")
    other = shortened.select(F.col("name").alias("b"), "place", "form")
    replaced = shortened.withColumnRenamed("name", "a").join(other, ["place", "form"]).where("a < b")
    return longer.select("a", F.col("form").alias("b")).unionByName(replaced.select("a", "b"))


def brand_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand names one typing error apart, the more frequent first, with their purchase rows."""
    brands = purchases(spark, data_dir).where("brand != ''").groupBy(F.col("brand").alias("name")).agg(
        F.count(F.lit(1)).alias("n")).checkpoint()
    pairs = one_edit_apart(brands.select("name"))
    for side in ("a", "b"):
        pairs = pairs.join(brands.select(F.col("name").alias(side), F.struct((-F.col("n")).alias("order"), "name", "n").alias(f"of_{side}")), side)
    first, second = F.least("of_a", "of_b"), F.greatest("of_a", "of_b")
    return pairs.select(first["name"].alias("brand"), second["name"].alias("variant"), first["n"].alias("brand_count"),
                        second["n"].alias("variant_count"))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of three or more products that at least two orders hold, unless a larger set is in as many."""
    return closed_sets(purchases(spark, data_dir).select("order_id", "product_id"))
