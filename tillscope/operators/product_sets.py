"""Sets of products that recur together in orders, grown level by level."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def _frequent(held: DataFrame, least_orders: int) -> DataFrame:
    """``held`` (``order_id``, ``products``) without the sets that fewer than ``least_orders`` orders hold, and their ``orders``."""
    sets = held.groupBy("products").agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= least_orders)
    return held.join(sets, "products")


def closed_sets(lines: DataFrame, least_size: int = 3, least_orders: int = 2) -> DataFrame:
    """``products`` (ascending) and ``orders`` of every set that recurs, unless a larger set is in as many orders.

    ``lines`` are ``order_id`` and ``product_id``; lines without one of them, and repeats, don't count. A set can only recur if
    what it grew from recurs: each level adds one product to the sets that passed the level below,
    in the orders that hold them. The number of levels is the size of the largest set that recurs.
    """
    baskets = lines.where("order_id is not null and product_id is not null").distinct()
    singles = _frequent(baskets.select("order_id", F.array("product_id").alias("products")), least_orders).drop("orders").checkpoint()
    goods, held, size, levels = singles.select("order_id", F.col("products")[0].alias("next")), singles, 1, []
    while not held.isEmpty():
        held = held.drop("orders").join(goods, "order_id").where(F.col("next") > F.element_at("products", -1)).select(
            "order_id", F.concat("products", F.array("next")).alias("products"))
        held, size = _frequent(held, least_orders).checkpoint(), size + 1
        if size >= least_size:
            levels.append(held.select("products", "orders").distinct())
    found = levels[-1] if levels else singles.select("products", F.lit(0).cast("long").alias("orders")).limit(0)
    for smaller, larger in zip(levels, levels[1:]):
        parts = larger.select(F.explode(F.transform("products", lambda left_out: F.array_remove("products", left_out))).alias("products"), "orders")
        found = found.unionByName(smaller.join(parts, ["products", "orders"], "left_anti"))
    return found
