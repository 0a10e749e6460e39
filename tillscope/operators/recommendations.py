"""Products that a buyer may want next, from what all buyers bought.

The score of a product is the chance that the buyer's next purchase is this one: either anyone's purchase, or one to the buyer's
taste, which draws a category from the buyer's own purchases and then a product by its buyers within the category. How often
taste decides is learned from purchases that were held back. A category's products keep their order for every
buyer, so the best ten new ones are the first ten places that its own products leave free. Only those are
looked up, which makes the work grow with the purchases and still finds the best of all products.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from tillscope.operators.joins import materialize_small
from tillscope.operators.positions import sorted_positions

TOP = 10
# How often taste may decide; 0 recommends everyone the best sellers.
TASTES = (0.0, 0.01, 0.02, 0.05, 0.1, 0.2, 0.3, 0.5, 0.7, 0.9)


def buyer_products(purchases: DataFrame) -> DataFrame:
    """Each ``user_id`` with each ``product_id`` it bought and the row's ``category_id`` (the smallest, if several)."""
    return purchases.where("user_id is not null and product_id is not null").groupBy("user_id", "product_id").agg(
        F.min("category_id").alias("category_id"))


def _product_shares(bought: DataFrame) -> DataFrame:
    """Every product with its category, its buyers ``n``, and its share of all purchases and of its category's."""
    products = bought.groupBy("product_id").agg(F.coalesce(F.min("category_id"), F.lit("")).alias("category"), F.count(F.lit(1)).alias("n")).checkpoint()
    total = products.agg(F.sum("n")).first()[0] or 1
    sizes = products.groupBy("category").agg(F.sum("n").alias("category_n"))
    return products.join(sizes, "category").select("product_id", "category", "n", (F.col("n") / total).alias("share"),
                                                   (F.col("n") / F.col("category_n")).alias("share_in_category"))


def _tastes(bought: DataFrame, products: DataFrame) -> DataFrame:
    """The products that each buyer ``held`` per category, and their share ``liking`` of all the buyer has."""
    held = bought.select("user_id", "product_id").join(products.select("product_id", "category"), "product_id").groupBy("user_id", "category").agg(
        F.count(F.lit(1)).alias("held"))
    total = F.sum("held").over(Window.partitionBy("user_id"))
    return held.select("user_id", "category", "held", (F.col("held") / total).alias("liking"))


def learn_taste(before: DataFrame, after: DataFrame) -> float:
    """How often taste decides: of ``TASTES``, the value under which the later purchases ``after`` are likeliest."""
    products = materialize_small(_product_shares(before))
    seen = after.join(products, "product_id").join(_tastes(before, products), ["user_id", "category"], "left")
    own = F.coalesce("liking", F.lit(0.0)) * F.col("share_in_category")
    likelihoods = seen.agg(*(F.sum(F.ln((1 - t) * F.col("share") + t * own)) for t in TASTES)).first()
    if likelihoods[0] is None:  # no later purchase of a known product
        return 0.0
    return max(zip(TASTES, likelihoods), key=lambda pair: pair[1])[0]


def free_places(held: DataFrame, group: list[str], place: str) -> DataFrame:
    """The first ``TOP`` places, counted from 1, that are missing among each ``group``'s different ``place`` values."""
    order = Window.partitionBy(*group).orderBy(place)
    taken, before = F.row_number().over(order), F.coalesce(F.lag(place).over(order), F.lit(0))
    gaps = held.select(*group, F.col(place).alias("_place"), taken.alias("_taken"), before.alias("_before"),
                       F.lead(place).over(order).isNull().alias("_last"))
    # So many more places may follow a held one: those before it are either held or were free.
    first, wanted = F.col("_before") + 1, TOP - (F.col("_before") - F.col("_taken") + 1)
    inner = F.when((wanted > 0) & (F.col("_place") > first), F.sequence(first, F.least(F.col("_place") - 1, F.col("_before") + wanted)))
    left = TOP - (F.col("_place") - F.col("_taken"))
    beyond = F.when(F.col("_last") & (left > 0), F.sequence(F.col("_place") + 1, F.col("_place") + left))
    none = F.array().cast("array<bigint>")
    return gaps.select(*group, F.explode(F.concat(F.coalesce(inner, none), F.coalesce(beyond, none))).alias(place))


def recommend(bought: DataFrame, taste: float) -> DataFrame:
    """Ten products per buyer of ``bought`` (see :func:`buyer_products`) that it lacks, best first; fewer only if no more exist.

    Equal scores are ordered by ``product_id``. ``bought`` is read several times.
    """
    order = [F.col("n").desc(), F.col("product_id")]
    products = sorted_positions(_product_shares(bought), order, "place")
    if taste:
        products = sorted_positions(products, order, "place_in_category", ["category"])
    products = materialize_small(products)
    common = (1 - taste) * F.col("share")
    held = bought.select("user_id", "product_id").join(products, "product_id")
    offers = free_places(held, ["user_id"], "place").join(products, "place").select("user_id", "product_id", common.alias("score"))
    if taste:
        liked = free_places(held, ["user_id", "category"], "place_in_category").join(products, ["category", "place_in_category"]).join(
            _tastes(bought, products), ["user_id", "category"])
        # A product found both ways has its full score in its category.
        offers = offers.unionByName(liked.select(
            "user_id", "product_id", (common + taste * F.col("liking") * F.col("share_in_category")).alias("score"))).groupBy(
            "user_id", "product_id").agg(F.max("score").alias("score"))
    best = Window.partitionBy("user_id").orderBy(F.col("score").desc(), "product_id")
    return offers.select("user_id", F.row_number().over(best).alias("rank"), "product_id", "score").where(F.col("rank") <= TOP)


def purchase_history(purchases: DataFrame) -> DataFrame:
    """:func:`buyer_products`, each with ``is_new``: first bought on the buyer's latest day, of two or more.

    ``earlier_category_id`` is the smallest category among the rows before that day. Rows without a day count as earlier.
    """
    undated = F.max(F.col("event_time").isNull())
    days = purchases.where("user_id is not null").groupBy("user_id", "product_id", "category_id").agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("latest"), undated.alias("undated"))
    buyer = Window.partitionBy("user_id")
    first, latest = F.min("first").over(buyer), F.max("latest").over(buyer)
    earlier = F.col("undated") | (F.col("first") < latest) | (first == latest)
    # Sent to their buyer and sorted once, the rows need no second shuffle or sort for its products.
    sent = days.repartition("user_id").sortWithinPartitions("user_id", "product_id")
    return sent.withColumn("earlier", earlier).where("product_id is not null").groupBy("user_id", "product_id").agg(
        F.min("category_id").alias("category_id"), F.min(F.when(F.col("earlier"), F.col("category_id"))).alias("earlier_category_id"),
        (~F.max("earlier")).alias("is_new"))


def split_history(history: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The two parts of :func:`latest_day_split`, from a :func:`purchase_history`."""
    before = history.where(~F.col("is_new")).select("user_id", "product_id", F.col("earlier_category_id").alias("category_id"))
    return before, history.where("is_new").select("user_id", "product_id")


def latest_day_split(purchases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What buyers with two or more days bought before their latest day, and the new products they bought on it."""
    return split_history(purchase_history(purchases))
