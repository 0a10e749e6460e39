"""Copies of the purchase log: one with missing values repaired, one for outsiders without the buyers' identities."""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tillscope import session
from tillscope.functions import age_band
from tillscope.operators.joins import materialize_small
from tillscope.operators.price_periods import price_periods, prices_on
from tillscope.plans.ingest import FACT_TABLE, run_database
from tillscope.schema import FACT_COLUMNS
from tillscope.sinks.fact_table import replace_table
from tillscope.sources.tables import purchases

# A buyer's traits are published only if at least this many buyers share them.
MIN_BUYERS = 5
TRAITS = ("age_group", "sex", "local")
HMAC_BLOCK = 64


def repaired_log(log: DataFrame) -> DataFrame:
    """``log`` with missing category codes and prices filled in, and two columns that tell where.

    A code comes from the rows of the same category id, if those agree on one. A price is the one that the product had on that
    day. Values that are there stay. Repairing the result again changes nothing.
    """
    codes = log.where("category_id is not null").groupBy("category_id").agg(
        F.min("category_code").alias("known_code"), F.max("category_code").alias("last_code")).where("known_code = last_code")
    unpriced = log.where("price is null and product_id is not null and event_time is not null").select(
        "product_id", F.col("event_time").alias("day")).distinct()
    prices = prices_on(price_periods(log), unpriced).where("valid_price is not null").withColumnRenamed("day", "event_time")
    found = log.join(materialize_small(codes.drop("last_code")), "category_id", "left").join(
        materialize_small(prices), ["product_id", "event_time"], "left")
    filled = {"category_code": "known_code", "price": "valid_price"}
    return found.select(
        *(F.coalesce(c, filled[c]).alias(c) if c in filled else F.col(c) for c in FACT_COLUMNS),
        (F.col("category_code").isNull() & F.col("known_code").isNotNull()).alias("category_filled"),
        (F.col("price").isNull() & F.col("valid_price").isNotNull()).alias("price_filled"))


def repair_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the repaired fact table; ``<table>_filled`` tells how many codes and prices were filled."""
    database, location = run_database(spark, "repaired")
    repaired = replace_table(repaired_log(purchases(spark, data_dir)), database, FACT_TABLE, location)
    replace_table(repaired.agg(F.count_if("category_filled").alias("category_codes"), F.count_if("price_filled").alias("prices")),
                  database, f"{FACT_TABLE}_filled", location)
    return repaired


def _hmac_keys(secret: bytes) -> tuple[bytearray, bytearray]:
    """The inner and outer key of HMAC-SHA256 for a secret of at most 64 bytes."""
    padded = secret.ljust(HMAC_BLOCK, b"\0")
    return bytearray(b ^ 0x36 for b in padded), bytearray(b ^ 0x5C for b in padded)


def _pseudonym(kind: str, value: Column) -> Column:
    """HMAC-SHA256 of ``kind:value`` in hex, with the keys of the columns ``inner`` and ``outer``."""
    message = F.concat(F.lit(f"{kind}:"), value).cast("binary")
    return F.sha2(F.concat("outer", F.unhex(F.sha2(F.concat("inner", message), 256))), 256)


def anonymous_log(log: DataFrame, secret: bytes, min_buyers: int = MIN_BUYERS) -> DataFrame:
    """``log`` without identities: keyed pseudonyms for buyers and orders, and traits only where enough buyers share them.

    Exports made with the same ``secret`` (16 to 64 random bytes) have the same pseudonyms; nobody can compute them without it.
    It travels as a one-row table, since a constant would show in query plans and event logs.
    """
    if not 16 <= len(secret) <= HMAC_BLOCK:
        raise ValueError(f"the secret must have 16 to {HMAC_BLOCK} bytes")
    keys = log.sparkSession.createDataFrame([_hmac_keys(secret)], "inner binary, outer binary")
    rows = log.withColumn("age_group", age_band(F.col("age")))
    shared = rows.groupBy(*TRAITS).agg(F.count_distinct("user_id").alias("buyers")).where(F.col("buyers") >= min_buyers)
    common = materialize_small(shared.select(*(F.col(t).alias(f"common_{t}") for t in TRAITS), F.lit(True).alias("common")))
    same = [F.col(t).eqNullSafe(F.col(f"common_{t}")) for t in TRAITS]
    return rows.join(common, same, "left").join(F.broadcast(keys)).select(
        _pseudonym("buyer", F.col("user_id")).alias("buyer"), _pseudonym("order", F.col("order_id")).alias("order_ref"),
        "event_time", "product_id", "category_code", "brand", "price", *(F.when(F.col("common"), F.col(t)).alias(t) for t in TRAITS))


def anonymous_log_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the log for outside analysts under a fresh secret, which is kept nowhere."""
    folder = session.new_run_folder(spark, "anonymous-log")
    anonymous_log(purchases(spark, data_dir), secrets.token_bytes(32)).write.parquet(folder)
    return spark.read.parquet(folder)
