"""Repaired and anonymous copies of the purchase log."""

from __future__ import annotations

import hashlib
import hmac
import os

import pytest

from tests.oracle import assert_matches
from tillscope.plans import log_copies, log_copies_sql
from tillscope.schema import FACT_DDL
from tillscope.sources.tables import purchases

FOLDERS = ["sf0.001", "odd", "sf0.01"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_repair_matches_sql_and_settles(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    repaired = log_copies.repair_missing_values(spark, data_dir)
    assert_matches(repaired, data_dir, log_copies_sql.REPAIR_MISSING_VALUES)
    again = log_copies.repaired_log(repaired.drop("category_filled", "price_filled"))
    assert again.where("category_filled or price_filled").isEmpty()


@pytest.mark.parametrize("folder", FOLDERS)
def test_rare_traits_are_hidden(spark, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    export = log_copies.anonymous_log_export(spark, data_dir)
    assert export.columns[:2] == ["buyer", "order_ref"]
    assert_matches(export.drop("buyer", "order_ref"), data_dir, log_copies_sql.ANONYMOUS_TRAITS)
    log = purchases(spark, data_dir)
    for original, pseudonym in (("user_id", "buyer"), ("order_id", "order_ref")):
        counts = [sorted(r[0] for r in df.where(f"{c} is not null").groupBy(c).count().select("count").collect())
                  for df, c in ((log, original), (export, pseudonym))]
        assert counts[0] == counts[1]


def test_pseudonyms_are_keyed_and_the_key_stays_out_of_the_plan(spark):
    secret = b"made up for this test, not a key"
    log = spark.createDataFrame([(1, None, "o", "p", None, None, None, None, u, None, None, None) for u in ("u", "张", "", None)], FACT_DDL)
    export = log_copies.anonymous_log(log, secret)
    expected = {hmac.new(secret, f"buyer:{u}".encode(), hashlib.sha256).hexdigest() for u in ("u", "张", "")} | {None}
    assert {r.buyer for r in export.collect()} == expected
    assert {r.order_ref for r in export.collect()} == {hmac.new(secret, b"order:o", hashlib.sha256).hexdigest()}
    plan = export._jdf.queryExecution().toString().lower()
    inner = bytes(log_copies._hmac_keys(secret)[0])
    assert inner.hex() not in plan and secret.hex() not in plan and secret.decode() not in plan
    with pytest.raises(ValueError):
        log_copies.anonymous_log(log, b"short")
