"""Bounded-memory estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from tillscope.plans import reports


@pytest.fixture(params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_distinct_buyers_within_ten_percent(spark, data_dir):
    exact = {r.province: r.users for r in reports.distinct_users_by_province(spark, data_dir).collect()}
    approx = {r.province: r.users_estimate for r in
              reports.approx_distinct_users_by_province(spark, data_dir).collect()}
    assert set(approx) == set(exact)
    for k, n in exact.items():
        assert abs(approx[k] - n) <= 0.1 * n


def test_top_brands_heavy_hitters(spark, data_dir):
    from tillscope.sources.tables import purchases
    p = purchases(spark, data_dir).where(F.col("brand").isNotNull())
    n = p.count()
    exact = {r.brand: r["count"] for r in p.groupBy("brand").count().collect()}
    got = {r.brand: r.count_estimate for r in reports.approx_top_brands(spark, data_dir).collect()}
    for b, c in exact.items():
        if c >= 0.01 * n:
            assert b in got
        if c < 0.005 * n:
            assert b not in got
    for b, est in got.items():
        assert abs(est - exact[b]) <= 0.05 * exact[b]


def test_price_quantiles_within_one_percent_of_rank(spark, data_dir):
    from tillscope.sources.tables import purchases
    p = purchases(spark, data_dir).where(F.col("category_code").isNotNull() & F.col("price").isNotNull())
    prices = {}
    for r in p.select("category_code", "price").collect():
        prices.setdefault(r.category_code, []).append(r.price)
    got = {r.category: r for r in reports.approx_price_quantiles_by_category(spark, data_dir).collect()}
    assert set(got) == set(prices)
    for cat, values in prices.items():
        values.sort()
        n = len(values)
        slack = max(1, math.floor(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            rank = math.ceil(q * n)
            lo = values[max(1, rank - slack) - 1]
            hi = values[min(n, rank + slack) - 1]
            assert lo <= got[cat][col] <= hi, (cat, col)


def test_no_branded_rows_give_no_top_brands(spark):
    from tillscope.operators.sketches import approx_top_brands
    empty = spark.createDataFrame([(None,)], "brand string")
    assert approx_top_brands(empty).collect() == [] and approx_top_brands(empty.limit(0)).collect() == []
