"""Product, brand and period queries against reference SQL, and their operators on small built tables."""

from __future__ import annotations

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_matches, duckdb_rows
from tillscope.operators.buyer_sketches import distinct_buyers, store_buyer_sketches
from tillscope.operators.price_periods import price_periods, prices_on
from tillscope.operators.product_sets import closed_sets
from tillscope.plans import periods, periods_sql, products, products_sql
from tillscope.sources.tables import purchases

QUERIES = [
    (products.price_history, products_sql.PRICE_HISTORY),
    (products.brand_spelling_variants, products_sql.BRAND_SPELLING_VARIANTS),
    (products.frequent_product_sets, products_sql.FREQUENT_PRODUCT_SETS),
    (periods.unusual_sales_days, periods_sql.UNUSUAL_SALES_DAYS),
    (periods.buyer_purchase_runs, periods_sql.BUYER_PURCHASE_RUNS),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_sql(spark, query, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(query(spark, data_dir), data_dir, sql)


def test_buyer_estimates_are_close_for_all_periods(spark, sf001):
    estimates = {tuple(r)[:3]: r.buyers_estimate for r in periods.distinct_buyers_any_period(spark, sf001).collect()}
    exact = {tuple(r)[:3]: r[3] for r in duckdb_rows(sf001, periods_sql.DISTINCT_BUYERS_PER_PERIOD)[1]}
    assert estimates.keys() == exact.keys()
    assert max(abs(estimates[k] - n) / n for k, n in exact.items()) < 0.1


def test_stored_sketches_answer_any_range(spark, sf0001, workdir):
    log = purchases(spark, sf0001)
    sketches = store_buyer_sketches(log, f"{workdir}/sketches")
    first, last = datetime.date(2020, 2, 27), datetime.date(2021, 4, 2)  # whole months and days around them
    asked = spark.createDataFrame([(first, last, "x"), (first, first, "y")], "first date, last date, label string")
    found = {(r.province, r.label): r.buyers_estimate for r in distinct_buyers(sketches, asked).collect()}
    rows = log.where("user_id is not null and local != ''").where(F.col("event_time").between(first, last))
    exact = {r.local: r.n for r in rows.groupBy("local").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert {p for p, label in found if label == "x"} == exact.keys()
    assert all(abs(found[p, "x"] - n) <= 0.1 * n for p, n in exact.items())


def test_price_on_any_day(spark):
    day = lambda n: datetime.date(2020, 1, n)
    log = spark.createDataFrame([("p", day(3), 5), ("p", day(3), 5), ("p", day(3), 4), ("p", day(7), 5), ("p", day(9), 6), ("q", day(1), 0)],
                                "product_id string, event_time date, price int")
    history = price_periods(log)
    assert sorted(tuple(r) for r in history.collect()) == [("p", 5, day(3), day(8)), ("p", 6, day(9), None)]
    asked = spark.createDataFrame([("p", day(n), n) for n in (1, 3, 8, 9, 30, 30)] + [("q", day(5), 0)], "product_id string, day date, n int")
    assert sorted((r.n, r.valid_price) for r in prices_on(history, asked).collect() if r.product_id == "p") == [
        (1, None), (3, 5), (8, 5), (9, 6), (30, 6), (30, 6)]


def test_closed_sets_of_larger_orders(spark):
    orders = {1: "abcdef", 2: "abcde", 3: "abcx", 4: "xyz", 5: "xyzab", 6: "q"}
    lines = spark.createDataFrame([(o, p) for o, held in orders.items() for p in held * 2], "order_id long, product_id string")
    # A closed set is what all orders that hold it have in common.
    brute = set()
    for a in orders.values():
        for b in orders.values():
            for c in orders.values():
                common = set(a) & set(b) & set(c)
                held = sum(common <= set(o) for o in orders.values())
                if len(common) > 2 and held > 1:
                    brute.add(("".join(sorted(common)), held))
    assert {("".join(r.products), r.orders) for r in closed_sets(lines).collect()} == brute
    assert closed_sets(lines.limit(0)).collect() == []


def test_names_of_any_alphabet_are_compared_by_character(spark):
    names = spark.createDataFrame([(n,) for n in ("a", "b", "ab", "ba", "aab", "漢字", "漢", "norvik", "Norvik", "NORVIK", "norvk", "🎉a")], "name string")
    found = {frozenset((r.a, r.b)) for r in products.one_edit_apart(names).collect()}
    assert found == {frozenset(p) for p in [("a", "b"), ("a", "漢"), ("b", "漢"), ("a", "ab"), ("b", "ab"), ("a", "ba"), ("b", "ba"), ("ab", "aab"),
                                            ("漢字", "漢"), ("norvik", "Norvik"), ("norvik", "norvk"), ("a", "🎉a"), ("ba", "🎉a")]}
    assert products.one_edit_apart(names).count() == len(found)
