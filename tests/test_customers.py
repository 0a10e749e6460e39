"""Buyer, basket and repair queries against their reference SQL."""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_matches
from tillscope.plans import customers, customers_sql, refresh
from tillscope.sources.tables import purchases, stored_report

QUERIES = [
    (customers.gender_distribution_with_unknown, customers_sql.GENDER_DISTRIBUTION_WITH_UNKNOWN),
    (customers.age_from_birth_date, customers_sql.AGE_FROM_BIRTH_DATE),
    (customers.province_name_variants, customers_sql.PROVINCE_NAME_VARIANTS),
    (customers.remove_resent_rows, customers_sql.REMOVE_RESENT_ROWS),
    (customers.buyer_rfm_scores, customers_sql.BUYER_RFM_SCORES),
    (customers.buyer_retention_cohorts, customers_sql.BUYER_RETENTION_COHORTS),
    (customers.products_bought_together, customers_sql.PRODUCTS_BOUGHT_TOGETHER),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", QUERIES, ids=[q.__name__ for q, _ in QUERIES])
def test_query_matches_sql(spark, query, sql, folder):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_matches(query(spark, data_dir), data_dir, sql)


def test_stored_report_audit_covers_both_sides(spark, sf0001):
    rows = {(r.report, r.key): r for r in customers.stored_report_audit(spark, sf0001).collect()}
    log = purchases(spark, sf0001)
    for report in refresh.REPORT_ORDER:
        key = refresh.REPORTS[report].key
        fresh = {r[key]: r for r in refresh.FRESH[report](log).collect()}
        stored = {r[key]: r for r in stored_report(spark, sf0001, report).collect()}
        got = {k: r.status for (name, k), r in rows.items() if name == report}
        wanted = {k: "missing" if k not in stored else "stale" if k not in fresh else
                  "equal" if all(stored[k][c] == fresh[k][c] for c in refresh.REPORTS[report].columns) else "changed"
                  for k in {*fresh, *stored}}
        assert got == wanted


def test_a_large_order_is_paired_in_blocks(spark):
    orders = {"unknown": range(60), "a": range(3), "b": [7], "c": [5, 9]}
    baskets = spark.createDataFrame([(o, f"p{n:02}") for o, held in orders.items() for n in held], "order_id string, product_id string")
    found = [tuple(r) for r in customers.product_pairs(baskets, block=8).collect()]
    expected = {(o, f"p{a:02}", f"p{b:02}") for o, held in orders.items() for a in held for b in held if a < b}
    assert set(found) == expected and len(found) == len(expected)
