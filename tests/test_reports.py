"""Every purchase report against its reference SQL, on two scales and the odd-rows copy."""

from __future__ import annotations

import pytest

from tests.oracle import assert_matches
from tillscope.plans import reports, reports_sql

CASES = {
    "daily_sales": reports_sql.DAILY_SALES,
    "category_sales": reports_sql.CATEGORY_SALES,
    "brand_sales": reports_sql.BRAND_SALES,
    "province_counts": reports_sql.PROVINCE_COUNTS,
    "gender_distribution": reports_sql.GENDER_DISTRIBUTION,
    "age_distribution": reports_sql.AGE_DISTRIBUTION,
    "age_band": reports_sql.AGE_BAND,
    "sales_grand_total": reports_sql.SALES_GRAND_TOTAL,
    "count_reconciliation": reports_sql.COUNT_RECONCILIATION,
    "province_max_count": reports_sql.PROVINCE_MAX_COUNT,
    "select_not_null": reports_sql.SELECT_NOT_NULL,
    "filter_non_empty": reports_sql.FILTER_NON_EMPTY,
    "valid_day_key": reports_sql.VALID_DAY_KEY,
    "default_price_zero": reports_sql.DEFAULT_PRICE_ZERO,
    "round_money": reports_sql.ROUND_MONEY,
    "top_brands": reports_sql.TOP_BRANDS,
    "top_provinces": reports_sql.TOP_PROVINCES,
    "top_categories": reports_sql.TOP_CATEGORIES,
    "rank_by_measure": reports_sql.RANK_BY_MEASURE,
    "sort_by_key": reports_sql.SORT_BY_KEY,
    "sort_by_measure": reports_sql.SORT_BY_MEASURE,
    "share_of_total": reports_sql.SHARE_OF_TOTAL,
    "category_level_sales": reports_sql.CATEGORY_LEVEL_SALES,
    "daily_category_sales": reports_sql.DAILY_CATEGORY_SALES,
    "monthly_category_sales": reports_sql.MONTHLY_CATEGORY_SALES,
    "sales_cube": reports_sql.SALES_CUBE,
    "distinct_users_by_province": reports_sql.DISTINCT_USERS_BY_PROVINCE,
    "distinct_users_by_age_band": reports_sql.DISTINCT_USERS_BY_AGE_BAND,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_report_matches_reference_sql(spark, name, folder, request):
    import os
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(reports, name)(spark, data_dir)
    assert_matches(df, data_dir, CASES[name])
