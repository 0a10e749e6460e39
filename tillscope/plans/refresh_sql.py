"""Reference SQL (DuckDB dialect) for the refresh jobs, upserts and exports.

Runs over views named after the data folder's tables (``purchases`` and the
six ``stored_*`` tables).
"""

from tillscope.plans.reports_sql import (
    AGE_DISTRIBUTION, CATEGORY_SALES, DAILY_SALES, GENDER_DISTRIBUTION, PROVINCE_COUNTS,
)

BRAND_TOP_TEN = """
SELECT brand, CAST(round(s, 2) AS DECIMAL(18,2)) AS total_sales, CAST(n AS BIGINT) AS total_count,
       CAST(row_number() OVER (ORDER BY s DESC, brand) - 1 AS INTEGER) AS rank
FROM (SELECT brand, sum(coalesce(price, 0)) AS s, count(*) AS n
      FROM purchases WHERE brand IS NOT NULL GROUP BY brand ORDER BY s DESC, brand LIMIT 10)
"""

DAILY_SALES_JOB = DAILY_SALES
CATEGORY_SALES_JOB = CATEGORY_SALES
BRAND_SALES_JOB = BRAND_TOP_TEN
PROVINCE_COUNTS_JOB = PROVINCE_COUNTS
GENDER_DISTRIBUTION_JOB = GENDER_DISTRIBUTION
AGE_DISTRIBUTION_JOB = AGE_DISTRIBUTION

REFRESH_REPORTS = f"""
SELECT 'daily' AS report, date AS key, total_sales, CAST(NULL AS BIGINT) AS count FROM ({DAILY_SALES})
UNION ALL SELECT 'category', category, total_sales, NULL FROM ({CATEGORY_SALES})
UNION ALL SELECT 'brand', brand, total_sales, total_count FROM ({BRAND_TOP_TEN})
UNION ALL SELECT 'province', province, NULL, count FROM ({PROVINCE_COUNTS})
UNION ALL SELECT 'gender', gender, NULL, count FROM ({GENDER_DISTRIBUTION})
UNION ALL SELECT 'age', age_group, NULL, count FROM ({AGE_DISTRIBUTION})
"""

_STORED_ROWS = """
SELECT 'daily' AS report, date AS key, CAST(total_sales AS DECIMAL(18,2)) AS total_sales,
       CAST(NULL AS BIGINT) AS count FROM stored_daily_sales
UNION ALL SELECT 'category', category, total_sales, NULL FROM stored_category_sales
UNION ALL SELECT 'brand', brand, total_sales, total_count FROM stored_brand_sales
UNION ALL SELECT 'province', province, NULL, count FROM stored_province_counts
UNION ALL SELECT 'gender', gender, NULL, count FROM stored_gender_counts
UNION ALL SELECT 'age', age_group, NULL, count FROM stored_age_counts
"""

REPORT_UPSERT = f"""
WITH fresh AS ({REFRESH_REPORTS}), stored AS ({_STORED_ROWS})
SELECT * FROM fresh
UNION ALL
SELECT s.* FROM stored s WHERE NOT EXISTS (
  SELECT 1 FROM fresh f WHERE f.report = s.report AND f.key = s.key)
"""

ENSURE_REPORT_TABLE = """
SELECT 'stored_daily_sales' AS "table", CAST(count(*) AS BIGINT) AS rows FROM stored_daily_sales
UNION ALL SELECT 'stored_category_sales', count(*) FROM stored_category_sales
UNION ALL SELECT 'stored_brand_sales', count(*) FROM stored_brand_sales
UNION ALL SELECT 'stored_province_counts', count(*) FROM stored_province_counts
UNION ALL SELECT 'stored_gender_counts', count(*) FROM stored_gender_counts
UNION ALL SELECT 'stored_age_counts', count(*) FROM stored_age_counts
"""


def _q(expr: str) -> str:
    """A CSV field: quoted with inner quotes doubled when it holds a comma, quote, CR or LF."""
    return (f"CASE WHEN regexp_matches({expr}, '[,\"\\r\\n]') "
            f"THEN '\"' || replace({expr}, '\"', '\"\"') || '\"' ELSE {expr} END")


def _csv(table: str, header: str, key: str, fields: list[str]) -> str:
    body = " || ',' || ".join(_q(f"CAST({f} AS VARCHAR)") for f in fields)
    return f"""SELECT '{table}' AS "table", CAST(1 AS BIGINT) AS line_no, '{header}' AS line
UNION ALL SELECT '{table}', CAST(row_number() OVER (ORDER BY {key}) + 1 AS BIGINT), {body} FROM {table}"""


CSV_EXPORT = "\nUNION ALL\n".join([
    _csv("stored_daily_sales", "date,total_sales", "date", ["date", "total_sales"]),
    _csv("stored_category_sales", "category,total_sales", "category", ["category", "total_sales"]),
    _csv("stored_brand_sales", "brand,total_sales,total_count", "brand",
         ["brand", "total_sales", "total_count"]),
    _csv("stored_province_counts", "province,count", "province", ["province", "count"]),
    _csv("stored_gender_counts", "gender,count", "gender", ["gender", "count"]),
    _csv("stored_age_counts", "age_group,count", "age_group", ["age_group", "count"]),
])
