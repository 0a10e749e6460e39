"""Reference SQL (DuckDB dialect) for the dashboard feeds over the six stored report tables."""

_TOP_BRANDS = "SELECT * FROM stored_brand_sales ORDER BY total_sales DESC, brand LIMIT 10"

NAME_VALUE_FEED = f"""
SELECT 'gender' AS feed, gender AS name, CAST(count AS DECIMAL(18,2)) AS value FROM stored_gender_counts
UNION ALL SELECT 'age', age_group, CAST(count AS DECIMAL(18,2)) FROM stored_age_counts
UNION ALL SELECT 'category', category, CAST(total_sales AS DECIMAL(18,2)) FROM stored_category_sales
UNION ALL SELECT 'brand', brand, CAST(total_sales AS DECIMAL(18,2)) FROM ({_TOP_BRANDS})
"""

JSON_EXPORT = f"""
{NAME_VALUE_FEED}
UNION ALL SELECT 'daily', date, CAST(total_sales AS DECIMAL(18,2)) FROM stored_daily_sales
UNION ALL SELECT 'province', province, CAST(count AS DECIMAL(18,2)) FROM stored_province_counts
"""

_PERCENT = "CAST(CAST((count * 20000 + total) // (2 * total) AS DECIMAL(9,0)) / 100 AS DECIMAL(5,2))"

DASHBOARD_FEED_EXPORT = f"""
SELECT 'province' AS feed, province AS name, CAST(count AS DECIMAL(18,2)) AS value,
       CAST(NULL AS INTEGER) AS position, CAST(NULL AS DECIMAL(5,2)) AS percent
FROM stored_province_counts
UNION ALL
SELECT 'province_top', province, CAST(count AS DECIMAL(18,2)),
       CAST(row_number() OVER (ORDER BY count, province DESC) AS INTEGER), NULL
FROM (SELECT * FROM stored_province_counts ORDER BY count DESC, province LIMIT 10)
UNION ALL
SELECT 'daily', date, CAST(total_sales AS DECIMAL(18,2)),
       CAST(row_number() OVER (ORDER BY date) AS INTEGER), NULL
FROM stored_daily_sales
UNION ALL
SELECT 'gender', gender, CAST(count AS DECIMAL(18,2)), NULL, {_PERCENT}
FROM (SELECT *, sum(count) OVER () AS total FROM stored_gender_counts)
UNION ALL
SELECT 'age', age_group, CAST(count AS DECIMAL(18,2)), NULL, {_PERCENT}
FROM (SELECT *, sum(count) OVER () AS total FROM stored_age_counts)
UNION ALL
SELECT 'brand', brand, CAST(total_sales AS DECIMAL(18,2)),
       CAST(row_number() OVER (ORDER BY total_sales DESC, brand) AS INTEGER), NULL
FROM ({_TOP_BRANDS})
UNION ALL
SELECT 'category_top', category, CAST(total_sales AS DECIMAL(18,2)),
       CAST(row_number() OVER (ORDER BY total_sales, category) AS INTEGER), NULL
FROM (SELECT * FROM stored_category_sales ORDER BY total_sales DESC, category LIMIT 10)
"""
