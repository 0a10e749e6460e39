"""Reference SQL (DuckDB dialect) stating what each purchase report returns.

Each constant runs over a view named ``purchases`` with the fact table's
columns and is used by the tests to check the Spark queries row for row.
"""

AGE_BAND_CASE = """CASE WHEN age < 18 THEN '18岁以下' WHEN age <= 24 THEN '18-24岁'
     WHEN age <= 34 THEN '25-34岁' WHEN age <= 44 THEN '35-44岁' WHEN age <= 54 THEN '45-54岁'
     WHEN age <= 64 THEN '55-64岁' ELSE '65岁以上' END"""

DAILY_SALES = """
SELECT strftime(event_time, '%Y-%m-%d') AS date,
       CAST(round(sum(price), 2) AS DECIMAL(18,2)) AS total_sales
FROM purchases WHERE event_time IS NOT NULL AND price IS NOT NULL GROUP BY event_time
"""

CATEGORY_SALES = """
SELECT category_code AS category, CAST(round(sum(price), 2) AS DECIMAL(18,2)) AS total_sales
FROM purchases WHERE category_code IS NOT NULL AND price IS NOT NULL GROUP BY category_code
"""

BRAND_SALES = """
SELECT brand, CAST(round(sum(coalesce(price, 0)), 2) AS DECIMAL(18,2)) AS total_sales,
       CAST(count(*) AS BIGINT) AS total_count
FROM purchases WHERE brand IS NOT NULL GROUP BY brand
"""

PROVINCE_COUNTS = """
SELECT local AS province, CAST(count(*) AS BIGINT) AS count
FROM purchases WHERE local IS NOT NULL AND local <> '' GROUP BY local
"""

GENDER_DISTRIBUTION = """
SELECT sex AS gender, CAST(count(*) AS BIGINT) AS count
FROM purchases WHERE sex IS NOT NULL AND sex <> '' GROUP BY sex
"""

AGE_DISTRIBUTION = f"""
SELECT {AGE_BAND_CASE} AS age_group, CAST(count(*) AS BIGINT) AS count
FROM purchases WHERE age IS NOT NULL GROUP BY 1
"""

AGE_BAND = f"""
SELECT age, {AGE_BAND_CASE} AS age_group FROM (SELECT DISTINCT age FROM purchases WHERE age IS NOT NULL)
"""

SALES_GRAND_TOTAL = """
SELECT CAST(round(coalesce(sum(price), 0), 2) AS DECIMAL(18,2)) AS total_sales
FROM purchases WHERE event_time IS NOT NULL AND price IS NOT NULL
"""

COUNT_RECONCILIATION = """
WITH t AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE event_time IS NOT NULL AND price IS NOT NULL) AS daily,
         count(*) FILTER (WHERE category_code IS NOT NULL AND price IS NOT NULL) AS category,
         count(*) FILTER (WHERE brand IS NOT NULL) AS brand,
         count(*) FILTER (WHERE local IS NOT NULL AND local <> '') AS province,
         count(*) FILTER (WHERE sex IS NOT NULL AND sex <> '') AS gender,
         count(*) FILTER (WHERE age IS NOT NULL) AS age
  FROM purchases)
SELECT r.report, CAST(n AS BIGINT) AS rows_read, CAST(r.c AS BIGINT) AS rows_counted
FROM t, LATERAL (VALUES ('daily', daily), ('category', category), ('brand', brand),
                        ('province', province), ('gender', gender), ('age', age)) r(report, c)
"""

PROVINCE_MAX_COUNT = f"""
SELECT CAST(coalesce(max(count), 0) AS BIGINT) AS max_count FROM ({PROVINCE_COUNTS})
"""

SELECT_NOT_NULL = """
SELECT event_time, price FROM purchases WHERE event_time IS NOT NULL AND price IS NOT NULL
"""

FILTER_NON_EMPTY = """
SELECT local AS province FROM purchases WHERE local IS NOT NULL AND local <> ''
"""

VALID_DAY_KEY = """
SELECT strftime(event_time, '%Y-%m-%d') AS day, price FROM purchases WHERE event_time IS NOT NULL
"""

DEFAULT_PRICE_ZERO = """
SELECT brand, coalesce(price, CAST(0 AS DECIMAL(18,4))) AS price FROM purchases WHERE brand IS NOT NULL
"""

ROUND_MONEY = """
SELECT price, CAST(round(price, 2) AS DECIMAL(18,2)) AS rounded,
       CAST(CAST(round(price, 2) AS DECIMAL(18,2)) AS VARCHAR) AS text
FROM (SELECT DISTINCT price FROM purchases WHERE price IS NOT NULL)
"""

TOP_BRANDS = """
SELECT brand, CAST(round(s, 2) AS DECIMAL(18,2)) AS total_sales, CAST(n AS BIGINT) AS total_count
FROM (SELECT brand, sum(coalesce(price, 0)) AS s, count(*) AS n
      FROM purchases WHERE brand IS NOT NULL GROUP BY brand)
ORDER BY s DESC, brand LIMIT 10
"""

TOP_PROVINCES = f"""
SELECT province, count, CAST(row_number() OVER (ORDER BY count, province DESC) AS INTEGER) AS position
FROM ({PROVINCE_COUNTS} ORDER BY count DESC, province LIMIT 10)
"""

_CATEGORY_TOTALS = """
SELECT category_code AS category, sum(price) AS s
FROM purchases WHERE category_code IS NOT NULL AND price IS NOT NULL GROUP BY category_code
"""

TOP_CATEGORIES = f"""
SELECT category, CAST(round(s, 2) AS DECIMAL(18,2)) AS total_sales,
       CAST(row_number() OVER (ORDER BY s DESC, category) AS INTEGER) AS rank
FROM ({_CATEGORY_TOTALS} ORDER BY s DESC, category LIMIT 10)
"""

RANK_BY_MEASURE = f"""
SELECT category, CAST(round(s, 2) AS DECIMAL(18,2)) AS total_sales,
       CAST(row_number() OVER (ORDER BY s DESC, category) AS BIGINT) AS rank
FROM ({_CATEGORY_TOTALS})
"""

SORT_BY_KEY = f"""
SELECT report, key, CAST(row_number() OVER (PARTITION BY report ORDER BY key) AS BIGINT) AS position
FROM (SELECT 'daily' AS report, date AS key FROM ({DAILY_SALES})
      UNION ALL SELECT 'category', category FROM ({CATEGORY_SALES})
      UNION ALL SELECT 'age', age_group FROM ({AGE_DISTRIBUTION}))
"""

SORT_BY_MEASURE = f"""
SELECT report, key,
       CAST(row_number() OVER (PARTITION BY report ORDER BY measure DESC, key) AS BIGINT) AS position
FROM (SELECT 'brand' AS report, brand AS key, CAST(sum(coalesce(price, 0)) AS DECIMAL(38,4)) AS measure
      FROM purchases WHERE brand IS NOT NULL GROUP BY brand
      UNION ALL SELECT 'category', category, CAST(s AS DECIMAL(38,4)) FROM ({_CATEGORY_TOTALS})
      UNION ALL SELECT 'province', province, CAST(count AS DECIMAL(38,4)) FROM ({PROVINCE_COUNTS})
      UNION ALL SELECT 'gender', gender, CAST(count AS DECIMAL(38,4)) FROM ({GENDER_DISTRIBUTION}))
"""

SHARE_OF_TOTAL = f"""
SELECT report, name, count,
       CAST(CAST((count * 20000 + total) // (2 * total) AS DECIMAL(9,0)) / 100 AS DECIMAL(5,2)) AS percent
FROM (SELECT report, name, count, sum(count) OVER (PARTITION BY report) AS total
      FROM (SELECT 'gender' AS report, gender AS name, count FROM ({GENDER_DISTRIBUTION})
            UNION ALL SELECT 'age', age_group, count FROM ({AGE_DISTRIBUTION})))
"""

CATEGORY_LEVEL_SALES = """
WITH parts AS (
  SELECT string_split(category_code, '.') AS p, price
  FROM purchases WHERE category_code IS NOT NULL AND price IS NOT NULL)
SELECT CAST(level AS INTEGER) AS level, array_to_string(p[1:level], '.') AS category,
       CAST(round(sum(price), 2) AS DECIMAL(18,2)) AS total_sales
FROM parts, generate_series(1, len(p)) g(level)
GROUP BY 1, 2
"""

DAILY_CATEGORY_SALES = """
SELECT strftime(event_time, '%Y-%m-%d') AS date, split_part(category_code, '.', 1) AS top_category,
       CAST(round(sum(price), 2) AS DECIMAL(18,2)) AS total_sales
FROM purchases
WHERE event_time IS NOT NULL AND category_code IS NOT NULL AND price IS NOT NULL
GROUP BY event_time, 2
"""

MONTHLY_CATEGORY_SALES = """
SELECT strftime(date_trunc('month', event_time), '%Y-%m') AS month,
       split_part(category_code, '.', 1) AS top_category,
       CAST(round(sum(price), 2) AS DECIMAL(18,2)) AS total_sales
FROM purchases
WHERE event_time IS NOT NULL AND category_code IS NOT NULL AND price IS NOT NULL
GROUP BY 1, 2
"""

DISTINCT_USERS_BY_PROVINCE = """
SELECT local AS province, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM purchases WHERE local IS NOT NULL AND local <> '' AND user_id IS NOT NULL GROUP BY local
"""

DISTINCT_USERS_BY_AGE_BAND = f"""
SELECT {AGE_BAND_CASE} AS age_group, CAST(count(DISTINCT user_id) AS BIGINT) AS users
FROM purchases WHERE age IS NOT NULL AND user_id IS NOT NULL GROUP BY 1
"""

FACT_TABLE_ROWS = """
SELECT id, event_time, order_id, product_id, category_id, category_code, brand, price, user_id, age, sex, local
FROM purchases
"""

SALES_CUBE = """
SELECT month, province, top_category, CAST(round(sum(price), 2) AS DECIMAL(18,2)) AS total_sales,
       CAST(count(*) AS BIGINT) AS purchase_rows, CAST(count(DISTINCT user_id) AS BIGINT) AS buyers
FROM (SELECT strftime(event_time, '%Y-%m') AS month, coalesce(nullif(local, ''), '未知') AS province,
             coalesce(nullif(split_part(category_code, '.', 1), ''), '未知') AS top_category, price, user_id
      FROM purchases WHERE event_time IS NOT NULL AND price IS NOT NULL)
GROUP BY CUBE (month, province, top_category)
"""
