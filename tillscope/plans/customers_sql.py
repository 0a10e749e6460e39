"""Reference SQL for the buyer and basket queries, over views named like the tables."""

GENDER_DISTRIBUTION_WITH_UNKNOWN = """
SELECT CASE WHEN sex IS NULL OR sex = '' THEN '未知' ELSE sex END AS gender, count(*) AS count
FROM purchases GROUP BY 1
"""

AGE_FROM_BIRTH_DATE = """
WITH aged AS (
  SELECT CASE WHEN b.birth_date > p.event_time THEN 0
              ELSE year(p.event_time) - year(b.birth_date)
                   - CASE WHEN month(p.event_time) * 100 + day(p.event_time)
                               < month(b.birth_date) * 100 + day(b.birth_date) THEN 1 ELSE 0 END END AS age
  FROM purchases p JOIN buyers b USING (user_id)
  WHERE p.event_time IS NOT NULL AND b.birth_date IS NOT NULL)
SELECT CASE WHEN age < 18 THEN '18岁以下' WHEN age < 25 THEN '18-24岁' WHEN age < 35 THEN '25-34岁'
            WHEN age < 45 THEN '35-44岁' WHEN age < 55 THEN '45-54岁' WHEN age < 65 THEN '55-64岁'
            ELSE '65岁以上' END AS age_group, count(*) AS count
FROM aged GROUP BY 1
"""

PROVINCE_NAME_VARIANTS = """
WITH trimmed AS (
  SELECT local AS variant, count(*) AS count, rtrim(local, ' ' || chr(9) || chr(12288)) AS name
  FROM purchases WHERE local IS NOT NULL GROUP BY local),
named AS (
  SELECT variant, count, CASE WHEN length(name) > 1 AND right(name, 1) IN ('省', '市')
                              THEN left(name, length(name) - 1) ELSE name END AS province FROM trimmed)
SELECT province, variant, count FROM named
WHERE province <> '' AND province IN (SELECT province FROM named GROUP BY province HAVING count(*) > 1)
"""

REMOVE_RESENT_ROWS = """
SELECT DISTINCT id, event_time, order_id, product_id, category_id, category_code, brand, price, user_id, age, sex, local
FROM purchases
"""

BUYER_RFM_SCORES = """
WITH b AS (
  SELECT user_id, max(event_time) AS last_purchase, count(DISTINCT order_id) AS orders, sum(price) AS spent
  FROM purchases
  WHERE user_id IS NOT NULL AND event_time IS NOT NULL AND order_id IS NOT NULL AND price IS NOT NULL
  GROUP BY user_id)
SELECT user_id, last_purchase, orders, CAST(round(spent, 2) AS DECIMAL(18,2)) AS total_spent,
       1 + 5 * (rank() OVER (ORDER BY last_purchase) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY spent) - 1) // count(*) OVER () AS monetary_score
FROM b
"""

BUYER_RETENTION_COHORTS = """
WITH m AS (SELECT DISTINCT user_id, year(event_time) * 12 + month(event_time) - 1 AS month
           FROM purchases WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
f AS (SELECT user_id, min(month) AS first FROM m GROUP BY user_id),
c AS (SELECT first, month - first AS months_since, count(*) AS buyers FROM m JOIN f USING (user_id) GROUP BY ALL)
SELECT format('{:04d}-{:02d}', first // 12, first % 12 + 1) AS cohort, months_since, buyers,
       CAST(((20000 * buyers + s.total) // (2 * s.total)) / 100 AS DECIMAL(5,2)) AS retention
FROM c JOIN (SELECT first, buyers AS total FROM c WHERE months_since = 0) s USING (first)
"""

PRODUCTS_BOUGHT_TOGETHER = """
WITH o AS (SELECT DISTINCT order_id, product_id FROM purchases WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
n AS (SELECT product_id, count(*) AS orders FROM o GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders,
       any_value(x.orders) AS orders_a, any_value(y.orders) AS orders_b
FROM o a JOIN o b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n x ON x.product_id = a.product_id JOIN n y ON y.product_id = b.product_id
GROUP BY 1, 2
"""
