"""Reference SQL for the period queries, over views named like the tables."""

# Exact counts; the query's estimates lie close to them.
DISTINCT_BUYERS_PER_PERIOD = """
WITH p AS (SELECT local AS province, event_time, user_id FROM purchases
           WHERE event_time IS NOT NULL AND user_id IS NOT NULL AND local <> ''),
e AS (SELECT DISTINCT last_day(event_time) AS period_end, d.days FROM p, (VALUES (7), (30), (365)) d(days))
SELECT province, period_end, days, count(DISTINCT user_id) AS buyers
FROM e JOIN p ON p.event_time <= period_end AND p.event_time > period_end - days
GROUP BY ALL
"""

UNUSUAL_SALES_DAYS = """
WITH d AS (SELECT event_time AS day, CAST(round(sum(price), 2) AS DECIMAL(18,2)) AS sales
           FROM purchases WHERE event_time IS NOT NULL AND price IS NOT NULL GROUP BY 1),
c AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d),
f AS (SELECT day, coalesce(sales, 0) AS sales FROM c LEFT JOIN d USING (day)),
w AS (SELECT a.day, any_value(a.sales) AS sales, list(CAST(b.sales AS DECIMAL(24,4)) ORDER BY b.sales) AS weeks
      FROM f a JOIN f b ON (a.day - b.day) IN (7, 14, 21, 28, 35, 42, 49, 56) GROUP BY a.day HAVING count(*) = 8),
u AS (SELECT *, CAST((weeks[4] + weeks[5]) * 0.5 AS DECIMAL(26,4)) AS usual FROM w),
s AS (SELECT *, list_sort(list_transform(weeks, lambda x: abs(x - usual))) AS away FROM u)
SELECT strftime(day, '%Y-%m-%d') AS date, sales AS total_sales, CAST(round(usual, 2) AS DECIMAL(18,2)) AS usual_sales
FROM s WHERE abs(sales - usual) > 2.5 * (away[4] + away[5])
"""

BUYER_PURCHASE_RUNS = """
WITH m AS (SELECT DISTINCT user_id, year(event_time) * 12 + month(event_time) - 1 AS month
           FROM purchases WHERE user_id IS NOT NULL AND event_time IS NOT NULL),
s AS (SELECT *, month - 1 IS DISTINCT FROM lag(month) OVER (PARTITION BY user_id ORDER BY month) AS starts FROM m),
g AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY month) AS run FROM s),
r AS (SELECT user_id, count(*) AS n, min(month) AS first, max(month) AS last FROM g GROUP BY user_id, run),
b AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, last DESC) AS place,
             sum(n) OVER (PARTITION BY user_id) AS active FROM r)
SELECT user_id, n AS longest_run, format('{:04d}-{:02d}', first // 12, first % 12 + 1) AS first_month,
       format('{:04d}-{:02d}', last // 12, last % 12 + 1) AS last_month, active AS active_months
FROM b WHERE place = 1
"""
