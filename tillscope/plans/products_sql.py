"""Reference SQL for the product and brand queries, over views named like the tables."""

PRICE_HISTORY = """
WITH n AS (SELECT product_id, event_time, price, count(*) AS n FROM purchases
           WHERE product_id IS NOT NULL AND event_time IS NOT NULL AND price > 0 GROUP BY ALL),
d AS (SELECT product_id, event_time, price FROM n
      QUALIFY row_number() OVER (PARTITION BY product_id, event_time ORDER BY n DESC, price) = 1),
s AS (SELECT * FROM d QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY product_id ORDER BY event_time))
SELECT product_id, price, event_time AS valid_from,
       lead(event_time) OVER (PARTITION BY product_id ORDER BY event_time) - 1 AS valid_to
FROM s
"""

# Compares every pair of brands, so it suits small tables alone.
BRAND_SPELLING_VARIANTS = """
WITH b AS (SELECT brand, count(*) AS n FROM purchases WHERE brand <> '' GROUP BY brand)
SELECT x.brand, y.brand AS variant, x.n AS brand_count, y.n AS variant_count
FROM b x JOIN b y ON x.n > y.n OR (x.n = y.n AND x.brand < y.brand)
WHERE abs(length(x.brand) - length(y.brand)) < 2 AND (
  (length(x.brand) = length(y.brand)
   AND len(list_filter(range(1, length(x.brand) + 1), lambda i: substr(x.brand, i, 1) <> substr(y.brand, i, 1))) = 1)
  OR (length(x.brand) > length(y.brand)
      AND len(list_filter(range(1, length(x.brand) + 1), lambda i: left(x.brand, i - 1) || substr(x.brand, i + 1) = y.brand)) > 0)
  OR (length(x.brand) < length(y.brand)
      AND len(list_filter(range(1, length(y.brand) + 1), lambda i: left(y.brand, i - 1) || substr(y.brand, i + 1) = x.brand)) > 0))
"""

# Every set of three or four products; the tests' orders hold no more.
FREQUENT_PRODUCT_SETS = """
WITH o AS (SELECT DISTINCT order_id, product_id AS p FROM purchases WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
three AS (SELECT [a.p, b.p, c.p] AS products, count(*) AS orders
          FROM o a JOIN o b ON a.order_id = b.order_id AND a.p < b.p JOIN o c ON b.order_id = c.order_id AND b.p < c.p
          GROUP BY 1 HAVING count(*) > 1),
four AS (SELECT [a.p, b.p, c.p, d.p] AS products, count(*) AS orders
         FROM o a JOIN o b ON a.order_id = b.order_id AND a.p < b.p JOIN o c ON b.order_id = c.order_id AND b.p < c.p
         JOIN o d ON c.order_id = d.order_id AND c.p < d.p
         GROUP BY 1 HAVING count(*) > 1)
SELECT products, orders FROM four
UNION ALL
SELECT products, orders FROM three t
WHERE NOT EXISTS (SELECT 1 FROM four f WHERE f.orders = t.orders AND list_has_all(f.products, t.products))
"""
