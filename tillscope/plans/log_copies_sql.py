"""Reference SQL (DuckDB dialect) for the repaired purchase log and the traits that an anonymous copy may show."""

from tillscope.plans.products_sql import PRICE_HISTORY
from tillscope.plans.reports_sql import AGE_BAND_CASE

REPAIR_MISSING_VALUES = f"""
WITH history AS ({PRICE_HISTORY}),
codes AS (SELECT category_id, min(category_code) AS code FROM purchases
          WHERE category_id IS NOT NULL GROUP BY 1 HAVING count(DISTINCT category_code) = 1)
SELECT id, event_time, order_id, p.product_id, p.category_id, coalesce(category_code, code) AS category_code, brand,
       coalesce(p.price, h.price) AS price, user_id, age, sex, local,
       category_code IS NULL AND code IS NOT NULL AS category_filled, p.price IS NULL AND h.price IS NOT NULL AS price_filled
FROM purchases p LEFT JOIN codes c ON p.category_id = c.category_id
LEFT JOIN history h ON p.product_id = h.product_id AND p.event_time >= h.valid_from AND (h.valid_to IS NULL OR p.event_time <= h.valid_to)
"""

# Without the pseudonyms, which differ in every export.
ANONYMOUS_TRAITS = f"""
WITH banded AS (SELECT *, CASE WHEN age IS NOT NULL THEN {AGE_BAND_CASE} END AS age_group FROM purchases),
common AS (SELECT age_group, sex, local FROM banded GROUP BY ALL HAVING count(DISTINCT user_id) >= 5)
SELECT b.event_time, b.product_id, b.category_code, b.brand, b.price,
       CASE WHEN c.ok THEN b.age_group END AS age_group, CASE WHEN c.ok THEN b.sex END AS sex, CASE WHEN c.ok THEN b.local END AS local
FROM banded b LEFT JOIN (SELECT *, true AS ok FROM common) c
  ON b.age_group IS NOT DISTINCT FROM c.age_group AND b.sex IS NOT DISTINCT FROM c.sex AND b.local IS NOT DISTINCT FROM c.local
"""
