"""Reference SQL for the order loads."""

from tessellake.plans.catalog_sql import CURRENT
from tessellake.plans.lake_sql import SILVER_CUSTOMERS, SILVER_ORDERS

ORDERS_WITH_TAX = f"""
WITH o AS ({SILVER_ORDERS}), c AS ({SILVER_CUSTOMERS}), p AS ({CURRENT}),
t AS (
  SELECT order_id, o.customer_id, product_id, coalesce(c.country, 'INCONNU') AS country, coalesce(p.name, 'INCONNU') AS product_name,
    coalesce(p.category, 'INCONNU') AS category, total_amount,
    CASE c.country WHEN 'FR' THEN 20 WHEN 'BE' THEN 21 WHEN 'CH' THEN 7.7 WHEN 'LU' THEN 17 WHEN 'CA' THEN 5 WHEN 'MA' THEN 20
      ELSE 0 END::DOUBLE AS tax_rate
  FROM o LEFT JOIN c ON o.customer_id = c.customer_id LEFT JOIN p ON o.product_id = p.id)
SELECT *, total_amount * (1 + tax_rate / 100) AS total_with_tax FROM t
"""

ORDERS_LOAD_METRICS = """
WITH k AS (
  SELECT customer_id, unit_price AS p,
    CASE WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM shop_customers WHERE customer_id IS NOT NULL)
           THEN 'unknown' WHEN unit_price IS NULL THEN 'missing' WHEN unit_price < 0 THEN 'negative' ELSE 'valid' END AS kind
  FROM shop_orders)
SELECT count(*) AS rows_read, count(*) FILTER (kind = 'valid') AS valid, count(*) FILTER (kind = 'unknown') AS unknown_customer,
  count(*) FILTER (kind = 'missing') AS missing_price, count(*) FILTER (kind = 'negative') AS negative_price,
  sum(p) FILTER (kind = 'valid') AS price_sum, min(p) FILTER (kind = 'valid') AS price_min, max(p) FILTER (kind = 'valid') AS price_max,
  coalesce(list_sort(list(DISTINCT customer_id) FILTER (kind = 'unknown' AND customer_id IS NOT NULL)), []) AS unknown_customer_ids
FROM k
"""
