"""Reference SQL (DuckDB dialect) for the shop analytics jobs."""

from tessellake.plans.lake_sql import CUSTOMER_UPSERT, SILVER_CUSTOMERS, SILVER_ORDERS, SILVER_VISITS

_TS_OK = r"regexp_full_match(order_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?') AND try_cast(order_ts AS TIMESTAMP) IS NOT NULL"

ORDERS_QUARANTINE = f"""
WITH k AS (SELECT DISTINCT customer_id FROM shop_customers WHERE customer_id IS NOT NULL),
r AS (
  SELECT o.order_id,
    CASE WHEN o.customer_id IS NULL THEN 'missing_customer'
         WHEN k.customer_id IS NULL THEN 'unknown_customer'
         WHEN NOT ({_TS_OK}) THEN 'bad_timestamp'
         WHEN o.quantity <= 0 THEN 'bad_quantity'
         WHEN o.unit_price IS NULL OR o.unit_price < 0 THEN 'bad_price'
         ELSE 'valid' END AS reason
  FROM shop_orders o LEFT JOIN k USING (customer_id)
)
SELECT reason, count(*) AS rows, min(order_id) AS example_order_id FROM r GROUP BY reason
"""

ORDER_CONSTRAINT_VIOLATIONS = """
WITH kc AS (SELECT DISTINCT customer_id FROM shop_customers WHERE customer_id IS NOT NULL),
kp AS (SELECT DISTINCT id AS product_id FROM catalog_products WHERE id IS NOT NULL),
dup AS (SELECT order_id, count(*) AS n FROM shop_orders GROUP BY order_id HAVING count(*) > 1),
f AS (
  SELECT o.*, kc.customer_id IS NOT NULL AS cust_ok, kp.product_id IS NOT NULL AS prod_ok
  FROM shop_orders o LEFT JOIN kc USING (customer_id) LEFT JOIN kp USING (product_id)
),
checks AS (
  SELECT 'not_null_customer_id' AS c, order_id, customer_id IS NULL AS bad FROM f
  UNION ALL SELECT 'check_quantity_positive', order_id, coalesce(quantity <= 0, false) FROM f
  UNION ALL SELECT 'check_price_not_negative', order_id, coalesce(unit_price < 0, false) FROM f
  UNION ALL SELECT 'not_null_total_amount', order_id, total_amount IS NULL FROM f
  UNION ALL SELECT 'enum_channel', order_id, NOT coalesce(channel IN ('web', 'mobile', 'store'), false) FROM f
  UNION ALL SELECT 'fk_customer', order_id, customer_id IS NOT NULL AND NOT cust_ok FROM f
  UNION ALL SELECT 'fk_product', order_id, NOT prod_ok FROM f
)
SELECT 'pk_order_id' AS constraint_name, coalesce(sum(n), 0)::BIGINT AS violations, min(order_id) AS example_order_id
FROM dup
UNION ALL
SELECT c, count(*) FILTER (WHERE bad), min(order_id) FILTER (WHERE bad) FROM checks GROUP BY c
"""

CONTACT_FORMAT_VALIDATION = r"""
WITH e AS (SELECT email AS v FROM shop_customers WHERE email IS NOT NULL AND trim(email) <> ''),
p AS (SELECT phone AS v FROM shop_customers WHERE phone IS NOT NULL AND trim(phone) <> ''),
i AS (SELECT ip AS v FROM site_visits WHERE ip IS NOT NULL AND trim(ip) <> '')
SELECT 'email' AS rule, count(*) AS checked,
  count(*) FILTER (WHERE regexp_full_match(v, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS valid,
  count(*) FILTER (WHERE NOT regexp_full_match(v, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')) AS invalid
FROM e
UNION ALL
SELECT 'phone', count(*), count(*) FILTER (WHERE regexp_full_match(v, '\+?[0-9 ]{8,20}')),
  count(*) FILTER (WHERE NOT regexp_full_match(v, '\+?[0-9 ]{8,20}')) FROM p
UNION ALL
SELECT 'ipv4', count(*),
  count(*) FILTER (WHERE regexp_full_match(v, '((25[0-5]|2[0-4]\d|1\d\d|0?\d?\d|0\d\d)\.){3}(25[0-5]|2[0-4]\d|1\d\d|0?\d?\d|0\d\d)')),
  count(*) FILTER (WHERE NOT regexp_full_match(v, '((25[0-5]|2[0-4]\d|1\d\d|0?\d?\d|0\d\d)\.){3}(25[0-5]|2[0-4]\d|1\d\d|0?\d?\d|0\d\d)'))
FROM i
"""

CLEAN_SALES_ORDERS = f"""
WITH s AS (
  SELECT order_id, coalesce(customer_id, -1) AS customer_id, product_id, abs(quantity)::INTEGER AS quantity,
    unit_price, try_cast(order_ts AS TIMESTAMP) AS order_ts, channel
  FROM shop_orders WHERE abs(quantity) <> 0 AND {_TS_OK}
)
SELECT order_id, customer_id, product_id, quantity,
  coalesce(unit_price, avg(unit_price) OVER (PARTITION BY product_id)) AS unit_price, order_ts, channel
FROM s
"""

CHURN_FEATURES = f"""
WITH o AS ({SILVER_ORDERS}), t AS (SELECT max(order_ts) AS t FROM o),
c AS (
  SELECT customer_id, count(DISTINCT order_id) AS orders, count(DISTINCT product_id) AS products,
    coalesce(sum(total_amount), 0.0) AS spend, max(order_ts) AS last_order_ts
  FROM o GROUP BY customer_id
)
SELECT customer_id, orders, products, spend, last_order_ts,
  floor(epoch_us(t.t - last_order_ts) / 86400000000)::INTEGER AS days_idle,
  floor(epoch_us(t.t - last_order_ts) / 86400000000) > 90 AS churned
FROM c, t
"""

CUSTOMER_ORDER_GAPS = f"""
WITH o AS (SELECT customer_id, order_id, order_ts, total_amount FROM ({SILVER_ORDERS})),
l AS (
  SELECT *, lag(order_id) OVER w AS prev_order_id, lag(order_ts) OVER w AS prev_order_ts,
    lag(total_amount) OVER w AS prev_total
  FROM o WINDOW w AS (PARTITION BY customer_id ORDER BY order_ts, order_id)
)
SELECT customer_id, order_id, order_ts, total_amount, prev_order_id, prev_order_ts,
  floor(epoch_us(order_ts - prev_order_ts) / 86400000000)::INTEGER AS gap_days,
  total_amount - prev_total AS amount_change,
  CASE WHEN prev_total <> 0 THEN (total_amount - prev_total) / prev_total * 100 END AS pct_change
FROM l
"""

ORDER_VALUE_BANDS = f"""
WITH b AS (
  SELECT total_amount,
    CASE WHEN total_amount >= 0 AND total_amount < 20 THEN '0-20'
         WHEN total_amount >= 20 AND total_amount < 50 THEN '20-50'
         WHEN total_amount >= 50 AND total_amount < 100 THEN '50-100'
         WHEN total_amount >= 100 AND total_amount < 250 THEN '100-250'
         WHEN total_amount >= 250 THEN '250+' ELSE 'other' END AS band
  FROM ({SILVER_ORDERS})
)
SELECT band, count(*) AS orders,
  coalesce(sum(CASE WHEN band <> 'other' THEN total_amount END), 0.0) AS revenue
FROM b GROUP BY band
"""

CHANNEL_PAYMENT_CROSSTAB = f"""
WITH o AS (SELECT channel, coalesce(payment_method, 'unknown') AS payment_method FROM ({SILVER_ORDERS})),
g AS (SELECT c.channel, m.payment_method FROM (SELECT DISTINCT channel FROM o) c,
      (SELECT DISTINCT payment_method FROM o) m),
n AS (SELECT channel, payment_method, count(*) AS orders FROM o GROUP BY ALL)
SELECT g.channel, g.payment_method, coalesce(n.orders, 0)::BIGINT AS orders,
  coalesce(n.orders, 0) / sum(coalesce(n.orders, 0)) OVER (PARTITION BY g.channel) AS row_share
FROM g LEFT JOIN n USING (channel, payment_method)
"""

VISITORS_WITHOUT_ORDERS = f"""
WITH v AS ({SILVER_VISITS}), b AS (SELECT DISTINCT customer_id FROM ({SILVER_ORDERS}))
SELECT customer_id, count(*) AS visits, max(ts) AS last_visit FROM v
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM b)
GROUP BY customer_id
"""

CUSTOMER_SURROGATE_KEYS = f"""
SELECT customer_id, row_number() OVER (ORDER BY customer_id)::BIGINT AS customer_sk FROM ({SILVER_CUSTOMERS})
"""

ORDERS_DELETE_SMALL = f"SELECT * FROM ({SILVER_ORDERS}) WHERE total_amount < 1"

ORDERS_FREE_SHIPPING_UPDATE = f"""
SELECT order_id, shipping_cost AS old_shipping_cost, discount_applied AS old_discount,
  coalesce(discount_applied, 0) + shipping_cost AS new_discount
FROM ({SILVER_ORDERS}) WHERE total_amount >= 100 AND shipping_cost > 0
"""

CAMPAIGN_KPIS = """
WITH c AS (
  SELECT campaign_id, campaign_name, campaign_type, status, coalesce(budget, 0) AS b, coalesce(spend, 0) AS s,
    coalesce(impressions, 0) AS i, coalesce(clicks, 0) AS k, coalesce(conversions, 0) AS v
  FROM campaigns
)
SELECT campaign_id, campaign_name, campaign_type, status, i::BIGINT AS total_impressions, k::BIGINT AS total_clicks,
  v::BIGINT AS total_conversions,
  CASE WHEN i = 0 THEN 0.0 ELSE k / i * 100 END AS ctr,
  CASE WHEN k = 0 THEN 0.0 ELSE v / k * 100 END AS conversion_rate,
  CASE WHEN k = 0 THEN 0.0 ELSE s / k END AS cpc,
  CASE WHEN v = 0 THEN 0.0 ELSE s / v END AS cpa,
  CASE WHEN b = 0 THEN 0.0 ELSE (b - s) / b * 100 END AS roi
FROM c
"""

CONSENT_RATE_INTERVALS = f"""
WITH g AS (
  SELECT country, count(*) AS n, count(*) FILTER (WHERE marketing_consent) AS consenting
  FROM ({CUSTOMER_UPSERT}) WHERE country IS NOT NULL AND marketing_consent IS NOT NULL GROUP BY country
), p AS (SELECT *, consenting / n AS p, 1.959964 AS z FROM g)
SELECT country, n, consenting, p,
  p - z * sqrt(p * (1 - p) / n) AS wald_low, p + z * sqrt(p * (1 - p) / n) AS wald_high,
  (p + z * z / (2 * n) - z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS wilson_low,
  (p + z * z / (2 * n) + z * sqrt(p * (1 - p) / n + z * z / (4 * n * n))) / (1 + z * z / n) AS wilson_high
FROM p
"""

CUSTOMER_ORDER_RECONCILIATION = f"""
WITH o AS (SELECT customer_id, count(*) AS orders, sum(total_amount) AS revenue FROM ({SILVER_ORDERS}) GROUP BY customer_id),
     c AS (SELECT customer_id FROM ({SILVER_CUSTOMERS}))
SELECT CASE WHEN c.customer_id IS NULL THEN 'unknown customer' WHEN o.customer_id IS NULL THEN 'no orders' ELSE 'matched' END AS found,
  count(*) AS customers, coalesce(sum(orders), 0)::BIGINT AS orders, coalesce(sum(revenue), 0.0) AS revenue
FROM c FULL JOIN o ON c.customer_id = o.customer_id GROUP BY 1
"""
