"""Reference SQL (DuckDB dialect) for the lake jobs, over the raw tables as views.

Each constant states what the job of the same name returns; the test suite
runs both and compares rows.
"""

SILVER_ORDERS = r"""
WITH latest AS (
  SELECT * FROM shop_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY landed_at DESC) = 1
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(order_ts, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?')
         THEN try_cast(order_ts AS TIMESTAMP) END AS ts,
    CASE WHEN quantity < 0 THEN 0 ELSE quantity END AS q,
    CASE WHEN unit_price < 0 THEN 0.0 ELSE unit_price END AS p
  FROM latest
)
SELECT order_id, customer_id, product_id, CAST(q AS INTEGER) AS quantity, p AS unit_price,
  CASE WHEN p IS NOT NULL THEN round(q * p, 2) ELSE total_amount END AS total_amount,
  ts AS order_ts, CAST(ts AS DATE) AS order_date, lower(trim(channel)) AS channel, payment_method,
  discount_applied, shipping_cost, landed_at
FROM typed WHERE customer_id IS NOT NULL AND ts IS NOT NULL
"""

SILVER_CUSTOMERS = r"""
WITH typed AS (
  SELECT customer_id,
    coalesce(left(first_name, 1), '') || coalesce(left(last_name, 1), '') AS initials,
    CASE WHEN email IS NULL OR trim(email) = '' THEN NULL ELSE sha256(email) END AS email_h,
    age,
    CASE WHEN country IS NULL OR trim(country) = '' THEN 'NA' ELSE country END AS country,
    city, gender, marketing_consent,
    CASE WHEN regexp_full_match(signup_date, '\d{4}-\d{2}-\d{2}') THEN try_cast(signup_date AS DATE) END AS signup_date,
    landed_at
  FROM shop_customers
)
SELECT * FROM typed WHERE customer_id IS NOT NULL AND signup_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY landed_at DESC, email_h ASC NULLS LAST) = 1
"""

SILVER_VISITS = r"""
SELECT customer_id, path,
  try_cast(replace(ts, 'Z', '') AS TIMESTAMP) AS ts
FROM site_visits
WHERE regexp_full_match(coalesce(ip, ''), '((25[0-5]|2[0-4]\d|1\d\d|0?\d?\d|0\d\d)\.){3}(25[0-5]|2[0-4]\d|1\d\d|0?\d?\d|0\d\d)')
  AND regexp_full_match(ts, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z?')
  AND try_cast(replace(ts, 'Z', '') AS TIMESTAMP) IS NOT NULL
"""


def _field(f: str) -> str:
    return f"(max({{'v': landed_at, 'x': {f}}}) FILTER (WHERE {f} IS NOT NULL)).x AS {f}"


CUSTOMER_UPSERT = (
    "SELECT customer_id, "
    + ", ".join(_field(f) for f in ["first_name", "last_name", "email", "phone", "age", "country", "city",
                                    "gender", "marketing_consent", "signup_date"])
    + ", min(landed_at) AS created_at, max(landed_at) AS updated_at, count(DISTINCT landed_at) AS versions"
    + " FROM shop_customers WHERE customer_id IS NOT NULL GROUP BY customer_id"
)

PURCHASES = f"""
SELECT *, total_amount - coalesce(discount_applied, 0) + coalesce(shipping_cost, 0) AS net_amount
FROM ({SILVER_ORDERS}) WHERE total_amount IS NOT NULL
"""

CUSTOMER_METRICS = f"""
WITH p AS ({PURCHASES}), u AS ({CUSTOMER_UPSERT}),
agg AS (
  SELECT customer_id, count(*) AS total_transactions, sum(net_amount) AS total_spent,
    avg(net_amount) AS avg_transaction_amount, min(order_date) AS first_purchase_date,
    max(order_date) AS last_purchase_date
  FROM p GROUP BY customer_id
)
SELECT a.customer_id,
  CASE WHEN u.first_name IS NULL AND u.last_name IS NULL THEN NULL
       ELSE concat_ws(' ', u.first_name, u.last_name) END AS full_name,
  u.country, u.city, a.total_transactions, a.total_spent, a.avg_transaction_amount,
  a.first_purchase_date, a.last_purchase_date
FROM agg a LEFT JOIN u USING (customer_id)
"""

PRODUCT_PERFORMANCE = f"""
SELECT product_id, count(*) AS total_sales,
  coalesce(sum(total_amount - coalesce(discount_applied, 0) + coalesce(shipping_cost, 0)), 0.0) AS total_revenue,
  avg(unit_price) AS avg_price, count(DISTINCT customer_id) AS unique_customers
FROM ({SILVER_ORDERS}) GROUP BY product_id
"""

MONTHLY_REVENUE = f"""
SELECT date_trunc('month', order_date)::DATE AS month, sum(net_amount) AS total_revenue,
  count(*) AS total_transactions, count(DISTINCT customer_id) AS unique_customers,
  sum(net_amount) / count(*) AS avg_transaction_value
FROM ({PURCHASES}) GROUP BY 1
"""

COUNTRY_STATISTICS = f"""
WITH u AS ({CUSTOMER_UPSERT}),
s AS (SELECT customer_id, sum(net_amount) AS spent FROM ({PURCHASES}) GROUP BY customer_id)
SELECT coalesce(u.country, 'Unknown') AS country, count(*) AS total_customers,
  coalesce(sum(s.spent), 0.0) AS total_revenue,
  coalesce(sum(s.spent), 0.0) / count(*) AS avg_customer_value,
  round(100.0 * count(*) FILTER (WHERE coalesce(u.marketing_consent, false)) / count(*), 2) AS marketing_consent_rate
FROM u LEFT JOIN s USING (customer_id) GROUP BY 1
"""

SALES_BY_DAY = f"""
SELECT order_date, coalesce(sum(total_amount), 0.0) AS revenue, count(DISTINCT order_id) AS orders
FROM ({SILVER_ORDERS}) GROUP BY order_date
"""

TOP_PRODUCTS_REVENUE = f"""
WITH p AS (
  SELECT product_id, coalesce(sum(total_amount), 0.0) AS revenue, sum(quantity)::BIGINT AS units
  FROM ({SILVER_ORDERS}) GROUP BY product_id
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_id) AS INTEGER) AS rank, product_id, revenue, units
FROM p ORDER BY revenue DESC, product_id LIMIT 10
"""

AVERAGE_ORDER_VALUE = f"""
SELECT count(*) AS orders, sum(total_amount) AS revenue,
  CASE WHEN count(*) = 0 THEN NULL ELSE sum(total_amount) / count(*) END AS aov
FROM ({SILVER_ORDERS}) WHERE total_amount IS NOT NULL
"""

REVENUE_BY_CHANNEL = f"""
SELECT channel, coalesce(sum(total_amount), 0.0) AS revenue, count(*) AS orders
FROM ({SILVER_ORDERS}) GROUP BY channel
"""

REVENUE_BY_COUNTRY = f"""
SELECT c.country, coalesce(sum(o.total_amount), 0.0) AS revenue, count(*) AS orders,
  count(DISTINCT o.customer_id) AS customers
FROM ({SILVER_ORDERS}) o JOIN ({SILVER_CUSTOMERS}) c USING (customer_id) GROUP BY c.country
"""
